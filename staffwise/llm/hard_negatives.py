"""Hard negatives from a packed R-tree over labelled vectors.

Vectors of one label are sorted and tiled into leaves of neighbours: Spark sorts all
of them into slabs by the first coordinate, and each task halves its slab along the
next coordinates. A leaf has a bounding box. From a box follow bounds of the inner
product with any vector, coordinate by coordinate, so a search visits boxes best
first, and leaves out those outside the wanted scores or strictly below the worst
score that still counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.nearest import merge_nearest
from staffwise.llm.storage import Workspace, ship_package

#: Vectors in a leaf, and children of an inner box.
LEAF_ROWS = 256
FANOUT = 16
#: Values in one slab, which a task tiles in memory, and in one block of anchors, which all tasks get.
SLAB_VALUES = 1 << 20
BLOCK_VALUES = 1 << 17
#: Searches answered together in a task.
ASKS_AT_ONCE = 512
#: Whole numbers up to this keep all scores exact in double precision.
LARGEST = 1 << 20

LEAF = "label long, ids array<long>, low binary, high binary, vectors binary"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Asks:
    """Searches for the highest inner products with ``vectors`` between ``low`` and ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def part(self, rows: slice) -> Asks:
        return Asks(self.ids[rows], self.labels[rows], self.vectors[rows], self.low[rows], self.high[rows])


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels
    that score between ``least`` and ``most`` percent of that row.

    ``vectors`` has vec_id, label (a whole number) and embedding; the condition ``is_anchor``
    picks the anchors. A score is the inner product with the anchor, after every entry x has
    become floor(scale * x); higher scores come first, ties go to the smaller id. An anchor's
    positives are its first ``positives`` other rows of its label. Returns per anchor and
    positive the first ``negatives`` fitting rows, ranked from 1; pairs without any give no row.

    Rows with a null id, label, vector or entry, with a non-finite entry or one of 2^20 / scale
    or more, and vectors of another length than most take no part. Of several rows with one id
    the greatest counts, so a repeated row counts once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "negatives")
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
              .filter("vec_id is not null and label is not null and size(embedding) > 0 and "
                      f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST / scale})"))
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    size = usual["size"]
    rows = space.keep(usable.filter(F.size("embedding") == size).groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row"))
                      .select("vec_id", "row.label", F.transform("row.embedding", lambda x: F.floor(x * scale).cast("int")).alias("vector")), "rows")
    tree = space.keep(pack_tree(rows, rows.count(), size), "tree")

    anchors = rows.filter(is_anchor)
    blocks = -(-anchors.count() * size // BLOCK_VALUES)
    found = space.folder("found")
    for block in range(blocks):  # each block has a bounded size, whatever the number of anchors
        asked = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().sort_by("vec_id")
        ids, labels = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy()
        near = asked.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)
        open_end = np.full(len(ids), np.inf)
        same = best_scores(tree, Asks(ids, labels, near, -open_end, open_end), positives, True).toArrow()
        row, score = same.column("ask").to_numpy(), same.column("score").to_numpy()
        # Whole numbers between the two shares of the positive's score.
        asks = Asks(ids[row], labels[row], near[row], -(-least * score // 100), most * score // 100)
        other = best_scores(tree, asks, negatives, False)
        pairs = spark.createDataFrame(pa.table({
            "ask": pa.array(np.arange(len(row))), "anchor_id": pa.array(ids[row]), "positive_id": same.column("vec_id"), "positive_score": same.column("score")}))
        other.join(pairs, "ask").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{found}/{block}")
    return spark.read.schema(RESULT).parquet(f"{found}/*") if blocks else spark.createDataFrame([], RESULT)


def pack_tree(rows: DataFrame, count: int, size: int) -> DataFrame:
    """The leaves of the tree over ``rows`` (vec_id, label, vector): neighbours of one label and their box."""
    slabs = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count * size // SLAB_VALUES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        slab = pa.Table.from_batches(found)
        ids, labels = slab.column("vec_id").to_numpy(), slab.column("label").to_numpy()
        vectors = slab.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        for label in np.unique(labels):
            for leaf in tile(vectors, np.flatnonzero(labels == label), 1):
                held = np.ascontiguousarray(vectors[leaf], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([label], pa.int64()), pa.array([ids[leaf]], pa.list_(pa.int64())),
                    *[pa.array([x.tobytes()], pa.binary()) for x in (held.min(0), held.max(0), held)]], names=["label", "ids", "low", "high", "vectors"])

    # The hash spreads equal coordinates, so that no slab holds more than its share.
    return rows.repartitionByRange(slabs, "label", F.col("vector")[0], F.xxhash64("vec_id")).mapInArrow(pack, LEAF)


def tile(vectors: np.ndarray, rows: np.ndarray, coordinate: int) -> Iterator[np.ndarray]:
    """Sort-tile-recursive: cut ``rows`` into equal slabs along one coordinate and each slab along the next,
    so many that the leaves would form a grid over all coordinates."""
    pages = -(-len(rows) // LEAF_ROWS)
    if pages == 1:
        yield rows
        return
    size = vectors.shape[1]
    coordinate %= size
    slabs = max(2, int(np.ceil(pages ** (1 / (size - coordinate)))))
    order = rows[np.argsort(vectors[rows, coordinate], kind="stable")]
    per_slab = -(-pages // slabs) * LEAF_ROWS
    for at in range(0, len(order), per_slab):
        yield from tile(vectors, order[at:at + per_slab], coordinate + 1)


class Tree:
    """The leaves that a task reads and the boxes above them."""

    def __init__(self, leaves: pa.RecordBatch, size: int):
        order = np.argsort(leaves.column("label").to_numpy(), kind="stable")
        self.leaves = leaves.take(pa.array(order))
        self.size = size
        labels = self.leaves.column("label").to_numpy()
        low, high = (np.frombuffer(b"".join(self.leaves.column(name).to_pylist()), np.int32).reshape(-1, size) for name in ("low", "high"))
        levels, self.children, first = [(labels, low, high)], [None] * len(labels), 0
        while len(labels) > 1:
            # A box covers up to FANOUT neighbours of one label; the last one of a label may be smaller.
            changes = np.flatnonzero(np.diff(labels)) + 1
            place = np.arange(len(labels)) - np.repeat(np.concatenate([[0], changes]), np.diff([0, *changes, len(labels)]))
            starts = np.flatnonzero(place % FANOUT == 0)
            if len(starts) == len(labels):
                break  # one box for each label
            ends = [*starts[1:], len(labels)]
            self.children += [range(first + a, first + b) for a, b in zip(starts, ends)]
            first += len(labels)
            labels, low, high = labels[starts], np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            levels.append((labels, low, high))
        self.labels, self.low, self.high = (np.concatenate(x) for x in zip(*levels))
        self.roots = range(first, first + len(labels))

    def reach(self, asks: Asks, same_label: bool) -> np.ndarray:
        """The highest score that each search (row) could still take from each box (column); minus infinity for none."""
        above, below = np.maximum(asks.vectors, 0), np.minimum(asks.vectors, 0)
        most = above @ self.high.T + below @ self.low.T
        least = above @ self.low.T + below @ self.high.T
        fits = ((asks.labels[:, None] == self.labels) == same_label) & (least <= asks.high[:, None]) & (most >= asks.low[:, None])
        return np.where(fits, np.minimum(most, asks.high[:, None]), -np.inf)

    def search(self, asks: Asks, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``count`` best of this tree for each search: number of the search, minus the score, and id."""
        reach = self.reach(asks, same_label)
        best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        worst = np.full(len(asks.ids), -np.inf)  # score of the last one that counts, once there are enough
        queue = [(-reach[:, box].max(), box) for box in self.roots]
        heapq.heapify(queue)
        while queue:
            top, box = heapq.heappop(queue)
            asking = np.flatnonzero((reach[:, box] >= worst) & (reach[:, box] > -np.inf))
            if not len(asking):
                continue
            if self.children[box] is not None:
                for child in self.children[box]:
                    heapq.heappush(queue, (-reach[asking, child].max(), child))
                continue
            ids = self.leaves.column("ids")[box].values.to_numpy()
            vectors = np.frombuffer(self.leaves.column("vectors")[box].as_buffer(), np.int32).reshape(-1, self.size)
            scores = asks.vectors[asking] @ vectors.T.astype(np.float64)
            counts = (scores >= np.maximum(asks.low, worst)[asking, None]) & (scores <= asks.high[asking, None]) & (asks.ids[asking, None] != ids)
            ask, row = np.nonzero(counts)
            if not len(ask):
                continue
            best = merge_nearest(best, (asking[ask], -scores[ask, row], ids[row]), count)
            firsts = np.flatnonzero(np.diff(best[0], prepend=-1))
            lasts = firsts[np.diff(firsts, append=len(best[0])) == count] + count - 1
            worst[best[0][lasts]] = -best[1][lasts]
        return best


def best_scores(tree: DataFrame, asks: Asks, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows of all leaves for each search: ask (its number), rank, vec_id and score."""
    send = tree.sparkSession.sparkContext.broadcast(asks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks: Asks = send.value
        for batch in batches:
            if not batch.num_rows or not len(asks.ids):
                continue
            part = Tree(batch, asks.vectors.shape[1])
            for first in range(0, len(asks.ids), ASKS_AT_ONCE):
                ask, score, ids = part.search(asks.part(slice(first, first + ASKS_AT_ONCE)), count, same_label)
                yield pa.RecordBatch.from_arrays([pa.array(ask + first), pa.array((-score).astype(np.int64)), pa.array(ids)], names=["ask", "score", "vec_id"])

    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return (tree.mapInArrow(run, "ask long, score long, vec_id long").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= count).select("ask", "rank", "vec_id", "score"))
