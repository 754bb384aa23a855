"""Nearest neighbours by one-bit codes with error bounds.

Each vector, taken from the mean and scaled to unit length, is turned by a random
rotation and kept as the signs of its coordinates: one bit each, plus two numbers.
From these the inner product with a query is estimated without bias, and the spread
of the estimate is known. So a search reads codes, and computes exact distances only
for vectors that the bounds leave among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace, ship_package

#: Queries sent to the executors at a time, and vectors compared with them at a time.
QUERY_BLOCK = 4096
ROWS_AT_ONCE = 1024

#: Width of the bounds in standard deviations of the estimate.
SPREAD = 3.0

#: Bits of a query's coordinates while it meets the codes.
QUERY_BITS = 4


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, mean: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the mean, and inner product of each unit vector with its code."""
    away = vectors - mean
    norms = np.sqrt((away**2).sum(1))
    turned = away @ turn / np.maximum(norms, 1e-300)[:, None]
    kept = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
    return pack(turned > 0), norms, np.where(norms > 0, kept, 1.0)


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


class Queries:
    """A block of query vectors, prepared for meeting codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, mean: np.ndarray, turn: np.ndarray):
        self.ids, self.vectors = ids, vectors
        away = (vectors - mean) @ turn
        self.norms = np.sqrt((away**2).sum(1))
        self.low = away.min(1)
        self.step = np.maximum((away.max(1) - self.low) / (2**QUERY_BITS - 1), 1e-300)
        levels = np.rint((away - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [pack(levels >> k & 1 == 1) for k in range(QUERY_BITS)]
        self.total = levels.sum(1)
        self.size = vectors.shape[1]

    def bounds(self, part: slice, codes: np.ndarray, norms: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the squared distance of the queries in ``part`` (rows) to each code (column)."""
        own_norms, low, step, total = (x[part, None] for x in (self.norms, self.low, self.step, self.total))
        ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
        met = sum(np.bitwise_count(plane[part, None] & codes[None]).sum(2, dtype=np.int32) << k for k, plane in enumerate(self.planes))
        # Inner product with the signs (+1 or -1), from the counts of common bits.
        signed = step * (2 * met - total) + low * (2 * ones - self.size)[None]
        inner = signed / np.sqrt(self.size) / kept * norms
        missed = np.sqrt(np.maximum(0, 1 - kept**2)) / kept / np.sqrt(max(1, self.size - 1))
        rounding = step / np.sqrt(12) / kept
        width = SPREAD * 2 * norms * (own_norms * missed + rounding)
        distance = own_norms**2 + norms**2 - 2 * inner
        return distance - width, distance + width


def merge_nearest(held: tuple, new: tuple, count: int) -> tuple:
    """The ``count`` nearest of each query among two lists of (query, distance, id)."""
    query, distance, ids = (np.concatenate(x) for x in zip(held, new))
    order = np.lexsort((ids, distance, query))
    query, distance, ids = query[order], distance[order], ids[order]
    firsts = np.searchsorted(query, query)
    kept = np.arange(len(query)) - firsts < count
    return query[kept], distance[kept], ids[kept]


def nearest_neighbours(vectors: DataFrame, is_query: str, count: int = 10) -> DataFrame:
    """The ``count`` nearest other vectors of each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding; the condition ``is_query`` picks the queries.
    Returns query_id, rank (from 1), vec_id and score (the exact distance in double
    precision), nearest first, ties to the smaller id. Vectors that are null, of
    another length than most, all zero, or hold null or non-finite numbers take no
    part, nor do null ids. A repeated row counts once. Without queries the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "nearest")
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
              .filter("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
                      "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))").dropDuplicates())
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = space.keep(usable.filter(F.size("embedding") == sizes["size"]), "vectors")
    mean = np.array(usable.select(*[F.avg(F.col("embedding")[k]) for k in range(sizes["size"])]).first())
    turn = rotation(sizes["size"])

    # Of equal vectors only the smallest ids can be among the nearest, one more for the query itself.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= count + 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            codes, norms, kept = encode(rows, mean, turn)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(norms), pa.array(kept)],
                                             names=["vec_id", "embedding", "code", "norm", "kept"])

    indexed = space.keep(distinct.select("vec_id", "embedding").mapInArrow(
        index, "vec_id long, embedding array<double>, code binary, norm double, kept double"), "codes")
    queries = usable.filter(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = None
    for block in range(blocks):  # each block has a bounded size, whatever the number of queries
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(Queries(
            rows.column("vec_id").to_numpy(), rows.column("embedding").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1), mean, turn))
        part = space.keep(indexed.mapInArrow(search(asked, count), "query_id long, distance double, vec_id long"), "found")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))


def search(asked, count: int):
    """Each task returns the nearest of its vectors for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = asked.value
        best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        reach = np.full(len(queries.ids), np.inf)  # squared distance that a further neighbour must not exceed
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids, vectors = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                for first in range(0, len(queries.ids), 512):
                    part = slice(first, first + 512)
                    lower, upper = queries.bounds(part, codes, batch.column(3).to_numpy(), batch.column(4).to_numpy())
                    if batch.num_rows > count + 1:  # one may be the query itself
                        reach[part] = np.minimum(reach[part], np.partition(upper, count, axis=1)[:, count])
                    query, row = np.nonzero(lower <= reach[part, None])
                    query += first
                    other = queries.ids[query] != ids[row]
                    query, row = query[other], row[other]
                    distance = np.concatenate([np.empty(0)] + [
                        np.sqrt(((queries.vectors[query[k:k + 65536]] - vectors[row[k:k + 65536]]) ** 2).sum(1)) for k in range(0, len(query), 65536)])
                    best = merge_nearest(best, (query, distance, ids[row]), count)
                firsts = np.flatnonzero(np.diff(best[0], prepend=-1))
                full = np.diff(firsts, append=len(best[0])) == count
                lasts = firsts[full] + count - 1
                reach[best[0][lasts]] = np.minimum(reach[best[0][lasts]], best[1][lasts] ** 2 * (1 + 1e-12))
        yield pa.RecordBatch.from_arrays([pa.array(queries.ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         names=["query_id", "distance", "vec_id"])
    return run
