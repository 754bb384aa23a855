"""Documents that share at least a given part of their word shingles, as linked groups.

An exact set-similarity join with prefix filtering. With all shingles in one fixed
order, two sets as similar as asked share one among the first few of each, its
prefix. Documents with the same prefix and size form one group, and only groups meet
in the join on prefix shingles. Shingles that many documents share come last in the
order, so that a common passage brings no documents together.

The result needs who is connected, not every pair. So groups that share a prefix
shingle gather around the first of them, and each such gathering is expanded to its
distinct sets, sieved with bitmaps whose difference is never larger than the true one,
and verified on the full sets; it gives one link for each set that it connects.

A large gathering is split into blocks, each with the gathering's first document in it.
Documents that a block links to that one are connected with each other already, so only
the others still have to meet all the rest. Among near copies of one text these are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.components import smallest_reachable
from staffwise.llm.shingles import mix, shingle_sets
from staffwise.llm.storage import Workspace, ship_package

#: Bits of a set's bitmap for each of its shingles, at least; widths are powers of two.
BITS_EACH, LEAST_BITS = 4, 256

#: Documents of one gathering that a task compares at a time, and shingles in them; larger gatherings are split into blocks.
BLOCK = 2000
BLOCK_SHINGLES = 1 << 22

#: At most so many frequent shingles move to the end of the order (8 bytes each, sent to all executors).
MOST_FREQUENT = 100_000
FREQUENT_FROM = 16


def frequent_shingles(docs: DataFrame, words_each: int) -> np.ndarray:
    """The most frequent shingles of the whole corpus, sorted.

    Tasks count what they read and report shingles seen twice or more, which misses
    none that occurs more often than there are tasks. Which shingles are listed
    affects the work of the join, never its result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            found, times = found[times > 1], times[times > 1]
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], names=["shingle", "n"])

        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words_each):
                held.append(shingles)
                size += len(shingles)
                if size > 4_000_000:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow())
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for each place, telling whether an odd number of shingles falls on it."""
    width = max(LEAST_BITS, 1 << (BITS_EACH * len(shingles) - 1).bit_length())
    places = np.bincount((mix(shingles) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits(places.astype(np.uint8) & 1).tobytes()


def sketches(docs: DataFrame, frequent: np.ndarray, words_each: int, percent: int) -> DataFrame:
    """Per document: number of shingles, two 64-bit sums that identify the set, bitmap, prefix and the prefix's hash."""
    send = docs.sparkSession.sparkContext.broadcast(frequent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = send.value
        for batch in batches:
            out = []
            for shingles in shingle_sets(batch.column(1), words_each):
                n = len(shingles)
                if not n:
                    out.append((0, 0, 0, b"", [], 0))
                    continue
                if len(late):
                    at = np.minimum(np.searchsorted(late, shingles), len(late) - 1)
                    common = late[at] == shingles
                    ordered = np.concatenate([shingles[~common], shingles[common]])
                else:
                    ordered = shingles
                prefix = ordered[:n - -(-percent * n // 100) + 1]
                sums = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (mix(shingles), mix(shingles + np.uint64(1)), mix(prefix))]
                out.append((n, sums[0], sums[1], bitmap(shingles), prefix.view(np.int64), sums[2]))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "n", "set_a", "set_b", "bitmap", "prefix", "prefix_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n int, set_a long, set_b long, bitmap binary, prefix array<long>, prefix_key long")


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Cut sorted batches into runs of rows that agree in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in range(keys)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def close_rows(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows with others that may be similar enough, by size and bitmap. Names each such pair once and never leaves out a similar one."""
    by_width: dict[int, list[int]] = {}
    for row, bits in enumerate(bitmaps):
        by_width.setdefault(len(bits), []).append(row)
    for width, members in by_width.items():
        rows = np.array(members)
        narrow = np.frombuffer(b"".join([bitmaps[row] for row in members]), np.uint64).reshape(len(rows), -1)
        for other in sorted(by_width):
            if other < width:
                continue
            others = np.array(by_width[other])
            bits = np.frombuffer(b"".join([bitmaps[row] for row in by_width[other]]), np.uint64).reshape(len(others), -1)
            # The halves of a bitmap, added without carry, are the bitmap of half the width.
            bits = np.bitwise_xor.reduce(bits.reshape(len(others), other // width, -1), axis=1)
            for k, row in enumerate(rows):
                left = slice(k + 1 if other == width else 0, None)
                both = sizes[others[left]] + sizes[row]
                # Similar sets differ in at most this many shingles.
                most = both * (100 - percent) // (100 + percent)
                near = np.flatnonzero(np.abs(sizes[others[left]] - sizes[row]) <= most)
                if len(near):
                    near = near[np.bitwise_count(bits[left][near] ^ narrow[k]).sum(1, dtype=np.int64) <= most[near]]
                if len(near):
                    yield int(row), others[left][near]


def sieve(percent: int) -> Callable:
    """Keep the rows (pivot, left, right, doc_id, n, bitmap) that may be similar to another of their block pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, 3):
            if group.num_rows < 2:
                continue
            kept = np.zeros(group.num_rows, bool)
            for k, near in close_rows(group.column(5).to_pylist(), group.column(4).to_numpy().astype(np.int64), percent):
                kept[k] = True
                kept[near] = True
            if kept.any():
                yield from group.select([0, 1, 2, 3]).filter(pa.array(kept)).combine_chunks().to_batches()
    return run


def verify(percent: int) -> Callable:
    """Link the rows (pivot, left, right, doc_id, shingles) of a block pair: for each document that
    similar ones connect to a smaller id, one row with the smallest id so reached."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, 3):
            ids = group.column(3).to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in group.column(4).to_pylist()]
            order = np.argsort(ids, kind="stable")
            ids, sets = ids[order], [sets[k] for k in order]
            root = np.arange(len(ids))
            for k, near in close_rows([bitmap(x) for x in sets], np.array([len(x) for x in sets]), percent):
                for other in near[root[near] != root[k]]:
                    a, b = sorted((root[k], root[other]))
                    if a != b:
                        shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
                        if 100 * shared >= percent * (len(sets[k]) + len(sets[other]) - shared):
                            root[root == b] = a
            linked = np.flatnonzero(root != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])
    return run


def packed_sets(docs: DataFrame, words_each: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(1), words_each)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])
    return docs.mapInArrow(pack, "doc_id long, shingles binary")


def blocks_for(n: str) -> Column:
    """Blocks for documents with ``n`` shingles each."""
    return F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(n) / BLOCK_SHINGLES)).cast("int")


def with_first(gathered: DataFrame) -> DataFrame:
    """Deal each gathering (pivot, doc_id, n, bitmap, blocks) to its blocks; its first document goes to all."""
    own = F.array(F.pmod(F.hash("doc_id"), F.col("blocks")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = gathered.withColumn("left", F.explode(F.when(F.col("doc_id") == F.col("pivot"), every).otherwise(own)))
    return dealt.select("pivot", "left", F.col("left").alias("right"), "doc_id", "n", "bitmap")


def with_unlinked(gathered: DataFrame, links: DataFrame) -> DataFrame:
    """Deal each gathering so that its documents without a link to the first one meet all others.

    These form blocks of their own (left), and each of those meets each block of all documents (right)."""
    linked = links.select(F.col("a").alias("doc_id"), F.col("b").alias("pivot"), F.lit(True).alias("linked")).distinct()
    known = gathered.join(linked, ["pivot", "doc_id"], "left").withColumn("open", F.col("linked").isNull() & (F.col("doc_id") != F.col("pivot")))
    unlinked = known.filter("open").groupBy("pivot").agg(blocks_for("n").alias("open_blocks"))
    cells = F.expr("transform(sequence(0, open_blocks - 1), x -> struct(x as left, pmod(hash(doc_id), blocks) as right))")
    open_cells = F.expr("transform(sequence(0, blocks - 1), x -> struct(pmod(hash(doc_id), open_blocks) as left, x as right))")
    dealt = known.join(unlinked, "pivot").withColumn("cell", F.explode(F.when(F.col("open"), F.array_union(cells, open_cells)).otherwise(cells)))
    return dealt.select("pivot", "cell.left", "cell.right", "doc_id", "n", "bitmap")


def compare(dealt: DataFrame, texts: DataFrame, percent: int, words_each: int, space: Workspace) -> DataFrame:
    """Links (a, b) between similar documents that ``dealt`` (pivot, left, right, doc_id, n, bitmap) brings together."""
    key = ["pivot", "left", "right"]
    near = space.keep(dealt.repartition(*key).sortWithinPartitions(*key)
                      .mapInArrow(sieve(percent), "pivot long, left int, right int, doc_id long"), "near")
    sets = packed_sets(texts.join(near.select("doc_id").distinct(), "doc_id", "left_semi"), words_each)
    return (near.join(sets, "doc_id").select(*key, "doc_id", "shingles").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(verify(percent), "a long, b long"))


def similar_groups(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """The group of each document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when ``100 * shared >= percent * union`` over their distinct
    runs of ``words_each`` words (white space separates words, A-Z are lower-cased),
    and ``component_id`` is the smallest id that links reach. A text with fewer words
    counts as one run; a text without words, or null, is linked with nothing. Rows
    that repeat an id are one document when equal and linked by their id if not. Rows
    with a null id take no part and have a null component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Workspace(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = space.keep(sketches(texts, frequent_shingles(texts, words_each), words_each, percent), "sketches")

    # Equal sets count once: copies follow their first document.
    known = every.filter("n > 0 and doc_id is not null")
    firsts = space.keep(known.groupBy("set_a", "set_b", "n").agg(
        F.min("doc_id").alias("first"), F.min("prefix_key").alias("prefix_key"), F.first("bitmap").alias("bitmap")), "sets")
    prefixes = known.groupBy("prefix_key", "n").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    shared = (prefixes.select("group", F.explode("prefix").alias("shingle"))
              .withColumns({"pivot": F.expr("min(group) over (partition by shingle)"), "together": F.expr("count(*) over (partition by shingle)")})
              .filter("together > 1").select("pivot", "group").distinct())
    groups = firsts.groupBy("prefix_key", "n").agg(F.min("first").alias("group"), F.count("*").alias("sets"))
    met = space.keep(shared.union(groups.filter("sets > 1").select(F.col("group").alias("pivot"), "group")).distinct(), "gatherings")

    # Expand groups to their distinct sets and compare these within each gathering, block by block.
    members = firsts.join(groups.select("prefix_key", "n", "group"), ["prefix_key", "n"])
    gathered = met.join(members, "group").select("pivot", F.col("first").alias("doc_id"), "n", "bitmap").distinct()
    blocks = space.keep(gathered.groupBy("pivot").agg(blocks_for("n").alias("blocks")), "blocks")
    links = space.keep(compare(with_first(gathered.join(blocks, "pivot")), texts, percent, words_each, space), "links")
    large = blocks.filter("blocks > 1")
    if not large.isEmpty():
        rest = with_unlinked(gathered.join(large, "pivot"), links)
        links = links.union(compare(rest, texts, percent, words_each, space))
    copies = known.join(firsts.select("set_a", "set_b", "n", "first"), ["set_a", "set_b", "n"]).select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    reached = smallest_reachable(links.union(copies), space)
    return every.join(reached, every["doc_id"] == reached["node"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """The rows of ``docs`` without those that links connect to a smaller doc_id. All columns stay as they are; rows with a null id stay."""
    groups = similar_groups(docs, percent, words_each)
    others = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, docs["doc_id"] == others["other"], "left_anti")
