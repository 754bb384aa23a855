"""Packing documents into training sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each
length, so the packing is planned on that histogram, which has as many entries as
a sequence has tokens, however large the corpus. The plan repeats patterns of a few
lengths: their repeat counts are a non-negative least-squares fit to the histogram,
rounded down, and fitted again to what is left. The last residue goes best fit, longest
first. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace, ship_package
from staffwise.llm.token_files import encode_documents

#: Pieces of at least 1/8 of a sequence are fitted in units of 1/256 of one; smaller ones fill what is left.
UNITS = 256
LEAST_UNITS = 32

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, place_in_part long"

#: Fits to what is left, patterns used of each, and tokens that a sequence made from a pattern may leave free.
FITS = 5
MOST_PATTERNS = 300
MOST_FREE = 1
#: Plain best fit is taken instead where it needs fewer sequences by more than this share.
WORTH = 0.001

#: One run of a pattern: the lengths in a sequence, and how many sequences hold just these.
Plan = list[tuple[tuple[int, ...], int]]


def patterns(units: int, least: int) -> np.ndarray:
    """All ways to fill ``units`` with one to three lengths of at least ``least``; unused places are 0."""
    pairs = [(units - b, b, 0) for b in range(least, units // 2 + 1)]
    triples = [(units - b - c, b, c) for c in range(least, units // 3 + 1) for b in range(c, (units - c) // 2 + 1)]
    return np.array([(units, 0, 0), *pairs, *triples])


def fit_repeats(found: np.ndarray, wanted: np.ndarray, rounds: int = 1500) -> np.ndarray:
    """Non-negative repeat counts of the patterns ``found`` whose lengths come closest to the
    histogram ``wanted`` in least squares, by accelerated projected gradient steps."""
    size = len(wanted)
    places = found.T

    def lengths(repeats: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(place, repeats, size) for place in places)
        total[0] = 0
        return total

    # Each pattern has at most three places, so this bounds the largest eigenvalue.
    step = 1 / (3 * max(np.bincount(found[found > 0])))
    repeats = ahead = np.zeros(len(found))
    pace = 1.0
    for _ in range(rounds):
        error = lengths(ahead) - wanted
        error[0] = 0
        new = np.maximum(0, ahead - step * error[found].sum(1))
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - repeats)
        repeats, pace = new, new_pace
    return repeats


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Sequences for pieces counted by length (1 to ``capacity``).

    Many patterns with small repeat counts would be lost in rounding, so each fit is made
    again with the patterns that it repeats most."""
    unit = max(1, -(-capacity // UNITS))
    units, least = capacity // unit, max(1, LEAST_UNITS * (capacity // unit) // UNITS)
    found, left, plan = patterns(units, least), Counter(histogram), []
    for _ in range(FITS):
        wanted = np.zeros(units + 1)
        for length, count in left.items():
            if least <= -(-length // unit) <= units:
                wanted[-(-length // unit)] += count
        if not wanted.any():
            break
        used = found[np.argsort(-fit_repeats(found, wanted), kind="stable")[:MOST_PATTERNS]]
        new = use_patterns(left, used, np.floor(fit_repeats(used, wanted) + 1e-6).astype(np.int64), unit, capacity)
        if not new:
            break
        plan += new
    fitted, plain = fill_best(left, capacity, plan), fill_best(Counter(histogram), capacity, [])
    needed, least_needed = (sum(count for _, count in each) for each in (fitted, plain))
    return fitted if needed <= (1 + WORTH) * least_needed else plain


def use_patterns(left: Counter, found: np.ndarray, repeats: np.ndarray, unit: int, capacity: int) -> Plan:
    """Repeat the patterns as often as told and as pieces last, taking these from ``left``.

    A pattern tells lengths in units. Its first places take the longest pieces of their unit, and
    the last one takes the longest piece that still fits, so the sequence is full to the token."""
    plan, have = [], sorted(length for length, count in left.items() if count > 0)

    def longest(room: int, chosen: list[int]) -> int:
        at = bisect_right(have, room) - 1
        while at >= 0 and left[have[at]] <= chosen.count(have[at]):
            at -= 1
        return have[at] if at >= 0 else 0

    for k in np.argsort(-repeats, kind="stable"):
        need, sizes = int(repeats[k]), found[k][found[k] > 0].tolist()
        while need > 0:  # one run for each choice of exact lengths
            lengths: list[int] = []
            for size in sizes[:-1]:
                lengths.append(longest(size * unit, lengths))
            lengths.append(longest(capacity - sum(lengths), lengths))
            exact = all(length > (size - 1) * unit for length, size in zip(lengths, sizes))
            if not exact or capacity - sum(lengths) > MOST_FREE:
                break
            times = min(need, *(left[length] // lengths.count(length) for length in lengths))
            for length in lengths:
                left[length] -= times
            for length in set(lengths):
                if not left[length]:
                    have.pop(bisect_left(have, length))
            plan.append((tuple(lengths), times))
            need -= times
    return plan


def fill_best(left: Counter, capacity: int, begun: Plan) -> Plan:
    """Put the pieces ``left``, longest first, where the least room remains; ``begun`` sequences count too."""
    rooms: dict[int, Counter] = defaultdict(Counter)
    for lengths, count in begun:
        rooms[capacity - sum(lengths)][lengths] += count
    free = sorted(rooms)
    for length in sorted((x for x, count in left.items() if count > 0), reverse=True):
        need = left[length]
        while need:
            at = bisect_left(free, length)
            if at == len(free):  # new sequences, with as many of this length as fit
                each = min(need, capacity // length)
                lengths, count, room = (length,) * each, need // each, capacity - each * length
            else:
                old = free[at]
                before, there = next(iter(rooms[old].items()))
                each = min(need, old // length)
                count = min(there, need // each)
                lengths, room = before + (length,) * each, old - each * length
                rooms[old][before] -= count
                if not rooms[old][before]:
                    del rooms[old][before]
                if not rooms[old]:
                    free.pop(at)
            if not rooms[room]:
                insort(free, room)
            rooms[room][lengths] += count
            need -= each * count
    return [(lengths, count) for group in rooms.values() for lengths, count in group.items()]


def places(plan: Plan) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the runs of its places: first rank, sequence of that rank, offset in the sequence."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: Counter = Counter()
    sequence = 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: tuple(np.array(run, dtype=np.int64).T) for length, run in runs.items()}


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut those longer than ``capacity`` into pieces of that
    length, the first of which may be shorter. ``place_in_part`` counts the pieces of the same
    length in the same partition."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                out = []
                for doc, ids in zip(rows.column(0).to_pylist(), encode_documents(rows.column(1), vocabulary, end_id)):
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                        out.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part, seen[b - a]))
                        seen[b - a] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                                 names=PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


PIECE_NAMES = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (ids of its document before it),
    length, ids_crc32, sequence_id and offset (tokens before it in the sequence).
    A null text is an empty one and gives the end id alone. Repeated rows and null
    ids are packed like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "packing")
    pieces = space.keep(cut_documents(docs, vocabulary, end_id, capacity), "pieces")
    counts = space.keep(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "counts")
    histogram = {row.length: row.pieces for row in
                 counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}  # at most ``capacity`` rows
    runs = places(plan_packing(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, its_sequence, its_offset = runs[int(length)]
                run = np.searchsorted(first, ranks[rows], "right") - 1
                sequence[rows] = its_sequence[run] + ranks[rows] - first[run]
                offset[rows] = its_offset[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(lengths.astype(np.int64)), batch.column(4), pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    return (pieces.join(firsts, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place_in_part")).alias("rank"))
            .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
