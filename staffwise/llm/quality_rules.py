"""Quality rules whose cutoffs are chosen under a guarantee.

Every text gets a few signals, such as its share of capitals, that are high in junk.
Half of the labelled texts decide in which order the signals' cutoffs are tightened:
first where mostly bad texts would go. The other half, held out from that choice,
decides how far: per stratum (language), cutoffs are tightened step by step as long
as an exact binomial test proves that at most a given share of good texts is lost.
The strata share the allowed chance of error, so the guarantee holds for all at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.shingles import WHITE_SPACE, chunks, mix
from staffwise.llm.storage import Workspace, ship_package

#: Share of good texts that the rules may reject in a stratum, and the chance that they reject more in any.
MOST_LOST = 0.02
ERROR_CHANCE = 0.05

#: Signals of junk, each higher in worse texts.
SIGNALS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "same_words": "1 - n_distinct_words / greatest(n_words, 1)",
}
#: Candidate cutoffs of a signal: these quantiles of all texts.
QUANTILES = [0.5, 0.6, 0.7, 0.75, 0.8, 0.84, 0.87, 0.9, 0.92, 0.94, 0.95, 0.96, 0.97, 0.98, 0.985, 0.99, 0.995, 0.998, 0.999]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_distinct_words"]

_BYTES = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS, _CAPITALS = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS[ord("A"):ord("Z") + 1] = True
_CODE_POINTS = (np.arange(256) & 0xC0) != 0x80  # not the second or later byte of a character


def runs(data: np.ndarray, ends: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that ``between`` doesn't mark. No run goes beyond its text."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= between[data[:-1]]
    cuts = ends[ends < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    place = np.arange(len(data)) - starts[np.cumsum(first) - 1]
    codes = mix(_BYTES[data] + place.astype(np.uint64))
    codes[~inside] = 0
    return starts, mix(np.add.reduceat(codes, starts))


def seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurred earlier, and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])[:len(keys)]
    earlier, repeated = np.empty(len(keys), bool), np.empty(len(keys), bool)
    earlier[order] = same
    repeated[order] = same | np.concatenate([same[1:], [False]])[:len(keys)]
    return earlier, repeated


def count_text(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The numbers named in ``COUNTS`` for each text in ``data``. Texts end at ``ends``, which begins with 0."""
    def per_text(flags: np.ndarray, at: np.ndarray = ends) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])

    starts, words = runs(data, ends, WHITE_SPACE)
    bounds = np.searchsorted(starts, ends)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(bounds))
    own = mix(text.astype(np.uint64) + _STEP)  # keeps equal words of different texts apart
    known = seen_before(words ^ own)[0]

    window = np.zeros(max(0, len(words) - 2), np.uint64)
    for k in range(3):
        window = mix(window * _STEP + words[k:k + len(window)])
    whole = text[2:] == text[:-2]
    places = np.flatnonzero(whole)
    repeated = places[seen_before(window[whole] ^ own[places])[1]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[repeated + k] = True

    line_ends = np.zeros(256, bool)
    line_ends[10] = True
    line_starts, lines = runs(data, ends, line_ends)
    after = np.searchsorted(starts, np.append(line_starts, len(data)))
    worded = np.diff(after) > 0
    line_starts, lines = line_starts[worded], lines[worded]
    line_bounds = np.searchsorted(line_starts, ends)
    line_text = np.repeat(np.arange(len(ends) - 1), np.diff(line_bounds))
    copies = seen_before(lines ^ mix(line_text.astype(np.uint64) + _STEP))[0]
    in_words = ~WHITE_SPACE[data]
    return [np.diff(bounds), per_text(_CODE_POINTS[data] & in_words), per_text(_SYMBOLS[data]), per_text(copies, line_bounds),
            per_text(covered, bounds), per_text(_CAPITALS[data]), np.diff(line_bounds), per_text(~known, bounds)]


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """doc_id, stratum and the numbers in ``COUNTS`` of every whole text (null: none)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [count_text(data, ends) for data, ends in chunks(batch.column(2))]
            if parts:
                counts = [pa.array(np.concatenate(x)) for x in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts], names=["doc_id", "stratum", *COUNTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{name} long" for name in COUNTS))


def base_failed() -> Column:
    """Too short, or mostly repeated: fewer than 50 words, or over half of them in repeated runs of three."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_lost: float = MOST_LOST) -> DataFrame:
    """Tell for every document whether the quality rules keep it.

    ``docs`` has doc_id, text and the column ``stratum``; ``labels`` has doc_id and quality,
    1 for good texts and 0 for bad. Returns a row per row of ``docs``: doc_id, the numbers in
    ``COUNTS``, base_failed (see there) and kept, which is false for texts that fail the base
    rules or a chosen cutoff. Among texts that pass the base rules, the cutoffs lose at most the
    share ``most_lost`` of the good ones in any stratum, but for a chance of ``ERROR_CHANCE``.

    A null text counts as empty; null is a stratum like any other; repeated rows are judged
    alike. Strata with too few labels for any proof keep all that pass the base rules, and so
    do all without labels. A document with several labels counts as good if one says so; null
    and other labels don't count. An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "rules")
    measured = space.keep(measure(docs, stratum), "counts")
    signals = measured.withColumns({name: F.expr(sql) for name, sql in SIGNALS.items()} | {"base_failed": base_failed()})
    cutoffs = cutoffs_of(signals)
    signals = signals.withColumns({name: bin_of(name, edges) for name, edges in cutoffs.items()})

    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    labelled = signals.filter("not base_failed").dropDuplicates(["doc_id"]).join(known, "doc_id").select(
        "stratum", "quality", *SIGNALS, (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("held_out"))
    labelled = space.keep(labelled, "labelled")
    steps = order_of_cutoffs(labelled.filter("not held_out"), cutoffs)
    step = step_of(steps)
    limits = safe_steps(labelled.filter("held_out and quality = 1").select("stratum", step.alias("step")), most_lost)
    limits = space.keep(limits.withColumnRenamed("stratum", "known"), "limits")
    return (signals.withColumn("step", step).join(limits, F.col("stratum").eqNullSafe(F.col("known")), "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("step") > F.coalesce("limit", F.lit(0)))).alias("kept")))


def cutoffs_of(signals: DataFrame) -> dict[str, list[float]]:
    """For each signal its different quantiles over all texts, ascending."""
    found = signals.agg(*[F.percentile_approx(name, QUANTILES, 2000).alias(name) for name in SIGNALS]).first()
    return {name: sorted(set(found[name] or [])) for name in SIGNALS}


def bin_of(signal: str, edges: list[float]) -> Column:
    """How many of ``edges`` the signal is above."""
    return reduce(lambda total, edge: total + (F.col(signal) > edge).cast("int"), edges, F.lit(0))


def order_of_cutoffs(labelled: DataFrame, cutoffs: dict[str, list[float]]) -> dict[str, list[int]]:
    """The step, from 1, at which each signal's bins are rejected, worst bins first.

    Step by step the signal is tightened whose next texts are bad most often; bins are
    taken together where a lower one is worse than those above it. Bins left at 0 would
    reject mostly good texts and are never used."""
    counted = labelled.select(F.inline(F.array(*[F.struct(F.lit(name).alias("signal"), F.col(name).alias("bin")) for name in SIGNALS])), "quality")
    counts = {name: np.zeros((len(edges) + 1, 2)) for name, edges in cutoffs.items()}
    for row in counted.groupBy("signal", "bin", "quality").count().collect():  # signals x bins x 2 rows
        counts[row.signal][row.bin, row.quality] = row["count"]
    left, steps, step = {name: len(edges) for name, edges in cutoffs.items()}, {name: [0] * (len(edges) + 1) for name, edges in cutoffs.items()}, 0
    while any(left.values()):
        choices = []
        for name, top in left.items():
            if top:  # bin 0 is never rejected
                below = np.cumsum(counts[name][top:0:-1], 0)
                share = (below[:, 0] + 0.1) / (below.sum(1) + 1)
                choices.append((share.max(), name, int(share.argmax()) + 1))
        share, name, taken = max(choices)
        if share < 0.5:
            break
        for _ in range(taken):
            step += 1
            steps[name][left[name]] = step
            left[name] -= 1
    return steps


def step_of(steps: dict[str, list[int]]) -> Column:
    """The first step at which a text is rejected; a great number if at none."""
    never = 1 << 30
    return F.least(*[F.element_at(F.array(*[F.lit(x or never) for x in found]), F.col(name) + 1) for name, found in steps.items()])


def tail(lost: int, good: int, share: float) -> float:
    """The chance that at most ``lost`` of ``good`` texts are rejected if each is with chance ``share``."""
    if lost >= good * share:
        return 1.0
    odds, term, total, k = share / (1 - share), 1.0, 1.0, lost
    while k > 0 and term > 1e-17 * total:  # from the greatest term down
        term *= k / ((good - k + 1) * odds)
        total += term
        k -= 1
    ways = np.sum(np.log((good - np.arange(lost)) / (np.arange(lost) + 1.0)))
    return float(np.exp(ways + lost * np.log(share) + (good - lost) * np.log1p(-share)) * total)


def safe_steps(good: DataFrame, most_lost: float) -> DataFrame:
    """For each stratum the last step up to which every test proves that few good texts are lost.

    ``good`` has the stratum and step of each good held-out text. The tests of a stratum form one
    sequence that ends at the first failure, so each may use the stratum's whole chance of error;
    that is ``ERROR_CHANCE`` divided by the number of strata."""
    counted = good.groupBy("stratum", "step").agg(F.count(F.lit(1)).alias("texts"))
    chance = ERROR_CHANCE / max(1, good.select("stratum").distinct().count())

    def test(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows of one stratum, one for each step at which texts are lost."""
        rows = rows.sort_values("step")
        total, before, limit = int(rows.texts.sum()), 0, 0
        for step, texts in zip(rows.step, rows.texts):
            if tail(before, total, most_lost) > chance:
                break
            limit = int(step) - 1  # up to here nothing more is lost
            before += int(texts)
        return pd.DataFrame({"stratum": [rows.stratum.iloc[0]], "limit": [limit]})

    return counted.groupBy("stratum").applyInPandas(test, "stratum string, limit int")
