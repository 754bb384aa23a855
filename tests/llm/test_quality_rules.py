"""Quality rules against plain counting, and their guarantee on held-out labels. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

from staffwise.llm import quality
from staffwise.llm.quality_rules import judge_quality, tail

WORDS = "the of to river stone über año 中文 mill harbour lantern quiet 42 don't naïve".split()


def text_of(seed, count):
    pick = random.Random(seed)
    return "".join(f"{word}-{pick.randrange(999)}{pick.choice(['  ', ' ', chr(10), ' '])}" for word in pick.choices(WORDS, k=count))


ODD = [None, "", " \n\t", "one", "a b c a b c", "x\nx\n x\nx\n\n", "#$ %&|<>* $", "A b\x0bc\x00d\xa0e é É", "same " * 5000, text_of(1, 40_000), "y" * 100_000, "a b\r\na b\na b\r\n"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_equal_plain_ones(spark):
    rows = [(i, text, None if i == 3 else "en", 7) for i, text in enumerate(ODD + [ODD[4]])] + [(None, "nobody", "en", 7), (4, ODD[4], "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(3)
    labels = spark.createDataFrame([(4, 1), (4, None), (None, 0)], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    assert Counter((row.doc_id, row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) for row in got) == Counter(
        (i, *counts(text)) for i, text, _, _ in rows)
    assert all(row.kept != row.base_failed for row in got)  # without proof nothing else is rejected
    assert judge_quality(docs.filter("false"), labels).count() == 0


def test_cutoffs_reject_junk_and_spare_good_texts_where_labels_prove_it(spark):
    """Two languages: one with enough labels, one with a few only."""
    texts = [text_of(k, 80) for k in range(1600)]
    rows = [(k, text.upper() if k % 4 == 0 else text, "en" if k < 1500 else "fr") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(1560)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in judge_quality(docs, labels).collect()}
    assert not any(kept[k] for k in range(0, 1500, 4))
    assert sum(kept[k] for k in range(1500) if k % 4) >= 0.98 * 1125
    assert all(kept[k] for k in range(1500, 1600))


def test_tail_is_the_binomial_sum():
    for lost, good, share in [(0, 10, 0.02), (3, 400, 0.02), (7, 1000, 0.01), (2, 50, 0.1)]:
        exact = sum(math.comb(good, k) * share**k * (1 - share)**(good - k) for k in range(lost + 1))
        assert math.isclose(tail(lost, good, share), exact, rel_tol=1e-9)
    assert tail(5, 100, 0.02) == 1


def test_a_word_beyond_the_frequent_ones_can_decide_the_score(spark, monkeypatch):
    """Texts differ in one word only, and neither of the two words is frequent enough to have learned contexts."""
    monkeypatch.setattr(quality, "MOST_WORDS", 6)
    pick = random.Random(4)
    rows = [(k, " ".join(pick.choices(WORDS[:6], k=20) + [("quagga", "plover")[k % 2]])) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, quality int")
    scores = {row.row.doc_id: row.score for row in quality.with_score(docs, quality.fit_quality(docs, labels)).collect()}
    assert sum((scores[k] >= 0.5) == k % 2 for k in range(600, 900)) > 285
