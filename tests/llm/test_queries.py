"""The corpus jobs as a data folder is given to them, and the whole pipeline.

All texts, addresses and vectors are made up for these tests.
"""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from staffwise.llm import queries

WORDS = ["".join(random.Random(k).choices("abcdefghilmnoprstu", k=3 + k % 6)) for k in range(250)]
GOOD, BAD = range(1, 301), range(301, 451)
#: Ids of planted documents: copies but for white space, copies with one changed word, a null and an empty text.
COPIES, NEAR, NULL, EMPTY = [1001, 1002, 1003], [1101, 1102, 1103, 1104], 1201, 1202


def prose(seed, count=120):
    return random.Random(seed).choices(WORDS, k=count)


def texts():
    found = {k: " ".join(prose(k)).capitalize() + "." for k in GOOD}
    found |= {k: " ".join(word.upper() + "!!" for word in prose(k)) for k in BAD}
    found |= {k: separator.join(prose(7001)) for k, separator in zip(COPIES, [" ", "  ", "\n"])}
    for place, k in enumerate(NEAR):
        words = prose(7002)
        words[20 + 20 * place] = f"changed{'abcd'[place]}"
        found[k] = " ".join(words)
    return found | {NULL: None, EMPTY: ""}


TEXTS = texts()
HOSTS = ["example.com", "www.example.com", "a.WWW.example.com", "myexample.com", "Shop.net", "net", "site.org"]
PATHS = ["", "/", "/en/", "/en/7", "/en", "/es/1?x=/fr/", "/fr/#top", "/de/en/"]
PAGES = [(k, f"http://{host}{path}", f"<p>{k % 9}</p>") for k, (host, path) in enumerate((h, p) for h in HOSTS for p in PATHS)] + [(900, None, None)]
VECTORS = np.random.default_rng(6).normal(size=(700, 12)).astype("float32")


def write(spark, folder, labels):
    docs = [(k, text, "en" if k % 2 else "fr", "web", len(text or "")) for k, text in TEXTS.items()]
    vectors = [(k, k % 10, x.tolist()) for k, x in enumerate(VECTORS)] + [(700, 1, None), (701, None, [1.0] * 12), (702, 1, [None] * 12)]
    for name, rows, schema in [
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("pages", PAGES, "page_id long, url string, html string"),
        ("embeddings", vectors, "vec_id long, label int, embedding array<float>"),
    ]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("corpus"), [(k, int(k in GOOD), 0) for k in [*GOOD, *BAD]])


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_pipeline_keeps_one_of_each_good_text(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in rows}
    assert set(GOOD) <= kept and not kept & set(BAD)
    assert kept & {*COPIES, *NEAR} == {COPIES[1], NEAR[0]}  # the longest of the exact copies, the first of the near ones
    filled = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 2048


def test_held_out_labels_change_no_score(spark, folder, tmp_path):
    turned = write(spark, tmp_path / "turned", [(k, int((k in GOOD) != held_out(k)), 0) for k in [*GOOD, *BAD]])
    before, after = (by_id(queries.quality_scores(spark, each)) for each in (folder, turned))
    assert set(before) == set(TEXTS) and before == after
    assert all(row.held_out == held_out(k) and row.predicted == (row.score >= 0.5) for k, row in before.items())
    assert np.mean([before[k].predicted == (k in GOOD) for k in [*GOOD, *BAD] if held_out(k)]) > 0.97


def test_exact_copies_equal_plain_grouping(spark, folder):
    groups = {}
    for k, text in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    found = by_id(queries.exact_copies(spark, folder))
    assert set(found) == set(TEXTS)
    for text, members in groups.items():
        stays = min(members, key=lambda k: (-len(TEXTS[k] or ""), k))
        for k in members:
            row = found[k]
            assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (stays, len(members), k == stays, hashlib.sha256(text.encode()).hexdigest())


def test_similar_documents_find_the_changed_copies(spark, folder):
    found = by_id(queries.similar_documents(spark, folder))
    planted = {k: COPIES[0] for k in COPIES} | {k: NEAR[0] for k in NEAR}
    assert {k: row.component_id for k, row in found.items()} == {k: planted.get(k, k) for k in TEXTS}


def test_token_jobs_cover_every_document(spark, folder):
    stored = sorted(by_id(queries.token_id_files(spark, folder)).values(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in stored] == sorted(TEXTS)
    assert [row.start for row in stored] == np.cumsum([0] + [row.n_tokens for row in stored[:-1]]).tolist()
    packed = by_id(queries.packed_sequences(spark, folder))  # no text is long enough to be cut
    assert {k: row.length for k, row in packed.items()} == {row.doc_id: row.n_tokens for row in stored}
    for k in (NULL, EMPTY):  # the end id alone
        assert next(row for row in stored if row.doc_id == k).ids_crc32 == zlib.crc32(b"\2\0\0\0")
        assert packed[k].ids_crc32 == zlib.crc32(b"\0\0\0\0")
    decoded = by_id(queries.round_trip_tokens(spark, folder))
    assert {k: row.decoded_sha256 for k, row in decoded.items()} == {k: hashlib.sha256((text or "").encode()).hexdigest() for k, text in TEXTS.items()}


def test_rule_verdicts_count_like_plain_code(spark, folder):
    found = by_id(queries.rule_verdicts(spark, folder))
    assert set(found) == set(TEXTS)
    for k, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        repeated = {at + step for at, window in enumerate(windows) if windows.count(window) > 1 for step in range(3)}
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_url_verdicts_follow_the_longest_rule(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = by_id(queries.url_verdicts(spark, folder), "page_id")
    assert set(found) == {page for page, _, _ in PAGES}
    for page, url, _ in PAGES:
        host, path = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url).groups() if url else ("", "")
        fits = [rule for rule in rules if ("." + host.lower()).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        rule = max(fits, key=len, default=None)
        assert (found[page].host, found[page].path, found[page].rule, found[page].verdict) == (host.lower(), path, rule, rules.get(rule, "allow"))


def test_archived_pages_refer_to_the_first_equal_one(spark, folder):
    found, first = by_id(queries.archived_pages(spark, folder), "page_id"), {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        refers = first.setdefault(payload, page)
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if refers == page else ("revisit", refers))


def test_hard_negatives_equal_a_full_search(spark, folder):
    whole = np.floor(256 * VECTORS.astype(float)).astype(int)
    labels = np.array([(k % 10 + (k % 7 == 0)) % 10 for k in range(len(whole))])
    expected = set()
    for anchor in range(0, len(whole), 50):
        scores = whole @ whole[anchor]
        order = [int(k) for k in np.lexsort((np.arange(len(whole)), -scores)) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            fits = [k for k in order if labels[k] != labels[anchor] and 50 * scores[positive] <= 100 * scores[k] <= 95 * scores[positive]]
            expected |= {(anchor, positive, rank, k, int(scores[positive]), int(scores[k])) for rank, k in enumerate(fits[:3], 1)}
    rows = queries.hard_negative_vectors(spark, folder).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def test_vector_jobs_equal_plain_algebra(spark, folder):
    exact, found = VECTORS.astype(float), {}
    for row in queries.nearest_vectors(spark, folder).collect():
        found.setdefault(row.query_id, {})[row.rank] = row.vec_id
    hits = 0
    for query in range(0, 700, 100):
        order = np.argsort(((exact - exact[query]) ** 2).sum(1), kind="stable")
        hits += len(set(order[1:11].tolist()) & set(found[query].values()))
    assert hits >= 0.9 * 10 * 7
    with_label_null = np.vstack([exact, np.ones((1, 12))])  # whitening needs no label
    x = np.floor(1024 * with_label_null) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = queries.whitened_vectors(spark, folder).collect()
    assert len(rows) == 8 * 701 and {row.n for row in rows} == {701} and rows[0].identity_error <= 1e-4
    plain = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    place = {701: 700}
    for row in rows:
        assert abs(row.whitened) == pytest.approx(abs(plain[place.get(row.vec_id, row.vec_id), row.component - 1]), abs=1e-6)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-4)
