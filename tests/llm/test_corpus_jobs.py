"""Each corpus job against a plain computation on small rows with odd ones among them.

All texts are made up for these tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from staffwise.llm import (exact_dedup, licenses, merge_queue, nearest, packing, quality, similarity_join, token_files,
                           url_templates, warc)
from staffwise.llm.pieces import SPLIT_PATTERN, vocabulary_encoder
from staffwise.llm.storage import Workspace

WORDS = "the of to river stone über año 中文 mill harbour lantern quiet 42 don't naïve".split()


def sentence(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


BASE = [f"w{k}" for k in range(300)]
TEXTS = [
    (1, "alpha beta gamma delta epsilon zeta"), (2, "alpha  beta\ngamma delta epsilon zeta"), (3, None), (4, ""), (5, " \t\n"),
    (6, " ".join(BASE)), (7, " ".join(BASE[:295] + ["new"] * 5)), (8, " ".join(BASE[:150])), (9, "ALPHA beta gamma delta epsilon zeta"),
    (10, "short one"), (11, "short one"), (12, sentence(1, 30_000)), (13, "x" * 50_000), (14, sentence(2, 400) + "\n\n \r\nend "),
    (15, " ".join(BASE[5:] + ["new"])), (16, "Released under the MIT License. CC-BY and cc by"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row, a null id and columns whose names clash with those of the jobs."""
    rows = [(i, text, f"d{i}", 1) for i, text in TEXTS] + [(16, TEXTS[-1][1], "d16", 1), (None, "nobody", "none", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, length int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_cached_words_encode_like_the_library(tokenizer):
    encode = vocabulary_encoder(vocabulary("byte_bpe_50k.json"))
    pick = random.Random(3)
    parts = [" ", " ", "\n", "\t", "\r", "a", "B", "é", "'s", "'", "12", ".", "\xa0", "中", "\x1c", "²", "😀", "_", "<|endoftext|>", "\0"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer(text), repr(text)


def test_token_files_round_trip(spark, docs, empty, tokenizer):
    folder = Workspace(spark, "test").folder("ids")
    token_files.write_tokens(docs, folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    rows = sorted(token_files.token_digests(spark, folder).collect(), key=lambda row: row.start)
    texts, start = dict(TEXTS) | {None: "nobody"}, 0
    assert [row.doc_id for row in rows] == [None, *range(1, 17), 16]
    for row in rows:
        ids = np.array(tokenizer(texts[row.doc_id]) + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [row.doc_id for row in token_files.read_tokens(spark, folder, 4, 6).collect()] == [4, 5, 6]
    none = Workspace(spark, "test").folder("ids")
    token_files.write_tokens(empty, none, vocabulary("byte_bpe_50k.json"), end_id=2)
    assert token_files.token_digests(spark, none).count() == 0


def test_packing_places_every_piece_once(docs, empty, tokenizer):
    rows = packing.pack_documents(docs.filter("doc_id < 16"), vocabulary("byte_bpe_50k.json"), capacity=512).collect()
    for i, text in TEXTS[:-1]:
        ids = np.array(tokenizer(text) + [0], "<u4")
        pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.piece)
        assert [row.start for row in pieces] == np.cumsum([0] + [row.length for row in pieces[:-1]]).tolist()
        assert sum(row.length for row in pieces) == len(ids) and all(row.length == 512 for row in pieces[1:])
        assert all(row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes()) for row in pieces)
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("lengths", [
    np.random.default_rng(1).integers(1, 2049, 20_000), np.random.default_rng(2).normal(700, 150, 20_000).clip(1, 2048).astype(int), np.full(7, 2048), np.array([1])])
def test_plan_uses_each_length_as_often_as_it_occurs_and_wastes_little(lengths):
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan, used = packing.plan_packing(histogram, 2048), {}
    for pattern, count in plan:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] = used.get(length, 0) + count
    assert used == histogram
    assert sum(count for _, count in plan) <= 1.02 * lengths.sum() / 2048 + 1


def test_most_sequences_come_from_patterns(monkeypatch):
    """Lengths as in running text; what patterns make is what best fit finds begun."""
    lengths, begun = np.random.default_rng(5).lognormal(6.5, 0.8, 60_000).clip(1, 2048).astype(int), []
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plain = packing.fill_best

    def watched(left, capacity, plan):
        begun.append(sum(count for _, count in plan))
        return plain(left, capacity, plan)

    monkeypatch.setattr(packing, "fill_best", watched)
    plan = packing.plan_packing(histogram, 2048)
    needed = sum(count for _, count in plan)
    assert begun[0] > needed / 2
    assert needed <= 1.001 * sum(count for _, count in plain(packing.Counter(histogram), 2048, []))


def test_license_labels(docs, empty):
    found = by_id(licenses.scan_licenses(docs))
    assert found[16].base_labels == "cc-by,mit" and found[16].n_base == 3  # in either of the equal rows
    assert (found[16].first_word, found[16].last_word, found[16].score) == (3, 8, 1.0)
    assert (found[3].n_words, found[3].n_base, found[3].labels, found[3].first_word) == (0, 0, "", None)
    assert found[12].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", dict(TEXTS)[12]))
    assert licenses.scan_licenses(empty).count() == 0


def test_notice_with_changed_words_is_found(spark):
    notice = next(text for label, text in licenses.NOTICES if label == "isc")
    changed = "foreword here " + notice.replace("copy, modify", "copy, kindly modify").replace("any purpose", "every purpose")
    found = licenses.scan_licenses(spark.createDataFrame([(1, changed), (2, notice[:30])], "doc_id long, text string"))
    assert {row.doc_id: row.labels for row in found.collect()} == {1: "isc", 2: ""}


def test_notice_needs_its_own_words_in_order(spark):
    texts = ["Licensed under CC BY 4.0. " * 2, "Photo: Licensed under CC BY 4.0.\n" * 40, "BY-NC 4.0 licensed under CC BY",
             "Licensed under CC BY-NC 4.0. " * 3, "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0."]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[k].labels for k in range(5)] == ["cc-by", "cc-by", "cc-by", "cc-by,cc-by-nc", "cc-by,cc-by-sa"]


def test_relatives_of_a_notice_are_told_apart(spark):
    texts = [text for label, text in licenses.NOTICES if label in ("gpl", "agpl", "lgpl")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate([*texts, texts[1] + ". " + texts[2]])), "doc_id long, text string")))
    assert [found[k].labels for k in range(4)] == ["gpl", "agpl", "lgpl", "agpl,lgpl"]


def test_license_phrases_equal_plain_search(spark):
    pick, parts = random.Random(12), ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "x", "é", "GNU"]
    texts = [pick.choice([" ", "-", ", ", "\n"]).join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(300)]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        assert (found[k].n_words, found[k].n_base, found[k].base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (found[k].first_word, found[k].last_word) == (min(places)[0] if places else None, max(places)[0] if places else None)


def test_failed_delivery_can_be_run_again(docs, spark):
    """The first run adds its texts to the index, but its result is never stored."""
    index = exact_dedup.DigestIndex(spark)
    lost = {row.doc_id for row in exact_dedup.new_documents(docs, index, "monday").collect()}
    assert {row.doc_id for row in exact_dedup.new_documents(docs, index, "monday").collect()} == lost and len(lost) > 5
    assert exact_dedup.new_documents(docs, index, "tuesday").count() == 0


def test_exact_copies_and_the_index_of_earlier_texts(spark, docs, empty):
    index = exact_dedup.DigestIndex(spark)
    found = by_id(exact_dedup.classify_copies(docs, index))
    assert (found[1].keep_id, found[1].group_size, found[1].kept) == (2, 2, False)  # the longer original stays
    assert found[3].keep_id == found[4].keep_id == 5 and found[10].keep_id == found[11].keep_id == 10
    assert found[1].text_sha256 == hashlib.sha256(b"alphabetagammadeltaepsilonzeta").hexdigest()
    assert exact_dedup.new_documents(docs, index).count() == 0
    fresh = exact_dedup.new_documents(docs, exact_dedup.DigestIndex(spark))
    assert fresh.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in fresh.collect()) == [0, 2, 5, 6, 7, 8, 9, 10, 12, 13, 14, 15, 16]
    later = spark.createDataFrame([(99, "alpha beta gamma delta epsilon zeta"), (100, "unseen")], "doc_id long, text string")
    assert [row.doc_id for row in exact_dedup.new_documents(later, index).collect()] == [100]
    assert exact_dedup.classify_copies(empty, exact_dedup.DigestIndex(spark)).count() == 0


def test_index_is_known_again_under_another_partition_setting(spark):
    folder = Workspace(spark, "test").folder("index")
    texts = spark.range(1000).selectExpr("id doc_id", "concat('text ', id) text")
    settings = {"spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        first = exact_dedup.DigestIndex(spark, "index_before", folder)
        assert exact_dedup.new_documents(texts, first).count() == 1000
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        again = exact_dedup.DigestIndex(spark, "index_after", folder)
        assert exact_dedup.new_documents(texts, again).count() == 0
        assert (again.buckets, exact_dedup.DigestIndex(spark, "index_before").buckets) == (4, 4)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_index_without_its_number_of_buckets_asks_for_it(spark):
    folder = Workspace(spark, "test").folder("index")
    spark.range(1).write.parquet(folder)
    with pytest.raises(ValueError, match="number of buckets"):
        exact_dedup.DigestIndex(spark, folder=folder)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 15])
def test_similar_groups_match_all_pairs(spark, docs, empty, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    pick = random.Random(5)
    rows = list(TEXTS)
    for k in range(100, 220):  # copies of one text, changed more and more
        words = list(BASE[:120])
        for _ in range(pick.randint(0, 9)):
            words[pick.randrange(120)] = f"changed{pick.random()}"
        rows.append((k, " ".join(words)))
    sets, component = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = by_id(similarity_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id is null").count() == 1 and kept.filter("doc_id in (2, 9, 11)").count() == 0
    assert similarity_join.similar_groups(empty).count() == 0


def test_large_groups_of_near_copies_are_dealt_in_proportion(spark):
    """20,000 documents, all but 30 of them linked to the first: each meets a few blocks, not all."""
    gathered = spark.range(20_000).selectExpr("0L pivot", "id doc_id", "500 n", "cast('' as binary) bitmap", "10 blocks")
    links = spark.range(1, 19_970).selectExpr("id a", "0L b")
    assert similarity_join.with_first(gathered).count() == 20_000 + 9
    dealt = similarity_join.with_unlinked(gathered, links)
    assert dealt.count() == 20_000 + 30 * 9
    assert dealt.groupBy("left", "right").count().agg({"count": "max"}).first()[0] < 2 * similarity_join.BLOCK


def test_nearest_matches_brute_force(spark):
    random_rows = np.random.default_rng(4).normal(size=(3000, 48)).astype("float32")
    random_rows[100:130] = random_rows[0]  # equal vectors tie
    rows = [(k, x.tolist()) for k, x in enumerate(random_rows)] + [
        (5000, None), (5100, [0.0] * 48), (5200, [float("nan")] * 48), (5300, [None] * 48), (5400, [1.0]), (None, [1.0] * 48)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = {}
    for row in nearest.nearest_neighbours(vectors, "vec_id % 100 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
    hits, exact = 0, random_rows.astype(float)
    for query in range(0, 3000, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = [(distance[k], k) for k in np.lexsort((np.arange(3000), distance))[:10]]
        hits += len({k for _, k in best} & {k for _, k in found[query]})
        assert all(score == pytest.approx(distance[k]) for score, k in found[query])
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.98 * 300
    assert [k for _, k in found[0]] == list(range(101, 111)) or [k for _, k in found[0]] == list(range(100, 110))
    assert nearest.nearest_neighbours(vectors.filter("false"), "true").count() == 0


def test_url_rules_and_templates(spark):
    urls = ["https://Example.com/en/1", "http://www.example.com/en/2?x", "http://a.example.com/de/", "https://x.net/es/1#t", None, "no scheme", "ftp://x.org"]
    rows = list(enumerate(urls)) + [(k, f"http://shop.net/es/{k}") for k in range(100, 160)] + [(k, f"http://shop.net/en/{k}") for k in range(200, 260)]
    found = {row.page_id: row for row in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(found[k].host, found[k].rule, found[k].verdict) for k in range(5)] == [
        ("example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"), ("a.example.com", "com/", "allow"),
        ("x.net", "net/es/", "block"), ("", None, "allow")]
    assert found[5].path == found[6].path == "" and found[6].host == "x.org"
    assert (found[200].verdict, found[200].template) == ("allow", "/en/*") and len(found) == len(rows)


def test_blocked_sections_do_not_taint_those_beside_them(spark):
    urls = [f"http://shop.net/{section}/{k}" for section in ["es", *(f"s{n}" for n in range(59))] for k in range(100)]
    urls += [f"http://small.net/{section}/{k}" for section, count in (("es", 4), ("fr", 4), ("de", 4), ("en", 20)) for k in range(count)]
    urls += [f"http://big.net/{section}/{k}" for section, count in (("es", 15), ("fr", 15), ("de", 2), ("en", 2000)) for k in range(count)]
    found = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert len(found) == len(urls)
    assert all((row.verdict == "block") == row.path.startswith(("/es/", "/fr/")) for row in found)


def test_pages_beside_almost_only_blocked_ones_are_blocked(spark):
    rules = [("shop.net", f"/item/{k}", "block") for k in range(10, 97)]
    paths = [f"/item/{k}" for k in range(10, 100)] + [f"/news/{k}" for k in range(50)]
    pages = spark.createDataFrame([(k, f"http://shop.net{path}") for k, path in enumerate(paths)], "page_id long, url string")
    found = {row.path: row for row in url_templates.judge_urls(pages, rules).collect()}
    assert (found["/item/98"].rule, found["/item/98"].verdict, found["/item/98"].template) == (None, "block", "/item/*")
    assert found["/news/7"].verdict == "allow"


def test_examples_block_their_templates_at_any_depth(spark):
    """A tenth of the addresses are labelled. Blocked and clean ones part on the sixth level of the path."""
    urls = [f"http://shop.org/a/b/c/d/{kind}/{k}/page" for kind in ("win-now", "guides") for k in range(400)]
    urls += [f"http://other.org/{k}/x/y/z/{k}" for k in range(40)] + ["http://deep.org" + "/a" * 900, None, "http://shop.org/new/1"]
    examples = spark.createDataFrame([(url, "block" if "win" in url else "allow", 1) for url in urls[:800:10]], "url string, verdict string, page_id int")
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls * 2)], "page_id long, url string, host string")
    found = url_templates.judge_urls(pages, [], examples).collect()
    assert len(found) == len(pages.collect()) and all((row.verdict == "block") == ("/win-now/" in row.path) for row in found)
    assert {row.template for row in found if "/win-now/" in row.path} == {"/a/b/c/d/win-now/*/page"}
    assert url_templates.judge_urls(pages.filter("false")).count() == 0


def test_rank_queue_encodes_like_tiktoken(docs, empty):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=merge_queue.load_vocabulary(path).ranks, special_tokens={})
    found = by_id(merge_queue.encode_and_decode(docs, path))
    for i, text in TEXTS:
        ids = library.encode_ordinary(text or "")
        assert (found[i].n_tokens, found[i].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert merge_queue.encode_and_decode(empty, path).count() == 0


def test_quality_separates_held_out_texts(spark, docs, empty):
    good = [(k, sentence(k, 40).capitalize() + ". " + sentence(-k, 20), 1) for k in range(1, 400)]
    bad = [(k, " ".join(w.upper() + "!!" for w in sentence(k, 40).split()), 0) for k in range(400, 800)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").repartition(4)
    model = quality.fit_quality(rows.drop("quality"), rows.select("doc_id", "quality").filter("doc_id % 3 > 0"))
    held = quality.with_score(rows.filter("doc_id % 3 = 0"), model).selectExpr("avg(int((score >= 0.5) = (row.quality = 1)))").first()[0]
    assert held > 0.95
    assert all(0 <= row.score <= 1 for row in quality.with_score(docs, model).collect())
    assert quality.good_documents(docs, model).columns == docs.columns
    untaught = quality.fit_quality(empty, rows.select("doc_id", "quality").filter("false"))
    assert {row.score for row in quality.with_score(docs, untaught).collect()} == {0.5}


def test_words_of_unlabelled_texts_have_vectors(spark):
    rows = spark.createDataFrame([(k, "river stone" if k < 40 else "lantern harbour") for k in range(80)], "doc_id long, text string")
    model = quality.fit_quality(rows, rows.filter("doc_id < 40").selectExpr("doc_id", "int(doc_id % 2) quality"))
    data = np.frombuffer(b"river stone lantern harbour", np.uint8)
    hashes = quality.words_and_forms(data, np.array([0, len(data)]))[0]
    assert len(hashes) == 4 and set(hashes) == set(model.words)


def test_archives_round_trip_and_look_up(spark):
    pages = [(k, f"http://host{k % 7}.example.org/p/{k}?q=ü", f"<p>{k % 40}</p>\r\n\r\nWARC/1.1") for k in range(120)]
    pages += [(500, None, None), (501, "http://host1.example.org/long", "é" * 3_000_000), (502, "http://host1.example.org/long", "")]
    space = Workspace(spark, "test")
    archives, index = space.folder("records"), space.folder("index")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), archives)
    warc.write_index(warc.read_archives(spark, archives), index)
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    found = {row.page_id: row for row in warc.read_index(spark, index).collect()}
    for page, _, html in pages:
        payload, refers = (html or "").encode(), first[html or ""]
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (found[page].record_type, found[page].refers_to) == (("response", None) if refers == page else ("revisit", refers))
    assert [payload.decode() for _, payload in warc.find_captures(spark, index, pages[8][1])] == [pages[8][2]]
    assert warc.find_captures(spark, index, "http://nowhere.example.org/") == []


def test_archives_are_cut_by_bytes(spark):
    """Texts that can't be compressed, so that each fills a bundle of its own."""
    pages = [(k, f"http://a.example/{k}", "".join(random.Random(k).choices(WORDS[5] + "abcdefghijklmnopqrstuvwxyz0123456789", k=6_000_000))) for k in range(10)]
    folder = Workspace(spark, "test").folder("large")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    assert spark.read.format("binaryFile").load(folder).select("path").count() >= 2
    found = {row.page_id: row.payload_bytes for row in warc.read_archives(spark, folder).collect()}
    assert found == {k: len(html.encode()) for k, _, html in pages}


def test_large_members_survive_padding():
    contents = [b"", b"a", os.urandom(17_000_000), b"z" * 100]
    data = b"".join(warc.member(x) + warc.PADDING for x in contents)
    assert [content for _, _, content in warc.members(data)] == contents
