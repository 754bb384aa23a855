"""The corpus jobs over a data folder, each applied to its whole table.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``labels.parquet``. Vocabulary files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import (
    exact_dedup,
    hard_negatives,
    licenses,
    merge_queue,
    nearest,
    packing,
    quality,
    quality_rules,
    similarity_join,
    token_files,
    url_templates,
    warc,
    whitening,
)
from staffwise.llm.storage import Workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as Parquet lists, and describe what the files hold."""
    out = Workspace(spark, "token-files").folder("ids")
    token_files.write_tokens(table(spark, folder, "documents"), out, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.token_digests(spark, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=0, capacity=2048)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Tell for every document which of its exact copies stays."""
    return exact_dedup.classify_copies(table(spark, folder, "documents"), exact_dedup.DigestIndex(spark))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80 % of their five-word shingles."""
    return similarity_join.similar_groups(table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label the licences that every document names or quotes."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual byte-pair vocabulary and decode it again."""
    return merge_queue.encode_and_decode(table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 100 = 0", count=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address."""
    return url_templates.judge_urls(table(spark, folder, "pages"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels the classifier never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier fitted on labelled rows outside the held-out third."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.filter(~held_out()))
    return quality.with_score(docs.select("doc_id", "text"), model).select(
        "row.doc_id", F.coalesce(held_out("row.doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, index them, and list what the index says of each page."""
    space = Workspace(spark, "archives")
    archives, index = space.folder("records"), space.folder("index")
    warc.write_archives(table(spark, folder, "pages"), archives)
    warc.write_index(warc.read_archives(spark, archives), index)
    return warc.read_index(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding. Every seventh embedding counts under the next label,
    so that clusters are no longer pure and near vectors of other labels exist."""
    vectors = table(spark, folder, "embeddings").withColumn("label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives.mine_hard_negatives(vectors, "vec_id % 50 = 0")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tell for every document whether the quality rules keep it, with cutoffs proved on labelled rows outside the held-out third."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels").filter(~held_out()))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight leading principal components, whitened."""
    return whitening.whiten(table(spark, folder, "embeddings"))
