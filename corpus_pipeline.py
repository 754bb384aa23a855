"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the source tables. All but the last return documents with their columns
unchanged. ``run`` writes each stage's result and hands on what it reads back, so a
failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm import exact_dedup, packing, quality, queries, similarity_join
from staffwise.llm.storage import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = queries.table(spark, folder, "labels").filter(~queries.held_out())
    return quality.good_documents(docs, quality.fit_quality(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.new_documents(docs, exact_dedup.DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similarity_join.one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    space = Workspace(spark, "corpus")
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
