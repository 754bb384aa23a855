"""Token ids of a corpus as Parquet files that can be read in part.

One row per document in ascending id order: ``ids`` is a list column that Parquet
writes dictionary-encoded (16 bits or fewer a token for vocabularies up to 65,536),
beside small metadata columns. Files are sorted by document id and carry row-group
statistics and page indexes, so reading a range of documents touches only its
pages, and reading the metadata touches no ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.pieces import vocabulary_encoder
from staffwise.llm.storage import ship_package

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, ids array<int>"

#: Row groups small enough that a reader skips most of a file, pages small enough for one document's ids.
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def encode_documents(texts: pa.Array, vocabulary: str, end_id: int) -> list[bytes]:
    """Ids of each text (null: empty) with the end id, as little-endian 32-bit integers."""
    encode, end = vocabulary_encoder(vocabulary), end_id.to_bytes(4, "little")
    return [encode(text) + end if text else end for text in texts.to_pylist()]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """The byte strings as an Arrow list column, without a Python integer for each id."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text; other columns are left out) and write the files to the new ``folder``.

    A null text is an empty one and gives only the end id. Rows with a null id come
    first, repeated rows stay, in any order among themselves. An empty table gives
    files without rows.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                encoded = encode_documents(rows.column(1), vocabulary, end_id)
                sizes = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts),
                     pa.array(sizes.astype(np.int32)), id_lists(encoded)],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "snappy")  # ids hardly shrink further
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .parquet(folder))


def read_tokens(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored rows, or those of documents ``first`` to ``last`` only."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(folder)
    if first is not None:
        rows = rows.filter(F.col("doc_id") >= first)
    return rows if last is None else rows.filter(F.col("doc_id") <= last)


def part_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids before each part, from the metadata columns: one row per written partition."""
    sizes = read_tokens(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: per document its place in the stream of all ids, its length and a checksum."""
    ship_package(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            raw, ends = memoryview(lists.flatten().to_numpy()).cast("B"), lists.value_lengths().to_numpy().cumsum()
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())],
                                             names=["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, folder).mapInArrow(
        digest, "doc_id long, part int, start_in_part long, n_tokens int, ids_crc32 long")
    return rows.join(part_starts(spark, folder), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
