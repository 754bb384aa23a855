"""Removal of exact copies against a digest index that lasts from one delivery to the next.

Two texts are copies when they are identical without their white space. The index is
a table with one row per known text, bucketed and sorted by the text's digest, so new
data meets it in a sort-merge join that moves only the new side. All steps are
DataFrame operations on digests; only ``new_documents`` carries whole rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import Workspace, shared_folder

#: Beside an index's data, where Spark's readers skip it: the file that holds its number of buckets.
BUCKETS_FILE = "_buckets"

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text, 32 bytes."""
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def preference(length: Column, doc_id: Column) -> Column:
    """The greatest value marks the copy that stays: most code points, then smallest id, null ids last."""
    return F.struct(length.alias("length"), doc_id.isNotNull().alias("named"), (-doc_id).alias("negative_id"))


def settled_buckets(spark: SparkSession, folder: str, buckets: int | None) -> int:
    """The number of buckets that the index in ``folder`` was written with; a new index gets ``buckets``, which is stored."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, BUCKETS_FILE)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path):
        stored = files.open(path)
        try:
            return int(stored.readUTF())
        finally:
            stored.close()
    if buckets is None:
        if files.exists(path.getParent()) and len(files.listStatus(path.getParent())):
            raise ValueError(f"{folder} holds files but not its number of buckets; pass the number it was written with as buckets")
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = files.create(path, False)
    try:
        new.writeUTF(str(buckets))
    finally:
        new.close()
    return buckets


class DigestIndex:
    """The table of known texts: digest, keep_id (the document that stays), its length and the delivery that brought it.

    ``table`` and ``folder`` name a new or an earlier index; without them a new one
    is made in the shared folder. An earlier folder is registered again if the
    session's catalog has forgotten it, with the number of buckets it was written
    with: under another number, joins would look for digests in the wrong files.
    ``buckets`` is for a new index, or an earlier one that doesn't hold its number.
    """

    def __init__(self, spark: SparkSession, table: str | None = None, folder: str | None = None, buckets: int | None = None):
        self.spark = spark
        name = f"digest_index_{uuid.uuid4().hex}"
        self.table = table or name
        if spark.catalog.tableExists(self.table):
            about = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").filter("col_name = 'Num Buckets'").first()
            self.buckets = int(about.data_type)
            return
        folder = folder or f"{shared_folder(spark)}/{self.table}"
        self.buckets = settled_buckets(spark, folder, buckets)
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, length INT, delivery STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def known_before(self, delivery: str | None) -> DataFrame:
        """The digests that other deliveries brought."""
        return self.rows().filter(F.lit(delivery is None) | ~F.col("delivery").eqNullSafe(F.lit(delivery))).select("digest")

    def append(self, texts: DataFrame, delivery: str | None = None) -> None:
        """Add the texts (digest, keep_id, length; one row each) that the index lacks."""
        new = texts.join(self.rows().select("digest"), "digest", "left_anti")
        new.select("digest", "keep_id", "length", F.lit(delivery).cast("string").alias("delivery")).repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def classify_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Tell for each row of ``docs`` (doc_id, text) which document stays for its text, and add new texts to ``index``.

    Returns doc_id, keep_id, group_size (equal texts in ``docs``), kept and
    text_sha256. Of equal texts the longest original stays, then the smallest id; a
    text that the index knew stays with its earlier document. A null text is empty,
    and empty texts are equal. A repeated row counts each time and shares its
    original's fate; a null id stays only if all its copies have none.
    """
    space = Workspace(docs.sparkSession, "exact-copies")
    rows = space.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest(F.col("text")).alias("digest"),
                                  F.coalesce(F.length("text"), F.lit(0)).alias("length")), "digests")
    groups = rows.groupBy("digest").agg(F.count("*").alias("group_size"),
                                        F.max(preference(F.col("length"), F.col("doc_id"))).alias("best"))
    index.append(groups.select("digest", (-F.col("best.negative_id")).alias("keep_id"), F.col("best.length").alias("length")))
    stays = groups.select("digest", "group_size").join(index.rows().select("digest", "keep_id"), "digest")
    return rows.join(stays, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_documents(docs: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is new to ``index``, one for each text, which the index then knows.

    All columns stay as they are, whatever their names. The copy that stays is
    chosen as in ``classify_copies``; of repeated rows one stays. Name the ``delivery``
    wherever the index lasts: if a run fails before its result is stored, the same
    delivery can be run again and gets the same documents.
    """
    space = Workspace(docs.sparkSession, "new-documents")
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), digest(docs["text"]).alias("digest"),
                       F.coalesce(F.length(docs["text"]), F.lit(0)).alias("length"), docs["doc_id"].cast("long").alias("id"))
    # Spark keeps one row for each digest and task before the shuffle, so a large group of copies stays small.
    best_first = Window.partitionBy("digest").orderBy(F.desc("length"), F.asc_nulls_last("id"))
    one_each = rows.withColumn("place", F.row_number().over(best_first)).filter("place = 1")
    fresh = space.keep(one_each.join(index.known_before(delivery), "digest", "left_anti").select("row", "digest", "length", "id"), "fresh")
    index.append(fresh.select("digest", F.col("id").alias("keep_id"), "length"), delivery)
    return fresh.select("row.*")
