"""Loading raw tables from delimited text files.

Columns are taken by position into the declared schema: the header row is
skipped, not trusted. Rows that do not fit the schema (too few fields, text in
a number column) are returned separately with their raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.sources.spec import TableSpec

CORRUPT = "_raw_line"


def _reader(spark: SparkSession, spec: TableSpec, quote: str | None, sep: str, multi_line: bool):
    schema = T.StructType(spec.schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("encoding", "UTF-8")
        .option("multiLine", multi_line)
    )
    if quote:
        reader = reader.option("escape", quote)  # a quote inside quoted text is doubled
    # An empty quote character turns quoting off, so quotes stay literal.
    return reader.option("quote", quote if quote is not None else "")


def load_csv_with_rejects(spark: SparkSession, path: str, spec: TableSpec, quote: str | None = '"',
                          sep: str = ",", multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): rows in the raw schema of ``spec``; rejects hold the raw
    line (and whatever fields parsed) of every row that could not be read into it.

    ``multi_line`` allows line breaks inside quoted text; each file is then read by
    one task, so large tables should come as several files."""
    df = _reader(spark, spec, quote, sep, multi_line).csv(path)
    # A trailing carriage return (CRLF files) is not part of the last value.
    last = spec.column_names[-1]
    if isinstance(dict(spec.columns)[last], T.StringType):
        df = df.withColumn(last, F.regexp_replace(F.col(last), "\r$", ""))
    rows = df.filter(F.col(CORRUPT).isNull()).select(spec.column_names)
    # The parsed fields are kept beside the raw line; the CSV source also
    # refuses to read the raw-line column on its own.
    rejects = df.filter(F.col(CORRUPT).isNotNull()).select(
        *spec.column_names, F.col(CORRUPT).alias("raw_line"), F.lit("unreadable_row").alias("reason")
    )
    return rows, rejects


def load_csv(spark: SparkSession, path: str, spec: TableSpec, quote: str | None = '"', sep: str = ",") -> DataFrame:
    """Rows of a delimited file in the raw schema of ``spec``."""
    return load_csv_with_rejects(spark, path, spec, quote, sep)[0]
