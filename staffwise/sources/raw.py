"""Readers for the raw workforce tables.

Raw tables are read with their declared schema, so a file with extra columns or
different physical types is projected and cast to the specification rather
than trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.sources.spec import RAW_TABLES, TABLE_ORDER, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project and cast a frame to the raw column order and types of ``spec``."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table from ``source_dir/<name>.<fmt>``.

    The declared schema is given to the reader, so no job runs to infer it
    from file footers, and only the declared columns are read.
    """
    spec = RAW_TABLES[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        from staffwise.sources.csv import load_csv

        return load_csv(spark, path, spec)
    return conform(spark.read.format(fmt).schema(spec.schema).load(path), spec)


def read_all_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw tables, keyed by name."""
    return {name: read_raw(spark, source_dir, name, fmt) for name in TABLE_ORDER}
