"""Importing every table of a relational database over JDBC, in parallel.

A table with a numeric key is read by ``numPartitions`` tasks, each taking a
range of the key between its minimum and maximum; other tables are read by
one task. Table names come from the database's own catalog.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staffwise.session import new_run_id, storage_root
from staffwise.sources import store

# Catalog query listing the user tables, by database product.
TABLE_LIST_SQL = {
    "mysql": "(SELECT table_name AS t FROM information_schema.tables WHERE table_schema = DATABASE()) q",
    "postgresql": "(SELECT table_name AS t FROM information_schema.tables WHERE table_schema = 'public') q",
    "derby": "(SELECT tablename AS t FROM sys.systables WHERE tabletype = 'T') q",
}


def _product(url: str) -> str:
    return url.split(":")[1].lower()


def list_tables(spark: SparkSession, url: str, properties: Mapping[str, str]) -> list[str]:
    """Names of the user tables of the database at ``url``."""
    query = TABLE_LIST_SQL[_product(url)]
    rows = spark.read.jdbc(url, query, properties=dict(properties)).collect()
    return sorted(r[0] for r in rows)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]):
    """(min, max) of the key column, read by the database itself."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=dict(properties)).collect()[0]
    return row[0], row[1]


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               key: str | None = None, partitions: int = 8) -> DataFrame:
    """One table, split into key ranges when a numeric key is given."""
    props = dict(properties)
    if key:
        lo, hi = key_bounds(spark, url, table, key, props)
        if lo is not None and hi is not None and hi > lo:
            return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                                   numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def import_tables(spark: SparkSession, url: str, properties: Mapping[str, str],
                  keys: Mapping[str, str] | None = None, tables: Sequence[str] | None = None,
                  partitions: int = 8) -> dict[str, DataFrame]:
    """Every table of the database, keyed by name (lazy frames)."""
    keys = {k.lower(): v for k, v in (keys or {}).items()}
    names = list(tables) if tables else list_tables(spark, url, properties)
    return {
        name.lower(): read_table(spark, url, name, properties, keys.get(name.lower()), partitions)
        for name in names
    }


def import_and_store(spark: SparkSession, url: str, properties: Mapping[str, str], database: str = "imported",
                     keys: Mapping[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Import every table and store each as a new version of a catalog table;
    returns (table_name, records) as read back."""
    root = storage_root(spark, root)
    run_id = new_run_id()
    out = []
    for name, df in import_tables(spark, url, properties, keys).items():
        stored = store.publish_table(spark, df, database, name, root, run_id)
        out.append((name, stored.count()))
    return spark.createDataFrame(out, "table_name string, records bigint")
