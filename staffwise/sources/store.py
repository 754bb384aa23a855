"""Versioned storage of tables and models.

Every write goes to a new folder named after the run, so a write never
deletes or overwrites existing files, a failed run leaves earlier versions
intact, and readers never see half-written data. Publishing a table points a
catalog table at the new folder; saving a model records its folder in an
append-only registry, and loading takes the latest entry. Old versions are
kept for rollback; removing them is left to the storage retention policy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.session import new_run_id, storage_root


def write_version(df: DataFrame, folder: str, run_id: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` to ``folder/run_id``, a folder that must not exist yet."""
    path = f"{folder.rstrip('/')}/{run_id}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path


def stored(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """``df`` written once and read back, for jobs that read it several times and return lazy results."""
    spark = df.sparkSession
    path = write_version(df, f"{storage_root(spark, root)}/steps/{name}", new_run_id())
    return spark.read.schema(df.schema).parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, database: str, name: str, root: str,
                  run_id: str, fmt: str = "parquet") -> DataFrame:
    """Write a new version of table ``database.name`` and point the catalog at it.

    Returns the table as read back from the catalog.
    """
    path = write_version(df, f"{root}/{database}/{name}", run_id, fmt)
    register_table(spark, database, name, path, fmt)
    return spark.table(f"{database}.{name}")


def register_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Point catalog table ``database.name`` at the files in ``path``. The table
    is external, so dropping it later leaves the files in place."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)


def _registry(root: str) -> str:
    return f"{root}/models/_registry"


def save_model(spark: SparkSession, model, name: str, tag: str, root: str | None = None,
               run_id: str | None = None) -> str:
    """Save a fitted model or pipeline as a new version and register it."""
    root = storage_root(spark, root)
    run_id = run_id or new_run_id()
    path = f"{root}/models/{name}/{run_id}"
    model.write().save(path)
    entry = spark.createDataFrame(
        [(name, tag, path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), run_id)],
        "model_name string, tag string, path string, saved_at timestamp, run_id string",
    )
    entry.write.mode("append").parquet(_registry(root))
    return path


def latest_model_path(spark: SparkSession, name: str, tag: str, root: str | None = None) -> str | None:
    """The folder of the latest saved version of model ``name`` for ``tag``."""
    root = storage_root(spark, root)
    try:
        reg = spark.read.parquet(_registry(root))
    except Exception as exc:  # no model saved yet under this root
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    rows = (
        reg.filter((F.col("model_name") == name) & (F.col("tag") == tag))
        .orderBy(F.desc("saved_at"), F.desc("run_id"))
        .select("path")
        .limit(1)
        .collect()
    )
    return rows[0].path if rows else None
