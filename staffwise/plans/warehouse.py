"""Whole-database jobs: rebuilding the warehouse, saving the report set,
publishing Avro copies and the complete batch run.

Every stored table is written as a new versioned folder and then registered
in the catalog, so a run that stops half-way leaves the previous tables
untouched, and a rerun starts over.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.plans import checks, profiling, reports
from staffwise.plans.ingest import DATABASE, counts_frame
from staffwise.plans.models import train_attrition_models
from staffwise.plans.tables import TYPERS, Workforce, dept_emp1_of
from staffwise.session import new_run_id, storage_root
from staffwise.sources import store
from staffwise.sources.avro import publish_avro
from staffwise.sources.raw import read_all_raw
from staffwise.sources.spec import TABLE_ORDER

WAREHOUSE_TABLES = TABLE_ORDER + ["dept_emp1"]
CHECKS = {
    "null_violations": checks.null_violations,
    "duplicate_keys": checks.duplicate_keys,
    "orphan_references": checks.orphan_references,
    "width_violations": checks.width_violations,
}


def refresh_warehouse(spark: SparkSession, source: str, database: str = DATABASE,
                      root: str | None = None) -> DataFrame:
    """Rebuild ``database`` from the raw tables of ``source``.

    1. All six raw tables are checked; the violations are written first.
    2. The six typed tables and dept_emp1 are written, each with its
       quarantine and counts, to new folders of this run.
    3. Only then is the database dropped, created again and every table
       registered, so no partial set of tables is ever visible.
    Returns (table_name, records) counted by reading each stored table back.
    """
    root = storage_root(spark, root)
    run_id = new_run_id()
    base = f"{root}/{database}"
    raw = read_all_raw(spark, source)
    paths: dict[str, str] = {}
    for name, check in CHECKS.items():
        paths[f"check_{name}"] = store.write_version(check(spark, raw), f"{base}/check_{name}", run_id)
    typed = {}
    for t in TABLE_ORDER:
        result = TYPERS[t](raw[t])
        result.classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            paths[t] = store.write_version(result.accepted, f"{base}/{t}", run_id)
            typed[t] = spark.read.parquet(paths[t])
            q = f"{t}_quarantine"
            paths[q] = store.write_version(result.rejected.withColumn("run_id", F.lit(run_id)), f"{base}/{q}", run_id)
            c = f"{t}_ingest_counts"
            counts = counts_frame(raw[t], typed[t], spark.read.parquet(paths[q]), t, run_id)
            paths[c] = store.write_version(counts.coalesce(1), f"{base}/{c}", run_id)
        finally:
            result.classified.unpersist()
    paths["dept_emp1"] = store.write_version(dept_emp1_of(typed["dept_emp"]), f"{base}/dept_emp1", run_id)

    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}`")
    for name, path in paths.items():
        store.register_table(spark, database, name, path)
    rows = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(t).alias("table_name"), "records")
        for t in WAREHOUSE_TABLES
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def warehouse_tables(spark: SparkSession, source: str, database: str = DATABASE,
                     root: str | None = None) -> Workforce:
    """The stored warehouse tables, rebuilding them when the database is missing."""
    if not spark.catalog.databaseExists(database) or not all(
        spark.catalog.tableExists(f"{database}.{t}") for t in WAREHOUSE_TABLES
    ):
        refresh_warehouse(spark, source, database, root)
    return Workforce.from_catalog(spark, database)


# The batch of SQL reports saved together, with their default parameters.
REPORT_SET = {
    "employee_salaries": reports.employee_salaries,
    "hired_in_year": reports.hired_in_year,
    "title_managers": reports.title_managers,
    "employee_departments": reports.employee_departments,
    "name_search": reports.name_search,
    "department_roster": reports.department_roster,
    "multi_department_roster": reports.multi_department_roster,
    "last_name_counts": reports.last_name_counts,
    "tenure_day_frequencies": reports.tenure_day_frequencies,
    "attrition_by_department": reports.attrition_by_department,
    "age_by_department": reports.age_by_department,
    "headcount_by_title": reports.headcount_by_title,
}


def save_report_set(spark: SparkSession, source, root: str | None = None,
                    database: str = "workforce_reports") -> DataFrame:
    """Compute each report of the set and write it, with all its rows, to its
    own folder ``reports/<name>/<run>``; catalog table ``database.<name>``
    points at the newest output. Returns (report_name, records) read back."""
    root = storage_root(spark, root)
    run_id = new_run_id()
    out = []
    for name, report in REPORT_SET.items():
        df = report(spark, source)
        df = df.toDF(*[c.lower() for c in df.columns])
        stored = store.publish_table(spark, df, database, name, f"{root}/reports", run_id)
        out.append(stored.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("report_name"), "records"))
    result = out[0]
    for r in out[1:]:
        result = result.unionByName(r)
    return result


def publish_avro_tables(spark: SparkSession, source: str, database: str = DATABASE,
                        avro_database: str = "workforce_avro", root: str | None = None) -> DataFrame:
    """Copy the seven warehouse tables to Snappy Avro with published schema
    files and external tables; returns (table_name, records) read back through
    the external tables."""
    root = storage_root(spark, root)
    warehouse_tables(spark, source, database, root)
    run_id = new_run_id()
    out = []
    for t in WAREHOUSE_TABLES:
        folder = f"{root}/{avro_database}/{t}/{run_id}"
        table = publish_avro(spark, spark.table(f"{database}.{t}"), avro_database, t, folder)
        out.append(table.agg(F.count(F.lit(1)).alias("records")).select(F.lit(t).alias("table_name"), "records"))
    result = out[0]
    for r in out[1:]:
        result = result.unionByName(r)
    return result


def run_all(spark: SparkSession, source: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """The whole batch run: rebuild the warehouse, save the report set and the
    profiles from the stored tables, then train, evaluate and save both
    pipelines. Returns one row per stored output with its row count."""
    root = storage_root(spark, root)
    run_id = new_run_id()
    steps = []
    loaded = refresh_warehouse(spark, source, database, root)
    steps.append(loaded.select(F.lit("warehouse").alias("step"), F.col("table_name").alias("output"), "records"))
    wf = Workforce.from_catalog(spark, database)
    saved = save_report_set(spark, wf, root)
    steps.append(saved.select(F.lit("reports").alias("step"), F.col("report_name").alias("output"), "records"))
    for name, job in (
        ("profile_wide_table", profiling.profile_wide_table),
        ("salary_histogram", profiling.salary_histogram),
        ("salary_density_histogram", profiling.salary_density_histogram),
        ("salary_kernel_density", profiling.salary_kernel_density),
        ("attrition_linear_screen", profiling.attrition_linear_screen),
    ):
        stored = store.publish_table(spark, job(spark, wf), "workforce_profiles", name, f"{root}/profiles", run_id)
        steps.append(stored.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit("profiles").alias("step"), F.lit(name).alias("output"), "records"))
    metrics = train_attrition_models(spark, wf, root)
    steps.append(metrics.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("models").alias("step"), F.lit("train_attrition_models").alias("output"), "records"))
    result = steps[0]
    for s in steps[1:]:
        result = result.unionByName(s)
    return result
