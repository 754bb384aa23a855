"""Loading jobs: type each raw table, store it, quarantine what cannot be typed.

Each job writes a new version of three catalog tables in ``database``:
``<table>`` (typed rows), ``<table>_quarantine`` (rejected rows with their raw
values, a reason and the number of identical copies) and
``<table>_ingest_counts`` (input, accepted and rejected rows). The typed and
rejected rows come from one persisted classification pass.
"""

from __future__ import annotations

import string

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import is_blank_or_null, parse_mdy
from staffwise.operators.dedup import count_copies, count_versions
from staffwise.plans.tables import DATE_COLUMNS, TYPERS, dept_emp1_of, workforce
from staffwise.session import new_run_id, storage_root
from staffwise.sources import store
from staffwise.sources.csv import load_csv_with_rejects
from staffwise.sources.raw import read_raw
from staffwise.sources.spec import EMPLOYEES, RAW_TABLES

DATABASE = "workforce"


def counts_frame(raw: DataFrame, accepted: DataFrame, rejected: DataFrame, table: str, run_id: str) -> DataFrame:
    """One row of bookkeeping: raw rows in, typed rows out, rows rejected."""
    n_ok = accepted.agg(F.count(F.lit(1))).scalar()
    n_bad = rejected.agg(F.count(F.lit(1))).scalar()
    bad_copies = rejected.agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar()
    return raw.agg(F.count(F.lit(1)).alias("input_rows")).select(
        F.lit(table).alias("table_name"),
        "input_rows",
        n_ok.alias("accepted_rows"),
        n_bad.alias("rejected_rows"),
        bad_copies.alias("rejected_copies"),
        F.lit(run_id).alias("run_id"),
    )


def ingest(spark: SparkSession, source: str, table: str, database: str = DATABASE, root: str | None = None,
           run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Type raw table ``table`` from ``source`` and store typed rows, quarantine
    and counts as new versions. Returns the typed table as stored."""
    root = storage_root(spark, root)
    run_id = run_id or new_run_id()
    raw = read_raw(spark, source, table, fmt)
    result = TYPERS[table](raw)
    result.classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = store.publish_table(spark, result.accepted, database, table, root, run_id)
        rejected = result.rejected.withColumn("run_id", F.lit(run_id))
        quarantine = store.publish_table(spark, rejected, database, f"{table}_quarantine", root, run_id)
        store.publish_table(
            spark, counts_frame(raw, typed, quarantine, table, run_id).coalesce(1),
            database, f"{table}_ingest_counts", root, run_id,
        )
    finally:
        result.classified.unpersist()
    return typed


def ingest_departments(spark: SparkSession, source: str) -> DataFrame:
    """Typed departments keyed by code; conflicting codes are quarantined."""
    return ingest(spark, source, "departments")


def ingest_titles(spark: SparkSession, source: str) -> DataFrame:
    """Typed titles keyed by code; conflicting codes are quarantined."""
    return ingest(spark, source, "titles")


def ingest_employees(spark: SparkSession, source: str) -> DataFrame:
    """Typed employees with parsed dates; untypable rows and conflicting
    versions of one employee number are quarantined."""
    return ingest(spark, source, "employees")


def ingest_dept_emp(spark: SparkSession, source: str) -> DataFrame:
    """Typed department assignments, kept with their multiplicity."""
    return ingest(spark, source, "dept_emp")


def ingest_dept_manager(spark: SparkSession, source: str) -> DataFrame:
    """Typed department-manager pairs, kept with their multiplicity."""
    return ingest(spark, source, "dept_manager")


def ingest_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Typed salary rows, kept with their multiplicity."""
    return ingest(spark, source, "salaries")


def materialize_dept_emp1(spark: SparkSession, source: str, database: str = DATABASE,
                          root: str | None = None) -> DataFrame:
    """Store one department per employee (the greatest code) as table dept_emp1."""
    root = storage_root(spark, root)
    dept_emp = TYPERS["dept_emp"](read_raw(spark, source, "dept_emp")).accepted
    return store.publish_table(spark, dept_emp1_of(dept_emp), database, "dept_emp1", root, new_run_id())


def ingest_counts(spark: SparkSession, source: str, database: str = "workforce_counted",
                  root: str | None = None) -> DataFrame:
    """Load all six raw tables in one run and count their rows: read, accepted,
    rejected (each copy), and merged into an equal accepted row."""
    root, run_id = storage_root(spark, root), new_run_id()
    out = None
    for table in TYPERS:
        ingest(spark, source, table, database, root, run_id)
        counts = spark.table(f"{database}.{table}_ingest_counts").select(
            "table_name", "input_rows", "accepted_rows", F.col("rejected_copies").alias("rejected_rows"),
            (F.col("input_rows") - F.col("accepted_rows") - F.col("rejected_copies")).alias("merged_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def load_csv_tables(spark: SparkSession, folder: str, database: str = "workforce_csv",
                    root: str | None = None) -> DataFrame:
    """Load ``<folder>/<table>.csv`` for all six tables into their declared schemas.

    Stores the rows of each table and, as ``<table>_rejects``, the lines that do not
    fit. Returns per table the loaded rows, rejected lines, different rows and
    characters in all values, with empty text and NULL taken as the same."""
    root, run_id = storage_root(spark, root), new_run_id()
    out = None
    for table, spec in RAW_TABLES.items():
        rows, rejects = load_csv_with_rejects(spark, f"{folder}/{table}.csv", spec, multi_line=True)
        rows = store.publish_table(spark, rows, database, table, root, run_id)
        rejects = store.publish_table(spark, rejects, database, f"{table}_rejects", root, run_id)
        values = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in spec.column_names]
        different = rows.select(values).groupBy(spec.column_names).agg(F.count(F.lit(1)).alias("copies"))
        length = sum((F.length(c) for c in spec.column_names), F.lit(0).cast("bigint"))
        zero = F.lit(0).cast("bigint")
        summary = different.agg(
            F.coalesce(F.sum("copies"), zero).alias("records"), F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(length * F.col("copies")), zero).alias("characters"),
        ).select(F.lit(table).alias("table_name"), "records", rejects.agg(F.count(F.lit(1))).scalar().alias("rejected"),
                 "distinct_rows", "characters")
        out = summary if out is None else out.unionByName(summary)
    return out


def apply_employee_export(spark: SparkSession, export: DataFrame, database: str = DATABASE,
                          root: str | None = None) -> DataFrame:
    """Bring the stored employees up to date from a full export of typed employees.

    Returns one row per employee added, changed or removed, with the names of the
    changed columns. The differences are stored, as ``employee_changes``, before the
    table is replaced, so applying the same export again reports nothing."""
    root, run_id = storage_root(spark, root), new_run_id()
    columns = EMPLOYEES.column_names
    old = spark.table(f"{database}.employees").select("emp_no", F.struct(columns).alias("old"))
    both = old.join(export.select("emp_no", F.struct(columns).alias("new")), "emp_no", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = both.filter(F.size(differing) > 0).select(
        "emp_no", change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"))
    changes = store.publish_table(spark, changes, database, "employee_changes", root, run_id)
    store.publish_table(spark, export.select(columns), database, "employees", root, run_id)
    return changes


#: Known values of the coded columns that have no reference table.
SEXES = ["M", "F"]
RATINGS = ["S", "A", "B", "C", "PIP"]


def repair_codes(spark: SparkSession, source, database: str = "workforce_repaired",
                 root: str | None = None) -> DataFrame:
    """Repair the case and outer spaces of title, sex, rating and department codes.

    An unknown value becomes the one known value that equals it apart from outer
    spaces and the case of A to Z; without exactly one it stays. Stores the repaired
    employees and dept_emp, and returns every unknown value with its replacement."""
    wf, root, run_id = workforce(spark, source), storage_root(spark, root), new_run_id()

    def plain(value):
        return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)

    def listed(codes: DataFrame, column: str):
        return codes.agg(F.collect_set(column)).scalar()

    known = {
        "employees": {"emp_title_id": listed(wf.titles, "title_id"), "sex": F.lit(SEXES), "last_performance_rating": F.lit(RATINGS)},
        "dept_emp": {"dept_no": listed(wf.departments, "dept_no")},
    }
    out = None
    for table, lists in known.items():
        rows = getattr(wf, table)
        columns = rows.columns
        rows = rows.withColumns({f"known_{c}": codes for c, codes in lists.items()})

        def match(c: str):
            same = F.filter(f"known_{c}", lambda code: plain(code) == plain(F.col(c)))
            return F.when(~F.array_contains(f"known_{c}", F.col(c)) & (F.size(same) == 1), same[0])

        found = F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"),
            match(c).alias("repaired"), F.array_contains(f"known_{c}", F.col(c)).alias("known")) for c in lists])
        unknown = rows.select(F.inline(found)).filter("NOT known").groupBy(
            "table_name", "column_name", "value", "repaired").agg(F.count(F.lit(1)).alias("rows"))
        repaired = rows.select([F.coalesce(match(c), F.col(c)).alias(c) if c in lists else F.col(c) for c in columns])
        store.publish_table(spark, repaired, database, table, root, run_id)
        out = unknown if out is None else out.unionByName(unknown)
    return out


def employee_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """The raw employee rows that loading rejects, once each with their number of
    copies and the names of all columns at fault."""
    columns = EMPLOYEES.column_names
    raw = read_raw(spark, source, "employees").repartition(EMPLOYEES.key)
    rows = count_versions(count_copies(raw, columns, "copies"), EMPLOYEES.key, "versions")

    def at_fault(name: str):
        if name == EMPLOYEES.key:
            return F.col("versions") > 1
        unparsed = parse_mdy(name).isNull() if name in DATE_COLUMNS else F.col(name).isNull()
        if name in EMPLOYEES.required:
            return unparsed
        return ~is_blank_or_null(name) & unparsed if name in DATE_COLUMNS else F.lit(False)

    faults = F.array_compact(F.array(*[F.when(at_fault(name), F.lit(name)) for name in columns]))
    return rows.withColumn("reason", F.array_join(faults, ",")).filter("reason <> ''").select(*columns, "reason", "copies")
