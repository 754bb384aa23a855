"""CSV files, new employee exports and code repairs on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from staffwise.plans import ingest
from staffwise.plans.models import scrambled
from staffwise.plans.sql import reference_sql
from staffwise.sources import store
from staffwise.sources.spec import EMPLOYEES, RAW_TABLES
from tests.compare import assert_same_rows, duckdb_rows


def test_csv_tables_keep_odd_text_and_set_damaged_lines_aside(spark, scratch):
    # Made-up departments with every character that CSV has to protect.
    names = ['Research, "Core"', "two\nlines", " padded ", "Café", ""]
    folder = f"{scratch}/csv-tables"
    for table, spec in RAW_TABLES.items():
        rows = [(f"d{i}", name) for i, name in enumerate(names)] if table == "departments" else []
        lines = [",".join(spec.column_names)] + [f'{code},"{name.replace(chr(34), chr(34) * 2)}"' for code, name in rows]
        text = "\n".join([*lines, "broken-off"])
        spark.createDataFrame([(text,)], "line string").coalesce(1).write.text(f"{folder}/{table}.csv")
    counts = {row.table_name: row for row in ingest.load_csv_tables(spark, folder, "csv_test").collect()}
    stored = {row.dept_no: row.dept_name or "" for row in spark.table("csv_test.departments").collect()}
    assert stored == {f"d{i}": name for i, name in enumerate(names)}
    assert tuple(counts["departments"])[1:] == (5, 1, 5, 10 + sum(map(len, names)))
    assert tuple(counts["employees"])[1:] == (0, 1, 0, 0)
    assert spark.table("csv_test.salaries_rejects").first().raw_line == "broken-off"


def test_employee_export_reports_differences_once(spark, scratch):
    # Made-up employees.
    def person(number: int, left: int, last: dt.date | None, name: str | None = "Reed"):
        return (number, "st01", dt.date(1970, 1, 2), "Cy", name, "M", dt.date(2001, 3, 4), 3, "B", left, last)

    schema = ", ".join(f"{c} {'date' if c.endswith('_date') else t.simpleString()}" for c, t in EMPLOYEES.columns)
    stored = spark.createDataFrame([person(1, 0, None), person(2, 0, None), person(3, 0, None, None)], schema)
    export = spark.createDataFrame([person(1, 0, None), person(3, 1, dt.date(2020, 1, 1), None), person(4, 0, None)], schema)
    store.publish_table(spark, stored, "export_test", "employees", f"{scratch}/exports", "first")
    changes = ingest.apply_employee_export(spark, export, "export_test", f"{scratch}/exports")
    assert sorted(map(tuple, changes.collect())) == [(2, "removed", None), (3, "changed", "left2,last_date"), (4, "added", None)]
    assert_same_rows(spark.table("export_test.employees"), [tuple(row) for row in export.collect()])
    assert ingest.apply_employee_export(spark, export, "export_test", f"{scratch}/exports").count() == 0


def test_code_repairs_match_reference_sql_and_end_after_one_run(spark, odd):
    repairs = ingest.repair_codes(spark, odd, "repair_test")
    rows = duckdb_rows(reference_sql("repair_codes"), odd)[1]
    assert_same_rows(repairs, rows)
    left = {value for table, column, value, repaired, _ in rows if column == "sex" and repaired is None}
    stored = spark.table("repair_test.employees")
    assert {row.sex for row in stored.select("sex").distinct().collect()} == {"M", "F"} | left


def test_scrambling_moves_one_column_and_keeps_its_values(spark):
    rows = spark.range(500).select(F.col("id").alias("emp_no"), F.col("id").alias("a"), (F.col("id") * 2).alias("b"))
    out = scrambled(rows, ["a", "b"], groups=3).groupBy("scrambled").agg(
        F.count_distinct("a"), F.count_distinct("b"), F.count_if(F.col("a") == F.col("emp_no")), F.count_if(F.col("b") == 2 * F.col("emp_no")))
    assert {tuple(row) for row in out.collect()} == {(None, 500, 500, 500, 500), ("a", 500, 500, 0, 500), ("b", 500, 500, 500, 0)}
