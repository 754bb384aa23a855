"""Attrition bands, quarantine and load counts on hand-made rows."""

import pytest

from staffwise.plans import ingest, reports
from staffwise.sources.spec import EMPLOYEES


@pytest.fixture(scope="module")
def folder(spark, small, scratch):
    """Made-up staff beside the real lists: one person twice, one in two versions, one with two faults."""
    good = (1, "s0001", "1/2/1970", "Ada", "Stone", "F", "3/4/2000", 3, "A", 0, "")
    rows = [good, good, (2, "s0001", "1/2/1971", "Bo", None, "M", "3/4/2001", 3, "A", 1, "5/5/2003"),
            (3, "s0001", "1/2/1972", "Cy", "Reed", "M", "3/4/2001", 1, "B", 0, None), (3, "s0001", "1/2/1972", "Cy", "Reed", "M", "3/4/2001", 2, "B", 0, None),
            (4, None, "2/30/1972", "Di", "Hall", "F", "3/4/2003", 1, "B", 0, "soon")]
    path = f"{scratch}/wanted"
    spark.createDataFrame(rows, EMPLOYEES.schema).write.parquet(f"{path}/employees.parquet")
    spark.createDataFrame([(1, 100), (1, 300), (2, 200), (9, 400), (9, None)], "emp_no long, salary int").write.parquet(f"{path}/salaries.parquet")
    for name in ("departments", "titles", "dept_emp", "dept_manager"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


def test_attrition_by_tenure_band(spark, folder):
    rows = {tuple(row) for row in reports.attrition_by_tenure_band(spark, folder).collect()}
    assert rows == {(3, 1, 0, 0.0), (2, 1, 1, 1.0)}


def test_salary_bands_hold_each_employee_once(spark, folder):
    rows = sorted(tuple(row) for row in reports.salary_band_attrition(spark, folder).collect())
    assert [row[1] for row in rows] == [100, 100, 200, 200, 200, 300, 300, 400, 400, 400]
    assert {row[0]: row[2:] for row in rows if row[2]} == {3: (1, 1, 1.0), 6: (1, 0, 0.0)}
    assert all(row[4] is None for row in rows if not row[2])


def test_quarantine_names_every_column_at_fault(spark, folder):
    rows = sorted((row.emp_no, row.reason, row.copies) for row in ingest.employee_quarantine(spark, folder).collect())
    assert rows == [(3, "emp_no", 1), (3, "emp_no", 1), (4, "emp_title_id,birth_date,last_date", 1)]


def test_load_counts_add_up(spark, folder):
    rows = {row.table_name: row for row in ingest.ingest_counts(spark, folder).collect()}
    assert len(rows) == 6 and tuple(rows["employees"])[1:] == (6, 2, 3, 1) and tuple(rows["salaries"])[1:] == (5, 4, 1, 0)
    assert all(row.input_rows == row.accepted_rows + row.rejected_rows + row.merged_rows for row in rows.values())
