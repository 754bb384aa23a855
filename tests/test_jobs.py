"""Loading and storing jobs: typing rules, quarantine, versioned writes, reruns."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from staffwise.plans import ingest, warehouse
from staffwise.plans.tables import Workforce, type_employees
from staffwise.sources.avro import AvroUnavailable, avro_schema
from staffwise.sources.csv import load_csv_with_rejects
from staffwise.sources.raw import conform
from staffwise.sources.spec import DEPARTMENTS, EMPLOYEES
from tests.compare import assert_same_rows


def _root(scratch):
    return os.path.join(scratch, "jobs-" + uuid.uuid4().hex[:8])


def _employee(emp_no, birth="3/4/1970", hire="1/2/1990", last="", left2=0, **kw):
    """A made-up employee row for the typing tests."""
    row = dict(emp_no=emp_no, emp_title_id="st01", birth_date=birth, first_name="Ann", last_name="Lee",
               sex="F", hire_date=hire, no_of_projects=3, last_performance_rating="B", left2=left2,
               last_date=last)
    row.update(kw)
    return tuple(row[c] for c in EMPLOYEES.column_names)


def test_employee_typing_rules(spark):
    rows = [
        _employee(1),                                   # clean, unpadded dates
        _employee(2, birth="03/04/1970", last=None),    # padded date, NULL leaving date
        _employee(3, birth="3/4/70"),                   # two-digit year
        _employee(4, hire="1990-01-02"),                # ISO order
        _employee(5, birth="2/30/1970"),                # impossible day
        _employee(6, last=" "),                         # non-empty, unparsable leaving date
        _employee(7, hire=""),                          # empty required date
        _employee(8, sex=None),                         # missing required value
        _employee(9), _employee(9),                     # exact repeat counts once
        _employee(10), _employee(10, left2=1, last="5/6/2000"),   # two versions: both rejected
        _employee(11, last_name=None),                  # NULL last name is allowed
    ]
    raw = spark.createDataFrame(rows, EMPLOYEES.schema)
    result = type_employees(raw)
    ok = {r.emp_no: r for r in result.accepted.collect()}
    assert sorted(ok) == [1, 2, 9, 11]
    assert str(ok[2].birth_date) == "1970-03-04" and ok[2].last_date is None
    assert ok[1].last_date is None
    bad = [(r.emp_no, r.reason, r.copies) for r in result.rejected.collect()]
    reasons = {e: r for e, r, _ in bad}
    assert reasons[3] == "bad_birth_date" and reasons[4] == "bad_hire_date"
    assert reasons[5] == "bad_birth_date" and reasons[6] == "bad_last_date"
    assert reasons[7] == "missing_hire_date" and reasons[8] == "missing_sex"
    assert sum(1 for e, _, _ in bad if e == 10) == 2
    assert not set(ok) & {e for e, _, _ in bad}


def test_ingest_job_stores_typed_quarantine_and_counts(spark, odd, scratch):
    root = _root(scratch)
    typed = ingest.ingest(spark, odd, "employees", database="ingest_test", root=root)
    expected = Workforce.from_raw(spark, odd).employees
    assert_same_rows(typed, [tuple(r) for r in expected.collect()])
    quarantine = spark.table("ingest_test.employees_quarantine")
    assert typed.join(quarantine, "emp_no", "left_semi").count() == 0
    counts = spark.table("ingest_test.employees_ingest_counts").collect()[0]
    raw_count = spark.read.parquet(f"{odd}/employees.parquet").count()
    assert counts.input_rows == raw_count
    assert counts.accepted_rows == typed.count()
    assert counts.rejected_rows == quarantine.count()
    again = ingest.ingest(spark, odd, "employees", database="ingest_test", root=root)
    assert again.count() == typed.count()


def test_dept_emp1_is_idempotent(spark, odd, scratch):
    stored = ingest.materialize_dept_emp1(spark, odd, database="dept_emp1_test", root=_root(scratch))
    from staffwise.operators.dedup import keep_greatest
    assert_same_rows(keep_greatest(stored, "emp_no", "dept_no"), [tuple(r) for r in stored.collect()])
    assert stored.groupBy("emp_no").count().filter("count > 1").count() == 0


def test_report_set_folders_read_back(spark, small, scratch):
    root = _root(scratch)
    saved = {r.report_name: r.records for r in warehouse.save_report_set(spark, small, root, "rs_test").collect()}
    assert set(saved) == set(warehouse.REPORT_SET)
    for name, records in saved.items():
        assert spark.table(f"rs_test.{name}").count() == records
        assert records == warehouse.REPORT_SET[name](spark, small).count()
        assert os.path.isdir(os.path.join(root, "reports", "rs_test", name))


def test_avro_needs_the_avro_module(spark, small, scratch):
    df = spark.read.parquet(f"{small}/departments.parquet")
    with pytest.raises(AvroUnavailable):
        from staffwise.sources.avro import publish_avro
        spark.sql("CREATE DATABASE IF NOT EXISTS avro_test")
        df.write.saveAsTable("avro_test.departments")
        publish_avro(spark, df, "avro_test", "departments", os.path.join(_root(scratch), "av"))
    assert spark.table("avro_test.departments").count() == df.count()  # the earlier table is still there


def test_avro_schema_keeps_types_and_nulls():
    import json
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("n", T.LongType())])
    parsed = json.loads(avro_schema(schema, "t"))
    assert parsed["fields"][0]["type"] == ["null", {"type": "int", "logicalType": "date"}]
    assert parsed["fields"][1]["type"] == ["null", "long"]


def test_csv_loader_handles_quotes_bom_crlf_and_bad_rows(spark, scratch):
    folder = _root(scratch)
    os.makedirs(folder)
    path = os.path.join(folder, "departments.csv")
    # Made-up department rows: a byte-order mark, quoted values, CRLF line ends,
    # a short row and no final newline.
    text = '﻿dept_no,dept_name\r\n"d001","Treasury"\r\n"d002","Ops, Central"\r\n"d003"\r\nd004,Sales'
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows, rejects = load_csv_with_rejects(spark, path, DEPARTMENTS)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("d001", "Treasury"), ("d002", "Ops, Central"), ("d004", "Sales")]
    assert len(rejects.collect()) == 1


def test_csv_loader_types_numbers_by_position(spark, scratch):
    folder = _root(scratch)
    os.makedirs(folder)
    path = os.path.join(folder, "employees.csv")
    header = ",".join(EMPLOYEES.column_names)
    # Made-up employee rows; the second has text in a number column.
    lines = [header, "1,st01,3/4/1970,Ann,Lee,F,1/2/1990,3,B,0,", "2,st01,3/4/1970,Bo,Li,M,1/2/1990,x,B,0,"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows, rejects = load_csv_with_rejects(spark, path, EMPLOYEES, quote=None)
    assert [r.emp_no for r in rows.collect()] == [1]
    assert len(rejects.collect()) == 1
    assert conform(rows, EMPLOYEES).schema == EMPLOYEES.schema
