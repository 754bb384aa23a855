"""Each report with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from staffwise.plans import reports
from staffwise.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

REPORTS = [n for n in available() if hasattr(reports, n)]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_reference_sql(spark, name, scale, request):
    source = request.getfixturevalue(scale)
    df = getattr(reports, name)(spark, source)
    cols, rows = duckdb_rows(reference_sql(name), source)
    assert [c.lower() for c in cols] == df.columns
    assert_same_rows(df, rows)
