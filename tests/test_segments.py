"""Group reports return the rows of their reference SQL, and hide or list what they promise."""

from collections import Counter

import pytest

from staffwise.plans import segments
from staffwise.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["attrition_subtotals", "attrition_patterns", "anonymous_extract"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_reference_sql(spark, name, scale, request):
    source = request.getfixturevalue(scale)
    df = getattr(segments, name)(spark, source)
    cols, rows = duckdb_rows(reference_sql(name), source)
    assert cols == df.columns
    assert_same_rows(df, rows)


def test_nobody_stands_out_in_the_extract(spark, small):
    for k in (3, 40):
        rows = segments.anonymous_extract(spark, small, k).collect()
        assert min(Counter((row.sex, row.birth_decade, row.title, row.dept_name) for row in rows).values()) >= k


def test_wider_patterns_are_listed_too(spark, small):
    found = {tuple(row)[:4]: row.leavers for row in segments.attrition_patterns(spark, small).collect()}
    for pattern, leavers in found.items():
        for place, value in enumerate(pattern):
            wider = pattern[:place] + (None,) + pattern[place + 1:]
            assert value is None or wider == (None,) * 4 or found[wider] >= leavers
