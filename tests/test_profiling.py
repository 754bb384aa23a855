"""Profiles and distributions against reference SQL and direct computation."""

import math

import numpy as np
import pytest
from staffwise.plans import profiling

WITH_SQL = [
    "numeric_profile",
    "categorical_profile",
    "profile_wide_table",
    "salary_histogram",
    "salary_kernel_density",
    "attrition_linear_screen",
]


def test_density_histogram_integrates_to_one(spark, small):
    rows = profiling.salary_density_histogram(spark, small).collect()
    assert 1 <= len(rows) <= 50
    total = sum(r.density * (r.upper - r.lower) if r.upper > r.lower else r.density for r in rows)
    assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_density_histogram_bins_follow_freedman_diaconis(spark, small):
    sal = np.array([r.salary for r in profiling.workforce(spark, small).salaries.collect()], dtype=float)
    q25, q75 = np.quantile(sal, [0.25, 0.75])
    h = 2 * (q75 - q25) * len(sal) ** (-1 / 3)
    expected = min(math.ceil((sal.max() - sal.min()) / h), 50)
    assert len(profiling.salary_density_histogram(spark, small).collect()) == expected


def test_approx_profile_within_promised_error(spark, small):
    exact = {r.column_name: r for r in profiling.numeric_profile(spark, small).collect()}
    approx = {r.column_name: r for r in profiling.approx_numeric_profile(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.tot, a.n, a.nmiss, a.min, a.max) == (e.tot, e.n, e.nmiss, e.min, e.max)
        assert abs(a.cardinality - e.cardinality) <= 0.05 * e.cardinality


def test_column_stats_shape(spark, small):
    rows = {r.column_name: r for r in profiling.column_stats(spark, small).collect()}
    assert len(rows) == 11
    assert rows["emp_no"].data_type == "bigint" and rows["emp_no"].max_size is None
    assert rows["last_name"].data_type == "string" and rows["last_name"].max_size >= 1
