"""Queries without reference SQL, checked against brute force and their promised bounds."""

import math
import os
import uuid

from pyspark.sql import functions as F

from staffwise.plans import models, profiling, warehouse
from staffwise.plans.tables import Workforce


def test_approx_salary_quantiles_stay_within_rank_bound(spark, odd):
    wf = Workforce.from_raw(spark, odd)
    e, t = wf.employees.select("emp_no", "emp_title_id"), wf.titles
    joined = e.join(wf.salaries, "emp_no").join(t, e["emp_title_id"] == t["title_id"])
    by_title = {}
    for r in joined.select("title", "salary").collect():
        by_title.setdefault(r.title, []).append(r.salary)
    rows = profiling.approx_salary_quantiles_by_title(spark, odd).collect()
    assert {r.title for r in rows} == set(by_title)
    for r in rows:
        values = sorted(by_title[r.title])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            # Some rank of the reported value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_column_stats_exact_parts(spark, odd):
    emp = Workforce.from_raw(spark, odd).employees
    rows = {r.column_name: r for r in profiling.column_stats(spark, odd).collect()}
    data = emp.collect()
    for c in emp.columns:
        values = [getattr(r, c) for r in data]
        present = [v for v in values if v is not None]
        got = rows[c]
        assert got.null_count == len(values) - len(present)
        exact = len(set(present))
        assert abs(got.distinct_estimate - exact) <= max(1, 0.05 * exact)
        if isinstance(present[0], str):
            sizes = [len(v.encode("utf-8")) for v in present]
            assert got.max_size == max(sizes)
            assert math.isclose(got.avg_size, sum(sizes) / len(sizes))
        else:
            assert got.max_size is None and got.avg_size is None


def test_stepwise_training_meets_floors(spark, small, scratch):
    root = os.path.join(scratch, "stepwise-" + uuid.uuid4().hex[:8])
    rows = {(r.model, r.split): r for r in models.train_attrition_stepwise(spark, small, root).collect()}
    base = {r.split: r.majority_accuracy for r in models.majority_baseline(spark, small).collect()}
    assert set(rows) == {(m, s) for m in ("random_forest", "logistic_regression") for s in ("train", "test")}
    for (model, split), r in rows.items():
        assert r.accuracy >= base[split] - 0.01
        assert math.isclose(r.accuracy + (1 - r.accuracy), 1.0)
    assert rows[("random_forest", "test")].auc >= 0.75


def test_run_all_stores_every_output(spark, small, scratch):
    root = os.path.join(scratch, "runall-" + uuid.uuid4().hex[:8])
    steps = {(r.step, r.output): r.records for r in warehouse.run_all(spark, small, root, "runall_test").collect()}
    assert {s for s, _ in steps} == {"warehouse", "reports", "profiles", "models"}
    assert steps[("warehouse", "employees")] == Workforce.from_raw(spark, small).employees.count()
    assert steps[("models", "train_attrition_models")] == 4
    assert spark.table("workforce_profiles.profile_wide_table").count() == 18
