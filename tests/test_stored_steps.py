"""Jobs that go over their rows several times build them once, store them, and then read only those."""

import datetime as dt

import pytest
from staffwise.plans.tables import workforce


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_date_is_parsed_once(spark, small):
    plan = optimized(workforce(spark, small).employees)
    assert plan.count("M/d/yyyy") == 3
