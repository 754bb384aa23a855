"""Forecasts against plain computations and on staff whose true behaviour is known."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from staffwise.operators.survival import concordance, staying_share

DAY = dt.date(2021, 6, 30)


def test_concordance_and_staying_share_equal_plain_ones(spark):
    pick = np.random.default_rng(2)
    days, predicted, ended = pick.integers(1, 9000, 600), np.exp(pick.normal(8, 2, 600)), pick.random(600) < 0.5
    rows = spark.createDataFrame(pd.DataFrame({"days": days, "ended": ended, "predicted": predicted}))
    pairs = (days[:, None] < days) & ended[:, None]
    exact = (pairs & (predicted[:, None] < predicted)).sum() / pairs.sum()
    assert abs(concordance(rows, "days", "ended", "predicted") - exact) < 0.005
    staying = np.prod([1 - (ended & (days == day)).sum() / (days >= day).sum() for day in np.unique(days[ended]) if day <= 1826])
    assert np.isclose(staying_share(rows, "days", "ended", 1826).first().staying, staying)
    assert concordance(rows.filter("false"), "days", "ended", "predicted") is None
