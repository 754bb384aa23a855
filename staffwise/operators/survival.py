"""How well predicted lengths of service fit the observed ones, some of which are not over yet."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def staying_share(rows: DataFrame, days: str, ended: str, day: int) -> DataFrame:
    """One row with ``staying``, the Kaplan-Meier estimate of the share that serves over ``day`` days.

    The window runs over the different lengths of service, not over people."""
    lengths = rows.groupBy(days).agg(F.count(F.lit(1)).alias("people"), F.count_if(ended).alias("ends"))
    at_risk = F.sum("people").over(Window.orderBy(F.desc(days)))
    return (lengths.withColumn("at_risk", at_risk).filter((F.col("ends") > 0) & (F.col(days) <= day))
            .agg(F.coalesce(F.product(1 - F.col("ends") / F.col("at_risk")), F.lit(1.0)).alias("staying")))


def concordance(rows: DataFrame, days: str, ended: str, predicted: str, period: int = 30, step: float = 0.02) -> float | None:
    """Of the pairs whose shorter service is over, the share in which it was also predicted to be shorter.

    Services are compared by periods of so many days, and predictions by bands that are ``step`` wide
    on a logarithmic scale. Pairs in one period are left out, pairs in one band count half. So the
    driver gets one row per period and band, few thousands at any number of people. None without pairs.
    """
    period_of, band = F.floor(F.col(days) / period), F.floor(F.log(F.greatest(F.col(predicted), F.lit(1.0))) / step)
    cells = (rows.filter(F.col(predicted).isNotNull()).groupBy(period_of.alias("period"), band.alias("band"))
             .agg(F.count(F.lit(1)).alias("people"), F.count_if(ended).alias("ends")).toPandas())
    if cells.empty:
        return None
    people, ends = (cells.pivot_table(index="period", columns="band", values=name, fill_value=0).to_numpy(float) for name in ("people", "ends"))
    later = np.vstack([people[::-1].cumsum(0)[::-1][1:], np.zeros(people.shape[1])])
    above = later[:, ::-1].cumsum(1)[:, ::-1] - later
    pairs = (ends * later.sum(1, keepdims=True)).sum()
    return float((ends * (above + later / 2)).sum() / pairs) if pairs else None
