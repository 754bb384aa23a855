"""Keeping one row per key, and separating clean keys from conflicting versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` holding the greatest ``value`` of its rows.

    Strings compare by code point (binary order), so ' d004' and 'D002' sort
    before 'd001'. A grouped ``max`` is combined map-side before the shuffle,
    so a key with very many rows costs one partial value per task, not one
    oversized window partition. Running it on its own output returns the
    same rows.
    """
    return df.groupBy(key).agg(F.max(value).alias(value))


def count_copies(df: DataFrame, columns: list[str], copies: str = "copies") -> DataFrame:
    """Distinct rows with their multiplicity. Repeated copies collapse map-side."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))


def count_versions(df: DataFrame, key: str, versions: str = "versions") -> DataFrame:
    """Attach to each distinct row the number of distinct rows sharing its key."""
    return df.withColumn(versions, F.count(F.lit(1)).over(Window.partitionBy(key)))


def reasons(*checks: tuple[Column, str]) -> Column:
    """An array of the names of the failing checks, empty when none fails."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.filter(flagged, lambda x: x.isNotNull())
