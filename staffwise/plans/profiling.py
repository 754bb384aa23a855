"""Profiles and distributions of the workforce data.

Profiles describe the wide employee table that feeds the models; the salary
distributions describe every typed salary row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import distribution as D
from staffwise.operators import profile as P
from staffwise.plans.tables import workforce
from staffwise.sources.store import stored

WIDE_NUMERIC = ["emp_no", "no_of_projects", "left", "age", "tenure_years", "salary"]
WIDE_CATEGORICAL = [
    "emp_title_id", "birth_date", "first_name", "last_name", "sex", "hire_date",
    "last_performance_rating", "last_date", "title_id", "title", "dept_no", "dept_name",
]
SCREEN_COLUMNS = ["no_of_projects", "age", "tenure_years", "salary"]


def numeric_profile(spark: SparkSession, source) -> DataFrame:
    """Exact statistics of each numeric column of the wide table."""
    return P.numeric_profile(stored(workforce(spark, source).wide.select(WIDE_NUMERIC), "wide_numbers"), WIDE_NUMERIC)


def approx_numeric_profile(spark: SparkSession, source) -> DataFrame:
    """The numeric profile with estimated distinct counts and quantiles, in one pass."""
    return P.approx_numeric_profile(workforce(spark, source).wide, WIDE_NUMERIC)


def categorical_profile(spark: SparkSession, source) -> DataFrame:
    """Counts, missing share and cardinality of each non-numeric wide column."""
    return P.categorical_profile(workforce(spark, source).wide, WIDE_CATEGORICAL)


def profile_wide_table(spark: SparkSession, source) -> DataFrame:
    """Every wide column in one result."""
    return P.profile(stored(workforce(spark, source).wide, "wide"))


def column_stats(spark: SparkSession, source) -> DataFrame:
    """Table statistics of the typed employees table."""
    return P.column_stats(workforce(spark, source).employees)


def salary_histogram(spark: SparkSession, source, bins: int = 10) -> DataFrame:
    """Salary counts in equal-width bins."""
    return D.histogram(workforce(spark, source).salaries, "salary", bins)


def salary_density_histogram(spark: SparkSession, source) -> DataFrame:
    """Salary histogram with unit area, Freedman-Diaconis bins."""
    return D.density_histogram(workforce(spark, source).salaries, "salary")


def salary_kernel_density(spark: SparkSession, source, points: int = 100) -> DataFrame:
    """Gaussian kernel density of salaries."""
    return D.kernel_density(workforce(spark, source).salaries, "salary", points)


def attrition_linear_screen(spark: SparkSession, source) -> DataFrame:
    """Least-squares line of the left flag on each numeric feature."""
    return D.linear_screen(workforce(spark, source).wide, "left", SCREEN_COLUMNS)


def approx_salary_quantiles_by_title(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Salary quartiles and 90th percentile per title from mergeable sketches,
    so a title holding a large share of rows costs one sketch per task."""
    wf = workforce(spark, source)
    e, t = wf.employees.select("emp_no", "emp_title_id"), wf.titles
    joined = e.join(wf.salaries, "emp_no").join(t, e["emp_title_id"] == t["title_id"])
    agg = joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "title",
        "n",
        *[F.element_at("_q", i + 1).cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )
