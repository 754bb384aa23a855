"""Attrition by groups of people: subtotals, telling patterns, and an extract that hides individuals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.plans.reports import salary_bands
from staffwise.plans.tables import Workforce, workforce

#: A pattern is listed from this many leavers per thousand people.
LEAST_LEAVERS_PER_1000 = 1


def placed(wf: Workforce) -> DataFrame:
    """All typed employees with their title and the name of their kept department, null where unknown."""
    titles = wf.titles.withColumnRenamed("title_id", "emp_title_id")
    return (wf.employees.join(titles, "emp_title_id", "left").join(wf.dept_emp1, "emp_no", "left")
            .join(wf.departments, "dept_no", "left"))


def attrition_subtotals(spark: SparkSession, source) -> DataFrame:
    """Headcount and attrition by department, title and sex, with every subtotal and the grand total.

    ``grouped_by`` names the columns that a row is about, so that a null among them means people
    whose value is unknown, and a null elsewhere means all people."""
    levels = ["dept_name", "title", "sex"]
    grouped = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in levels])
    counts = placed(workforce(spark, source)).cube(*levels).agg(
        grouped.alias("grouped_by"), F.count(F.lit(1)).alias("employees"), F.count_if(F.col("left2") == 1).alias("leavers"))
    # Without any employee there is no grand total either.
    return counts.filter("employees > 0").select("grouped_by", *levels, "employees", "leavers", (F.col("leavers") / F.col("employees")).alias("attrition_rate"))


def attrition_patterns(spark: SparkSession, source) -> DataFrame:
    """Combinations of rating, title, department and salary band, with how often such people leave.

    A pattern fixes one to four of the attributes and leaves the others null. Listed are those that
    enough leavers share. ``support`` is their share of all people, ``confidence`` the share of the
    pattern's people who left, and ``lift`` that share compared with everyone's.
    """
    wf = workforce(spark, source)
    fixed = ["last_performance_rating", "title", "dept_name", "salary_band"]
    rows = placed(wf).filter("title IS NOT NULL AND dept_name IS NOT NULL").join(salary_bands(wf.salaries), "emp_no")
    counts = rows.cube(*fixed).agg(F.grouping_id().alias("open"), F.count(F.lit(1)).alias("employees"), F.count_if(F.col("left2") == 1).alias("leavers"))
    everyone = F.col("open") == 2 ** len(fixed) - 1
    whole = Window.partitionBy(F.lit(1))  # over patterns, whose number does not grow with the people
    totals = counts.withColumns({f"all_{name}": F.max(F.when(everyone, F.col(name))).over(whole) for name in ("employees", "leavers")})
    listed = totals.filter(~everyone & (F.col("leavers") * 1000 >= LEAST_LEAVERS_PER_1000 * F.col("all_employees")))
    confidence = F.col("leavers") / F.col("employees")
    return listed.select(*fixed, "employees", "leavers", (F.col("leavers") / F.col("all_employees")).alias("support"),
                         confidence.alias("confidence"), (confidence / (F.col("all_leavers") / F.col("all_employees"))).alias("lift"))


def anonymous_extract(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Employee records in which every combination of sex, birth decade, title and department occurs
    at least ``k`` times.

    People in rarer combinations lose their department; those who are still rare among themselves
    lose their title too, and who is left after that is withheld. All this is decided on the counts
    of the combinations, so the people themselves are not moved or sorted.
    """
    hidden = ["sex", "birth_decade", "title", "dept_name"]
    rows = placed(workforce(spark, source)).withColumn("birth_decade", (F.floor(F.year("birth_date") / 10) * 10).cast("int"))
    counts = rows.groupBy(*hidden).agg(F.count(F.lit(1)).alias("people"), F.lit(None).cast("int").alias("shown"))
    for shown in (4, 3, 2):  # the first columns that stay
        left = F.when(F.col("shown").isNull(), F.col("people"))
        together = F.sum(left).over(Window.partitionBy(*hidden[:shown]))
        counts = counts.withColumn("shown", F.coalesce("shown", F.when(together >= k, shown)))
    released = counts.filter("shown IS NOT NULL").select("shown", *[F.col(name).alias(f"_{name}") for name in hidden])
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in hidden])
    return rows.join(released, same).select(
        "sex", "birth_decade", F.when(F.col("shown") > 2, F.col("title")).alias("title"), F.when(F.col("shown") > 3, F.col("dept_name")).alias("dept_name"),
        "no_of_projects", "last_performance_rating", "left2")
