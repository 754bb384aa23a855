"""Workforce reports: pay, headcount, age, tenure and attrition.

Every report takes ``(spark, source)`` where ``source`` is a folder of raw
tables or a ``Workforce`` bundle (for example the stored warehouse tables), plus
optional parameters whose defaults answer the standard questions. Reports
return whole results; only the top-k reports keep a limited number of rows,
and they break ties on a total order.

Joins to ``departments`` and ``titles`` are left to the planner: both are
small dimensions, so the size-checked automatic broadcast (and adaptive
execution at run time) picks a broadcast hash join without a hint. Joins
between employees, assignments and salaries share the key ``emp_no``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.measures import tenure_days, tenure_years_date, tenure_years_flag
from staffwise.plans.tables import Workforce, workforce


def as_of_date(spark: SparkSession, source) -> DataFrame:
    """The date at which ages and tenures are measured: the latest hire or leaving date."""
    return workforce(spark, source).as_of


def enriched_employees(spark: SparkSession, source) -> DataFrame:
    """Typed employees plus age and tenure in years at the as-of date."""
    return workforce(spark, source).enriched


def tenure_measures(spark: SparkSession, source) -> DataFrame:
    """Each employee's tenure in the three definitions, side by side."""
    wf = workforce(spark, source)
    a = F.col("as_of_date")
    return wf.with_as_of(wf.employees).select(
        "emp_no",
        tenure_years_flag("hire_date", "last_date", "left2", a).alias("tenure_years_flag"),
        tenure_years_date("hire_date", "last_date", a).alias("tenure_years_date"),
        tenure_days("hire_date", "last_date", a).alias("tenure_days"),
    )


def wide_employee_table(spark: SparkSession, source) -> DataFrame:
    """Employees with age, tenure, title, salary and their single department."""
    return workforce(spark, source).wide


def employee_departments(spark: SparkSession, source) -> DataFrame:
    """Each employee's single kept department."""
    return workforce(spark, source).employee_departments.select(
        "emp_no", "last_name", "first_name", "dept_name"
    )


def employee_salaries(spark: SparkSession, source) -> DataFrame:
    """Each employee's number, names, sex and salary, one row per salary row."""
    wf = workforce(spark, source)
    return wf.employees.join(wf.salaries, "emp_no").select(
        "emp_no", "last_name", "first_name", "sex", "salary"
    )


def hired_in_year(spark: SparkSession, source, year: int = 1986) -> DataFrame:
    """Employees hired in one calendar year.

    Written as a half-open date range rather than ``year(hire_date) = y`` so
    that the predicate stays a plain comparison on stored, typed tables.
    """
    e = workforce(spark, source).employees
    start, end = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    return e.filter((F.col("hire_date") >= F.lit(start)) & (F.col("hire_date") < F.lit(end))).select(
        "first_name", "last_name", "hire_date"
    )


def _managers(wf: Workforce) -> DataFrame:
    t = wf.titles
    e = wf.employees.select("emp_no", "emp_title_id", "last_name", "first_name")
    return (
        wf.dept_manager.join(wf.departments, "dept_no")
        .join(e, "emp_no")
        .join(t, e["emp_title_id"] == t["title_id"])
    )


def title_managers(spark: SparkSession, source, title: str = "Manager") -> DataFrame:
    """Department managers whose job title is exactly ``title``."""
    wf = workforce(spark, source)
    t = wf.titles.filter(F.col("title") == title)
    e = wf.employees.select("emp_no", "emp_title_id", "last_name", "first_name")
    joined = (
        wf.dept_manager.join(wf.departments, "dept_no")
        .join(e, "emp_no")
        .join(t, e["emp_title_id"] == t["title_id"])
    )
    return joined.select("dept_no", "dept_name", "emp_no", "last_name", "first_name", "title")


def department_managers(spark: SparkSession, source) -> DataFrame:
    """Every department manager with names, department name and title, whatever the title."""
    return _managers(workforce(spark, source)).select(
        "dept_no", "dept_name", "emp_no", "last_name", "first_name", "title"
    )


def name_search(spark: SparkSession, source, first: str = "Hercules", prefix: str = "B") -> DataFrame:
    """Employees with first name ``first`` whose last name starts with ``prefix``
    (exact, case-sensitive matching)."""
    e = workforce(spark, source).employees
    return e.filter((F.col("first_name") == first) & F.col("last_name").startswith(prefix)).select(
        "first_name", "last_name", "sex"
    )


def department_roster(spark: SparkSession, source, department: str = "Sales") -> DataFrame:
    """Members of one department, by each employee's single kept department."""
    return multi_department_roster(spark, source, [department])


def multi_department_roster(
    spark: SparkSession, source, departments: Sequence[str] = ("Sales", "development")
) -> DataFrame:
    """Members of any of several departments, each once under their kept department.

    The department is chosen per employee first and filtered after; the filter
    on department names is applied to the small departments table before the join.
    """
    wf = workforce(spark, source)
    d = wf.departments.filter(F.col("dept_name").isin(list(departments)))
    return (
        wf.employees.join(wf.dept_emp1, "emp_no")
        .join(d, "dept_no")
        .select("emp_no", "last_name", "first_name", "dept_name")
    )


def last_name_counts(spark: SparkSession, source) -> DataFrame:
    """How many employees share each last name (exact spelling), most common first."""
    e = workforce(spark, source).employees
    return (
        e.groupBy("last_name")
        .agg(F.count(F.lit(1)).alias("last_name_cnt"))
        .orderBy(F.desc("last_name_cnt"), F.asc_nulls_last("last_name"))
    )


def top_last_names(spark: SparkSession, source, k: int = 100) -> DataFrame:
    """The k most common last names, ties broken by name (null last), ranked 1 to k.

    The sort-and-limit runs as a distributed top-k; the rank is numbered over
    the at most k surviving rows.
    """
    counts = last_name_counts(spark, source)
    order = [F.desc("last_name_cnt"), F.asc_nulls_last("last_name")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def salary_by_title(spark: SparkSession, source) -> DataFrame:
    """Average, highest and lowest salary per job title, over every salary row."""
    wf = workforce(spark, source)
    e, t = wf.employees.select("emp_no", "emp_title_id"), wf.titles
    joined = e.join(wf.salaries, "emp_no").join(t, e["emp_title_id"] == t["title_id"])
    return joined.groupBy("title").agg(
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


def tenure_distribution_by_date(spark: SparkSession, source) -> DataFrame:
    """Headcount per whole-year tenure, tenure ended by the leaving date when there is one."""
    wf = workforce(spark, source)
    t = tenure_years_date("hire_date", "last_date", F.col("as_of_date")).alias("tenure_years")
    return (
        wf.with_as_of(wf.employees).select(t)
        .groupBy("tenure_years")
        .agg(F.count(F.lit(1)).alias("tenure_cnt"))
        .orderBy(F.desc("tenure_cnt"), "tenure_years")
    )


def tenure_distribution_by_flag(spark: SparkSession, source) -> DataFrame:
    """Headcount per whole-year tenure, tenure ended by the leaving date only for
    people flagged as left; leavers without a date form the NULL group."""
    wf = workforce(spark, source)
    return (
        wf.enriched.groupBy("tenure_years")
        .agg(F.count(F.lit(1)).alias("tenure_cnt"))
        .orderBy(F.desc("tenure_cnt"), "tenure_years")
    )


def tenure_day_frequencies(spark: SparkSession, source) -> DataFrame:
    """Frequency of frequencies: for each group size n, how many distinct tenures
    in days are shared by exactly n employees."""
    wf = workforce(spark, source)
    days = wf.with_as_of(wf.employees).select(
        tenure_days("hire_date", "last_date", F.col("as_of_date")).alias("days")
    )
    per_duration = days.groupBy("days").agg(F.count(F.lit(1)).alias("duration_cnt"))
    return (
        per_duration.groupBy("duration_cnt")
        .agg(F.count(F.lit(1)).alias("duration_dist"))
        .orderBy(F.desc("duration_dist"), "duration_cnt")
    )


def attrition_by_department(spark: SparkSession, source) -> DataFrame:
    """Total, working and departed employees per department and sex (as stored)."""
    wf = workforce(spark, source)
    return wf.employee_departments.groupBy("dept_name", "sex").agg(
        F.count("left2").alias("total_count"),
        F.count_if(F.col("left2") == 0).alias("working_count"),
        F.sum("left2").alias("left_count"),
    )


def age_by_department(spark: SparkSession, source) -> DataFrame:
    """Youngest, oldest and mean age per department at the as-of date."""
    wf = workforce(spark, source)
    joined = wf.enriched.join(wf.dept_emp1, "emp_no").join(wf.departments, "dept_no")
    return joined.groupBy("dept_name").agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), F.avg("age").alias("avg_age")
    )


def headcount_by_title(spark: SparkSession, source) -> DataFrame:
    """Employees per job title, counted as salary rows, largest first."""
    wf = workforce(spark, source)
    e, t = wf.employees.select("emp_no", "emp_title_id"), wf.titles
    joined = wf.salaries.join(e, "emp_no").join(t, e["emp_title_id"] == t["title_id"])
    return (
        joined.groupBy("title")
        .agg(F.count("salary").alias("emp_count"))
        .orderBy(F.desc("emp_count"), "title")
    )


def tenure_by_department(spark: SparkSession, source) -> DataFrame:
    """Mean whole-year tenure (ended by the left flag) per kept department, highest first."""
    wf = workforce(spark, source)
    joined = wf.enriched.join(wf.dept_emp1, "emp_no").join(wf.departments, "dept_no")
    return (
        joined.groupBy("dept_name")
        .agg(F.avg("tenure_years").alias("tenure"))
        .orderBy(F.desc_nulls_last("tenure"), "dept_name")
    )


def tenure_days_by_department(spark: SparkSession, source) -> DataFrame:
    """Mean tenure in days per department over every assignment row (not deduplicated)."""
    wf = workforce(spark, source)
    days = wf.with_as_of(wf.employees).select(
        "emp_no", tenure_days("hire_date", "last_date", F.col("as_of_date")).alias("days")
    )
    joined = days.join(wf.dept_emp, "emp_no").join(wf.departments, "dept_no")
    return (
        joined.groupBy("dept_name")
        .agg(F.avg("days").alias("avg_tenure_days"))
        .orderBy(F.desc_nulls_last("avg_tenure_days"), "dept_name")
    )


def tenure_by_title(spark: SparkSession, source) -> DataFrame:
    """Mean whole-year tenure (ended by the left flag) per job title, highest first."""
    wf = workforce(spark, source)
    e, t = wf.enriched, wf.titles
    joined = e.join(t, e["emp_title_id"] == t["title_id"])
    return (
        joined.groupBy("title")
        .agg(F.avg("tenure_years").alias("tenure"))
        .orderBy(F.desc_nulls_last("tenure"), "title")
    )


def tenure_days_by_title(spark: SparkSession, source) -> DataFrame:
    """Mean tenure in days (ended by the leaving date) per job title, highest first."""
    wf = workforce(spark, source)
    t = wf.titles
    e = wf.with_as_of(wf.employees).select(
        "emp_title_id", tenure_days("hire_date", "last_date", F.col("as_of_date")).alias("days")
    )
    joined = e.join(t, e["emp_title_id"] == t["title_id"])
    return (
        joined.groupBy("title")
        .agg(F.avg("days").alias("avg_tenure_days"))
        .orderBy(F.desc_nulls_last("avg_tenure_days"), "title")
    )


def _salary_per_employee(salaries: DataFrame) -> DataFrame:
    """Sum and number of salary rows per employee, so that joining pay does not
    multiply headcounts."""
    return salaries.groupBy("emp_no").agg(
        F.sum("salary").alias("_salary_sum"), F.count("salary").alias("_salary_rows")
    )


def department_summary(spark: SparkSession, source) -> DataFrame:
    """One row per department: headcount, leavers, attrition rate, mean age,
    mean tenure and mean salary over all the department's salary rows."""
    wf = workforce(spark, source)
    joined = (
        wf.enriched.join(wf.dept_emp1, "emp_no")
        .join(wf.departments, "dept_no")
        .join(_salary_per_employee(wf.salaries), "emp_no", "left")
    )
    agg = joined.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("left2") == 1).alias("leavers"),
        F.avg("age").alias("avg_age"),
        F.avg("tenure_years").alias("avg_tenure_years"),
        F.sum("_salary_sum").alias("_s"),
        F.sum("_salary_rows").alias("_n"),
    )
    return agg.select(
        "dept_name",
        "headcount",
        "leavers",
        (F.col("leavers") / F.col("headcount")).alias("attrition_rate"),
        "avg_age",
        "avg_tenure_years",
        F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("avg_salary"),
    )


def title_summary(spark: SparkSession, source) -> DataFrame:
    """One row per job title: headcount, leavers, attrition rate, mean tenure and
    mean salary over all salary rows of the title's employees."""
    wf = workforce(spark, source)
    e, t = wf.enriched, wf.titles
    joined = e.join(t, e["emp_title_id"] == t["title_id"]).join(
        _salary_per_employee(wf.salaries), "emp_no", "left"
    )
    agg = joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("left2") == 1).alias("leavers"),
        F.avg("tenure_years").alias("avg_tenure_years"),
        F.sum("_salary_sum").alias("_s"),
        F.sum("_salary_rows").alias("_n"),
    )
    return agg.select(
        "title",
        "headcount",
        "leavers",
        (F.col("leavers") / F.col("headcount")).alias("attrition_rate"),
        "avg_tenure_years",
        F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("avg_salary"),
    )


def hires_and_leavers_by_year(spark: SparkSession, source) -> DataFrame:
    """Hires, departures and net change for every year from the first hire year
    to the as-of year, years without events included."""
    wf = workforce(spark, source)
    e = wf.employees
    # First hire year and as-of year from one aggregation of the typed employees.
    bounds = e.agg(
        F.min(F.year("hire_date")).alias("lo"),
        F.year(F.greatest(F.max("hire_date"), F.max("last_date"))).alias("hi"),
    ).select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("year"))
    hires = e.groupBy(F.year("hire_date").alias("year")).agg(F.count(F.lit(1)).alias("hires"))
    leavers = (
        e.filter((F.col("left2") == 1) & F.col("last_date").isNotNull())
        .groupBy(F.year("last_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("leavers"))
    )
    out = bounds.join(hires, "year", "left").join(leavers, "year", "left")
    return out.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
        (F.coalesce("hires", F.lit(0)) - F.coalesce("leavers", F.lit(0))).cast("bigint").alias("net"),
    ).orderBy("year")


def manager_span(spark: SparkSession, source) -> DataFrame:
    """Managers and staff per department, and staff per manager."""
    wf = workforce(spark, source)
    emp_keys = wf.employees.select("emp_no")
    managers = (
        wf.dept_manager.join(emp_keys, "emp_no", "left_semi")
        .groupBy("dept_no")
        .agg(F.count_distinct("emp_no").alias("managers"))
    )
    headcount = (
        emp_keys.join(wf.dept_emp1, "emp_no").groupBy("dept_no").agg(F.count(F.lit(1)).alias("headcount"))
    )
    out = wf.departments.join(managers, "dept_no", "left").join(headcount, "dept_no", "left")
    m = F.coalesce("managers", F.lit(0)).cast("bigint")
    h = F.coalesce("headcount", F.lit(0)).cast("bigint")
    return out.select(
        "dept_no",
        "dept_name",
        m.alias("managers"),
        h.alias("headcount"),
        F.when(m > 0, h / m).alias("staff_per_manager"),
    )


def top_earners_by_department(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k best-paid employees of each department (salary = highest salary row),
    ties broken by employee number.

    ``row_number() <= k`` is planned as a window group limit, which keeps only
    k rows per department in each task before the shuffle, so a department
    holding a large share of all employees does not become one huge window.
    """
    wf = workforce(spark, source)
    pay = wf.salaries.groupBy("emp_no").agg(F.max("salary").alias("salary"))
    joined = (
        wf.employees.select("emp_no", "last_name", "first_name")
        .join(wf.dept_emp1, "emp_no")
        .join(wf.departments, "dept_no")
        .join(pay, "emp_no")
    )
    w = Window.partitionBy("dept_name").orderBy(F.desc("salary"), F.asc("emp_no"))
    ranked = joined.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("dept_name", "rank", "emp_no", "last_name", "first_name", "salary")


def attrition_by_rating_and_projects(spark: SparkSession, source) -> DataFrame:
    """Attrition rate by last performance rating (as stored) and number of projects."""
    e = workforce(spark, source).employees
    agg = e.groupBy("last_performance_rating", "no_of_projects").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("left2") == 1).alias("leavers")
    )
    return agg.withColumn("attrition_rate", F.col("leavers") / F.col("employees"))


def attrition_by_tenure_band(spark: SparkSession, source) -> DataFrame:
    """Leavers and attrition rate per whole-year tenure, tenure ended by the leaving date when there is one."""
    wf = workforce(spark, source)
    years = tenure_years_date("hire_date", "last_date", F.col("as_of_date")).alias("tenure_years")
    return (
        wf.with_as_of(wf.employees).groupBy(years)
        .agg(F.count(F.lit(1)).alias("employees"), F.count_if(F.col("left2") == 1).alias("leavers"))
        .withColumn("attrition_rate", F.col("leavers") / F.col("employees"))
    )


def salary_cuts(salaries: DataFrame) -> DataFrame:
    """One row with the ten salaries at which a decile of all salary rows ends."""
    by_salary = salaries.groupBy("salary").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct amount, however many employees there are.
    running = by_salary.withColumn("below", F.sum("rows").over(Window.orderBy("salary"))).withColumn(
        "total", F.sum("rows").over(Window.partitionBy(F.lit(1))))
    return running.agg(F.array(*[F.min(F.when(F.col("below") * 10 >= F.col("total") * i, F.col("salary"))) for i in range(1, 11)]).alias("cuts"))


def salary_bands(salaries: DataFrame) -> DataFrame:
    """The salary decile, 1 to 10, of each employee's highest salary."""
    highest = salaries.groupBy("emp_no").agg(F.max("salary").alias("salary"))
    return highest.withColumn("cuts", salary_cuts(salaries).scalar()).select(
        "emp_no", (F.size(F.filter("cuts", lambda cut: cut < F.col("salary"))) + 1).alias("salary_band"))


def salary_band_attrition(spark: SparkSession, source) -> DataFrame:
    """Attrition rate per salary decile.

    The ten cuts are taken over all salary rows; each employee counts once, by
    their highest salary. Equal salaries share a band, so a band can be empty.
    """
    wf = workforce(spark, source)
    cuts = salary_cuts(wf.salaries)
    banded = wf.employees.select("emp_no", "left2").join(salary_bands(wf.salaries), "emp_no")
    counts = banded.groupBy("salary_band").agg(F.count(F.lit(1)).alias("employees"), F.count_if(F.col("left2") == 1).alias("leavers"))
    bands = cuts.select(F.posexplode("cuts").alias("place", "upper_salary")).select((F.col("place") + 1).alias("salary_band"), "upper_salary")
    zero = F.lit(0).cast("bigint")
    return bands.join(counts, "salary_band", "left").select(
        "salary_band", "upper_salary", F.coalesce("employees", zero).alias("employees"), F.coalesce("leavers", zero).alias("leavers"),
        F.try_divide("leavers", "employees").alias("attrition_rate"))


def headcount_by_month(spark: SparkSession, source) -> DataFrame:
    """Hires, leavers, staff and yearly turnover per department and calendar month.

    Months run from the earliest hire to the as-of date, those without any change
    included. Leavers without a leaving date are left out. Turnover is the leavers of
    twelve months by their mean headcount; NULL in the first eleven months.
    """
    wf = workforce(spark, source)
    hired, gone = F.trunc("hire_date", "month"), F.when(F.col("left2") == 1, F.trunc("last_date", "month"))

    def move(month, hires: int, leavers: int, change: int):
        return F.struct(month.alias("month"), F.lit(hires).alias("hires"), F.lit(leavers).alias("leavers"), F.lit(change).alias("change"))

    # Someone whose leaving date lies before the hire date never adds to the headcount.
    moves = (
        wf.employees.filter((F.col("left2") != 1) | F.col("last_date").isNotNull()).join(wf.dept_emp1, "emp_no")
        .select("dept_no", F.inline(F.array(
            move(hired, 1, 0, 1), move(gone, 0, 1, 0), move(F.when(gone.isNotNull(), F.greatest(hired, gone)), 0, 0, -1))))
        .filter(F.col("month").isNotNull())
        .groupBy("dept_no", "month").agg(*[F.sum(c).alias(c) for c in ("hires", "leavers", "change")])
    )
    span = wf.employees.agg(F.struct(
        F.trunc(F.min("hire_date"), "month").alias("first"),
        F.trunc(F.greatest(F.max("hire_date"), F.max("last_date")), "month").alias("last"))).scalar()
    months = wf.departments.withColumn("span", span).select(
        "dept_no", "dept_name", F.explode(F.sequence("span.first", "span.last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    by_month = Window.partitionBy("dept_no").orderBy("month")
    year = by_month.rowsBetween(-11, 0)
    zero = F.lit(0).cast("bigint")
    counts = months.join(moves, ["dept_no", "month"], "left").select(
        "dept_no", "dept_name", "month", F.coalesce("hires", zero).alias("hires"), F.coalesce("leavers", zero).alias("leavers"),
        F.coalesce(F.sum("change").over(by_month), zero).alias("headcount"))
    turnover = F.try_divide(F.sum("leavers").over(year), F.avg("headcount").over(year))
    return counts.withColumn("turnover_12m", F.when(F.row_number().over(by_month) >= 12, turnover))


def retention_curves(spark: SparkSession, source) -> DataFrame:
    """Kaplan-Meier estimate, per department, of the share of staff still employed
    after each length of service at which someone left.

    People still employed count as at risk up to their service so far. Leavers
    without a leaving date and people with negative service are left out.
    """
    wf = workforce(spark, source)
    left = F.col("left2") == 1
    days = F.datediff(F.when(left, F.col("last_date")).otherwise(F.col("as_of_date")), "hire_date")
    lengths = (
        wf.with_as_of(wf.employee_departments).select("dept_name", days.alias("tenure_days"), left.alias("left"))
        .filter("tenure_days >= 0").groupBy("dept_name", "tenure_days")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if("left").alias("leavers"))
    )
    # The windows run over distinct lengths of service, not over people.
    longest_first = Window.partitionBy("dept_name").orderBy(F.desc("tenure_days"))
    at_risk = lengths.withColumn("at_risk", F.sum("people").over(longest_first)).filter("leavers > 0")
    staying = F.product(1 - F.col("leavers") / F.col("at_risk")).over(Window.partitionBy("dept_name").orderBy("tenure_days"))
    return at_risk.select("dept_name", "tenure_days", "at_risk", "leavers", staying.alias("retained"))
