"""Typed workforce tables and the frames derived from them.

Each ``type_*`` function turns a raw table into an ``Ingested`` pair: the typed
rows and the rejected rows (raw values, a reason and the number of copies).
They are lazy DataFrame plans; the ingest jobs write them, and every report
builds on the same plans, so reports and stored tables always agree.

``Workforce`` bundles the six typed tables with the frames every report needs:
the as-of date, enriched employees, one department per employee (dept_emp1)
and the wide table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.dates import is_blank_or_null, parse_mdy
from staffwise.functions.measures import age_years, tenure_years_flag
from staffwise.operators.dedup import count_copies, count_versions, keep_greatest, reasons
from staffwise.sources.raw import read_all_raw
from staffwise.sources.spec import (
    DATE_COLUMNS,
    DEPARTMENTS,
    DEPT_EMP,
    DEPT_MANAGER,
    EMPLOYEES,
    RAW_TABLES,
    SALARIES,
    TITLES,
    TableSpec,
)


@dataclass
class Ingested:
    """Typed rows and quarantined rows of one raw table. Both are filters of
    ``classified``, so persisting it lets a job write both from one pass."""

    accepted: DataFrame
    rejected: DataFrame
    classified: DataFrame


def missing_checks(columns) -> list[tuple[Column, str]]:
    """One 'missing_<column>' check per required column."""
    return [(F.col(c).isNull(), f"missing_{c}") for c in columns]


def _keyed_checks(spec: TableSpec, row_checks) -> list[tuple[Column, str]]:
    own = row_checks if row_checks is not None else missing_checks(spec.required)
    return [(F.col("_versions") > 1, "conflicting_versions"), *own]


def classify(rows: DataFrame, spec: TableSpec, row_checks=None, parsed: dict[str, Column] | None = None) -> DataFrame:
    """Mark the rows of a keyed table that cannot be accepted (``_bad``).

    ``rows`` are distinct rows with their number of ``_copies``. A key with more
    than one of them is bad with all its rows, and so is a row failing a row check
    (by default: a required value is missing). ``parsed`` names helper columns
    computed once per distinct row (such as parsed dates) that checks and typed
    columns refer to. They are made before versions are counted: Spark would copy
    later ones into the filter on ``_bad`` and compute them twice.
    """
    versions = count_versions(rows.withColumns(parsed or {}), spec.key, "_versions")
    bad = F.lit(False)
    for cond, _ in _keyed_checks(spec, row_checks):
        bad = bad | F.coalesce(cond, F.lit(False))
    return versions.withColumn("_bad", bad)


def split_classified(classified: DataFrame, spec: TableSpec, row_checks=None, typed_columns=None) -> Ingested:
    """Typed and rejected rows. The reason names are only built for rejected rows."""
    cols = spec.column_names
    accepted = classified.filter(~F.col("_bad")).select(typed_columns or cols)
    reason = F.array_join(reasons(*_keyed_checks(spec, row_checks)), ",").alias("reason")
    rejected = classified.filter(F.col("_bad")).select(*cols, reason, F.col("_copies").alias("copies"))
    return Ingested(accepted, rejected, classified)


def distinct_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct row once with its ``_copies``. Placed by key first, equal rows and
    versions are counted without another shuffle."""
    return count_copies(raw.repartition(spec.key), spec.column_names, "_copies")


def type_keyed(raw: DataFrame, spec: TableSpec) -> Ingested:
    """Typing of a keyed table: exact repeated rows count once, accepted keys are
    never in the quarantine."""
    return split_classified(classify(distinct_rows(raw, spec), spec), spec)


def type_unkeyed(raw: DataFrame, spec: TableSpec) -> Ingested:
    """Typing of a table without a key: rows missing a required value are
    rejected; every other row is kept with its multiplicity."""
    cols = spec.column_names
    checks = missing_checks(spec.required)
    bad = F.lit(False)
    for cond, _ in checks:
        bad = bad | cond
    checked = raw.withColumn("_bad", bad)
    accepted = checked.filter(~F.col("_bad")).select(cols)
    rejected = checked.filter(F.col("_bad")).select(
        *cols, F.array_join(reasons(*checks), ",").alias("reason"), F.lit(1).cast("bigint").alias("copies")
    )
    return Ingested(accepted, rejected, checked)


def type_departments(raw: DataFrame) -> Ingested:
    return type_keyed(raw, DEPARTMENTS)


def type_titles(raw: DataFrame) -> Ingested:
    return type_keyed(raw, TITLES)


def type_dept_emp(raw: DataFrame) -> Ingested:
    return type_unkeyed(raw, DEPT_EMP)


def type_dept_manager(raw: DataFrame) -> Ingested:
    return type_unkeyed(raw, DEPT_MANAGER)


def type_salaries(raw: DataFrame) -> Ingested:
    return type_unkeyed(raw, SALARIES)


def employee_row_checks(parsed_prefix: str | None = None) -> list[tuple[Column, str]]:
    """Checks of one employee row on its own, apart from version conflicts.

    Dates parse only as month/day/four-digit-year text naming a real day.
    Required dates that are NULL, empty or unparsable reject the row, as does
    a non-empty unparsable leaving date. Other required values must be present.
    With ``parsed_prefix``, parsed dates are read from columns
    ``<prefix><name>`` instead of being parsed again.
    """
    def parsed(c: str) -> Column:
        return F.col(parsed_prefix + c) if parsed_prefix else parse_mdy(c)

    def bad_date(c: str) -> Column:
        return ~is_blank_or_null(c) & parsed(c).isNull()

    plain = [c for c in EMPLOYEES.required if c not in DATE_COLUMNS]
    return missing_checks(plain) + [
        (is_blank_or_null("birth_date"), "missing_birth_date"),
        (bad_date("birth_date"), "bad_birth_date"),
        (is_blank_or_null("hire_date"), "missing_hire_date"),
        (bad_date("hire_date"), "bad_hire_date"),
        (bad_date("last_date"), "bad_last_date"),
    ]


def employee_typed_columns(parsed_prefix: str | None = None) -> list[Column]:
    """The typed employee columns: the three dates parsed (an empty or NULL
    leaving date becomes NULL), every other value exactly as given."""
    def parsed(c: str) -> Column:
        return F.col(parsed_prefix + c) if parsed_prefix else parse_mdy(c)

    return [parsed(c).alias(c) if c in DATE_COLUMNS else F.col(c) for c in EMPLOYEES.column_names]


PARSED = "_parsed_"


def classify_employees(rows: DataFrame) -> DataFrame:
    """``classify`` for employees; each date is parsed once per distinct row."""
    parsed = {PARSED + c: parse_mdy(c) for c in DATE_COLUMNS}
    return classify(rows, EMPLOYEES, employee_row_checks(PARSED), parsed)


def split_employees(classified: DataFrame) -> Ingested:
    return split_classified(classified, EMPLOYEES, employee_row_checks(PARSED), employee_typed_columns(PARSED))


def type_employees(raw: DataFrame) -> Ingested:
    """Typing of employees: version conflicts plus ``employee_row_checks``."""
    return split_employees(classify_employees(distinct_rows(raw, EMPLOYEES)))


TYPERS = {
    "departments": type_departments,
    "titles": type_titles,
    "employees": type_employees,
    "dept_emp": type_dept_emp,
    "dept_manager": type_dept_manager,
    "salaries": type_salaries,
}


def dept_emp1_of(dept_emp: DataFrame) -> DataFrame:
    """One department per employee: the greatest code among their assignments."""
    return keep_greatest(dept_emp.filter(F.col("dept_no").isNotNull()), "emp_no", "dept_no")


def as_of_of(employees: DataFrame) -> DataFrame:
    """One row: the later of the greatest hire date and the greatest leaving date."""
    return employees.agg(
        F.greatest(F.max("hire_date"), F.max("last_date")).alias("as_of_date")
    )


def enrich(employees: DataFrame, as_of: Column) -> DataFrame:
    """Employees plus age and tenure in years (ended by the left flag)."""
    return employees.withColumns(
        {
            "age": age_years("birth_date", as_of),
            "tenure_years": tenure_years_flag("hire_date", "last_date", "left2", as_of),
        }
    )


class Workforce:
    """The six typed tables and the frames derived from them."""

    def __init__(self, departments, titles, employees, dept_emp, dept_manager, salaries,
                 dept_emp1: DataFrame | None = None, name: str = "tables"):
        #: Names the data, so that models are found again by what they were trained on.
        self.name = name
        self.departments = departments
        self.titles = titles
        self.employees = employees
        self.dept_emp = dept_emp
        self.dept_manager = dept_manager
        self.salaries = salaries
        self._dept_emp1 = dept_emp1

    @classmethod
    def from_raw(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "Workforce":
        """Type the raw tables of ``source_dir`` lazily."""
        raw = read_all_raw(spark, source_dir, fmt)
        return cls.from_raw_frames(raw, source_dir)

    @classmethod
    def from_raw_frames(cls, raw: dict[str, DataFrame], name: str = "tables") -> "Workforce":
        typed = {table: TYPERS[table](raw[table]).accepted for table in RAW_TABLES}
        return cls(**typed, name=name)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Workforce":
        """The typed tables stored by the warehouse refresh."""
        names = ["departments", "titles", "employees", "dept_emp", "dept_manager", "salaries"]
        frames = {n: spark.table(f"{database}.{n}") for n in names}
        return cls(**frames, dept_emp1=spark.table(f"{database}.dept_emp1"), name=database)

    @cached_property
    def dept_emp1(self) -> DataFrame:
        if self._dept_emp1 is not None:
            return self._dept_emp1
        return dept_emp1_of(self.dept_emp)

    @cached_property
    def as_of(self) -> DataFrame:
        return as_of_of(self.employees)

    @property
    def as_of_date(self) -> Column:
        """The as-of date as a scalar subquery, evaluated once per query."""
        return self.as_of.scalar()

    def with_as_of(self, df: DataFrame) -> DataFrame:
        """``df`` with an ``as_of_date`` column. The subquery is attached once,
        and expressions refer to the column, so its plan is not copied into
        each of them."""
        return df.withColumn("as_of_date", self.as_of_date)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich(self.with_as_of(self.employees), F.col("as_of_date")).drop("as_of_date")

    @cached_property
    def employee_departments(self) -> DataFrame:
        """Employees joined to their kept department (inner joins)."""
        return self.employees.join(self.dept_emp1, "emp_no").join(self.departments, "dept_no")

    @cached_property
    def wide(self) -> DataFrame:
        """Enriched employees with title, salary and kept department; rows lacking
        any match drop out, and a second salary row gives a second row."""
        e = self.enriched.withColumnRenamed("left2", "left")
        t = self.titles
        joined = (
            e.join(t, e["emp_title_id"] == t["title_id"])
            .join(self.salaries, "emp_no")
            .join(self.dept_emp1, "emp_no")
            .join(self.departments, "dept_no")
        )
        return joined.select(
            "emp_no", "emp_title_id", "birth_date", "first_name", "last_name", "sex",
            "hire_date", "no_of_projects", "last_performance_rating", "left", "last_date",
            "age", "tenure_years", "title_id", "title", "salary", "dept_no", "dept_name",
        )


def workforce(spark: SparkSession, source) -> Workforce:
    """Resolve a job's source: a folder of raw tables or an existing bundle."""
    if isinstance(source, Workforce):
        return source
    return Workforce.from_raw(spark, source)
