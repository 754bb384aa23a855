"""Specification of the six raw workforce tables.

One specification drives loading, typing and checking: column order and raw
types, required columns, primary keys, foreign keys and declared text widths.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    key: str | None = None
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()

# Declared text widths of the source schema (characters).
DEPARTMENTS = TableSpec(
    "departments",
    (("dept_no", _S), ("dept_name", _S)),
    required=("dept_no", "dept_name"),
    key="dept_no",
    widths={"dept_no": 10, "dept_name": 30},
)
TITLES = TableSpec(
    "titles",
    (("title_id", _S), ("title", _S)),
    required=("title_id", "title"),
    key="title_id",
    widths={"title_id": 10, "title": 30},
)
EMPLOYEES = TableSpec(
    "employees",
    (
        ("emp_no", _L),
        ("emp_title_id", _S),
        ("birth_date", _S),
        ("first_name", _S),
        ("last_name", _S),
        ("sex", _S),
        ("hire_date", _S),
        ("no_of_projects", _I),
        ("last_performance_rating", _S),
        ("left2", _I),
        ("last_date", _S),
    ),
    required=(
        "emp_no",
        "emp_title_id",
        "birth_date",
        "first_name",
        "sex",
        "hire_date",
        "no_of_projects",
        "last_performance_rating",
        "left2",
    ),
    key="emp_no",
    widths={
        "emp_title_id": 10,
        "birth_date": 10,
        "first_name": 30,
        "last_name": 30,
        "sex": 1,
        "hire_date": 10,
        "last_performance_rating": 10,
        "last_date": 10,
    },
)
DEPT_EMP = TableSpec(
    "dept_emp",
    (("emp_no", _L), ("dept_no", _S)),
    required=("emp_no", "dept_no"),
    widths={"dept_no": 10},
)
DEPT_MANAGER = TableSpec(
    "dept_manager",
    (("dept_no", _S), ("emp_no", _L)),
    required=("dept_no", "emp_no"),
    widths={"dept_no": 10},
)
SALARIES = TableSpec(
    "salaries",
    (("emp_no", _L), ("salary", _I)),
    required=("emp_no", "salary"),
)

RAW_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (DEPARTMENTS, TITLES, EMPLOYEES, DEPT_EMP, DEPT_MANAGER, SALARIES)
}
TABLE_ORDER = ["departments", "titles", "employees", "dept_emp", "dept_manager", "salaries"]

# Columns holding dates as text, and the text date columns that are required.
DATE_COLUMNS = ("birth_date", "hire_date", "last_date")
REQUIRED_TEXT_DATES = ("birth_date", "hire_date")


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_column: str
    parent: str
    parent_column: str


# The six references between the raw tables.
FOREIGN_KEYS = (
    ForeignKey("employees", "emp_title_id", "titles", "title_id"),
    ForeignKey("dept_emp", "emp_no", "employees", "emp_no"),
    ForeignKey("dept_emp", "dept_no", "departments", "dept_no"),
    ForeignKey("dept_manager", "dept_no", "departments", "dept_no"),
    ForeignKey("dept_manager", "emp_no", "employees", "emp_no"),
    ForeignKey("salaries", "emp_no", "employees", "emp_no"),
)

# Typed employees: the three date columns become dates.
TYPED_EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c in DATE_COLUMNS else t, True)
        for c, t in EMPLOYEES.columns
    ]
)
