"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python on the executors."""

from staffwise.functions.dates import parse_mdy, is_blank_or_null
from staffwise.functions.measures import (
    age_years,
    tenure_years_flag,
    tenure_years_date,
    tenure_days,
    rating_code,
    title_code,
    split_hash,
    split_label,
)

__all__ = [
    "parse_mdy",
    "is_blank_or_null",
    "age_years",
    "tenure_years_flag",
    "tenure_years_date",
    "tenure_days",
    "rating_code",
    "title_code",
    "split_hash",
    "split_label",
]
