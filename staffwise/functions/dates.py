"""Parsing of month/day/year text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year, nothing else (no spaces).
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy(col: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text into a date.

    '3/4/1970' and '03/04/1970' give 1970-03-04. Two-digit years, ISO text,
    surrounding spaces and impossible days such as '2/30/1970' give NULL.
    The pattern check runs first, so the formatter (strict about real
    calendar days) only sees well-formed text and never fails.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def is_blank_or_null(col: str | Column) -> Column:
    """True when the text is NULL or the empty string (spaces are not empty)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))
