"""Workforce measures as column expressions.

All year measures subtract calendar years, so a one-day job across New Year
counts as one year. They are measured at an as-of date taken from the data,
never at today's date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_years(birth_date: str | Column, as_of: Column) -> Column:
    """Age as year(as_of) - year(birth_date)."""
    return F.year(as_of) - F.year(_c(birth_date))


def tenure_years_flag(hire_date, last_date, left_flag, as_of: Column) -> Column:
    """Tenure ended by the left flag: a leaver's tenure ends at the leaving date
    (NULL when it is missing); everyone else is measured to the as-of date."""
    end = F.when(_c(left_flag) == 1, _c(last_date)).otherwise(as_of)
    return F.year(end) - F.year(_c(hire_date))


def tenure_years_date(hire_date, last_date, as_of: Column) -> Column:
    """Tenure ended by the leaving date whenever there is one, whatever the flag says."""
    return F.year(F.coalesce(_c(last_date), as_of)) - F.year(_c(hire_date))


def tenure_days(hire_date, last_date, as_of: Column) -> Column:
    """Days from hire to the leaving date, or to the as-of date without one."""
    return F.datediff(F.coalesce(_c(last_date), as_of), _c(hire_date))


#: Ordinal codes of ratings and titles; any other value has code 1.
RATING_CODES = {"S": 5, "A": 4, "B": 3, "C": 2}
TITLE_CODES = {
    "Manager": 7, "Technique Leader": 6, "Senior Engineer": 5, "Engineer": 4, "Assistant Engineer": 3, "Senior Staff": 2,
}


def _code(value: Column, codes: dict[str, int]) -> Column:
    out = F
    for known, code in codes.items():
        out = out.when(value == known, code)
    return out.otherwise(1).cast("int")


def rating_code(rating: str | Column) -> Column:
    """Ordinal code of the last performance rating, matched exactly: PIP, NULL,
    unknown and differently cased or spaced values have code 1."""
    return _code(_c(rating), RATING_CODES)


def title_code(title: str | Column) -> Column:
    """Ordinal code of the job title, matched exactly."""
    return _code(_c(title), TITLE_CODES)


# Multiplicative hash constant and the training threshold (70% of 2^32).
SPLIT_MULTIPLIER = 2654435761
SPLIT_TRAIN_BELOW = 3006477107
_TWO_32 = 4294967296
_TWO_16 = 65536


def split_hash(key: str | Column) -> Column:
    """((key mod 2^32) * 2654435761) mod 2^32, exact in 64-bit integers.

    The multiplier is split into 16-bit halves so that no intermediate product
    exceeds 2^49 and nothing overflows.
    """
    a = F.pmod(_c(key).cast("bigint"), F.lit(_TWO_32))
    m_hi = SPLIT_MULTIPLIER // _TWO_16
    m_lo = SPLIT_MULTIPLIER % _TWO_16
    hi_part = F.pmod(a * F.lit(m_hi), F.lit(_TWO_16)) * F.lit(_TWO_16)
    return F.pmod(a * F.lit(m_lo) + hi_part, F.lit(_TWO_32))


def split_label(key: str | Column) -> Column:
    """'train' for about 70% of keys, 'test' for the rest, stable across runs."""
    return F.when(split_hash(key) < F.lit(SPLIT_TRAIN_BELOW), F.lit("train")).otherwise(F.lit("test"))
