"""Column functions on hand-made values, against Python's own calendar."""

import datetime

import pytest
from pyspark.sql import functions as F

from staffwise.functions.dates import parse_mdy
from staffwise.functions.measures import split_hash, split_label


def _python_mdy(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


CASES = ["3/4/1970", "03/04/1970", "3/4/70", "1970-03-04", "2/30/1970", "2/29/1996", "2/29/1900",
         "2/29/2000", " 3/4/1970", "3/4/1970 ", "12/31/12345", "", None, "13/1/2000", "0/1/2000",
         "1/0/2000", "1/32/2000", "4/31/2001", "12/31/1999", "1/1/1", "1/1/0001", "9/9/9999"]


def test_parse_mdy_matches_python_calendar(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "s string")
    got = {r.s: r.d for r in df.select("s", parse_mdy("s").alias("d")).collect()}
    for c in CASES:
        assert got[c] == _python_mdy(c), c


def test_parse_mdy_agrees_with_formatter_on_test_data(spark, odd):
    raw = spark.read.parquet(f"{odd}/employees.parquet")
    for c in ("birth_date", "hire_date", "last_date"):
        ours = parse_mdy(c)
        theirs = F.when(F.col(c).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))
        assert raw.filter(~ours.eqNullSafe(theirs)).count() == 0


@pytest.mark.parametrize("key", [0, 1, 10001, 123456789, 2**32 - 1, 2**32, 2**40 + 7, 9_000_000_000_000])
def test_split_hash_is_exact(spark, key):
    row = spark.range(1).select(split_hash(F.lit(key)).alias("h"), split_label(F.lit(key)).alias("s")).collect()[0]
    h = ((key % 2**32) * 2654435761) % 2**32
    assert row.h == h
    assert row.s == ("train" if h < 3006477107 else "test")
