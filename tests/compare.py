"""Helpers to compare a Spark result with rows computed another way."""

import datetime
import math

import duckdb

RAW_NAMES = ["departments", "titles", "employees", "dept_emp", "dept_manager", "salaries"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    """A sort key: fractions rounded to ``digits`` significant digits, whole numbers exact."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v if v.is_integer() else float(f"{v:.{digits}g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x, digits) for x in v))
    return (6, str(v))


def _close(a, b, rel):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _sorted(rows, digits):
    return [r for _, r in sorted(((tuple(_norm(v, digits) for v in r), r) for r in rows), key=lambda x: x[0])]


def same_rows(a, b, digits: int = 6, rel: float = 1e-9) -> bool:
    """Equal as multisets of rows; numbers equal within a relative tolerance."""
    if len(a) != len(b):
        return False
    return all(_close(x, y, rel) for ra, rb in zip(_sorted(a, digits), _sorted(b, digits))
               for x, y in zip(ra, rb))


def assert_same_rows(spark_df, other_rows, digits: int = 6, rel: float = 1e-9):
    rows = [tuple(r) for r in spark_df.collect()]
    assert len(rows) == len(other_rows), (len(rows), len(other_rows))
    if not same_rows(rows, other_rows, digits, rel):
        pairs = zip(_sorted(rows, digits), _sorted(other_rows, digits))
        diff = [(x, y) for x, y in pairs if not all(_close(p, q, rel) for p, q in zip(x, y))][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
