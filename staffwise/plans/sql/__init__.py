"""Reference SQL (DuckDB dialect) stating what each report returns.

The SQL runs over the raw tables registered as views under their own names.
``typed_tables.sql`` defines the typed tables as common table expressions, and
each ``<report>.sql`` is a query over them. The test suite runs both engines on
the same tables and compares the rows.
"""

from __future__ import annotations

from importlib import resources

PREFIX_FILE = "typed_tables.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != PREFIX_FILE:
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The full, self-contained DuckDB query for report ``name``."""
    return f"WITH {_read(PREFIX_FILE)}\nSELECT * FROM (\n{_read(name + '.sql')}\n)"
