"""Reference SQL (DuckDB dialect) for the queries, used by the tests to validate the Spark plans.

The SQL is written for clarity, not for scale. Each file declares its dependencies in a
`-- uses: a, b` line, and can call the macros below with plain column names as arguments.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# Timestamps are timezone-naive UTC values, so results do not depend on the connection's time zone.
_SQL_MACROS = {
    "instant": (
        "CASE WHEN regexp_full_match({0},"
        r" '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')"
        " THEN make_timestamp(epoch_us(TRY_CAST({0} AS TIMESTAMPTZ))) END"
    ),
    "utc": "make_timestamp(epoch_us({0}))",
    "seconds_between": "((epoch_us({1}) - epoch_us({0})) // 1000000)",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w., ]+)\)")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_SQL_FILES[dep].read_text()})"
        for dep in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")), sql
    )


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
