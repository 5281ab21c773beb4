"""Helpers for collecting query results and comparing them with the reference SQL output."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hourbook.plans.statements import build_statement


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL file in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(build_statement(query_name)).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps in UTC and lists converted to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, str(value) if isinstance(value, tuple) else value)
        for value in row
    ]


def values(result: DataFrame | pa.Table, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns. Nulls sort first."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in to_records(result)),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.column_names
    actual_rows = values(actual, *expected.column_names)
    expected_rows = values(expected, *expected.column_names)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"found {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
