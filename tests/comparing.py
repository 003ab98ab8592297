"""Helpers for comparing result sets with each other and with reference SQL queries."""

import math
from pathlib import Path

import duckdb

from tillflow.sources.datasets import SCHEMAS


def rows_of(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table().to_pylist()


def values(rows: list[dict], *columns: str) -> list:
    """Return the selected columns as sorted tuples, or as sorted scalars for a single column."""
    projected = [tuple(row[name] for name in columns) for row in rows]
    return [
        row if len(columns) > 1 else row[0]
        for row in sorted(projected, key=_null_safe_sort_key)
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality and matching column order, allowing for float summation error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def _row_sort_key(row: dict):
    exact_values = [
        0.0 if isinstance(value, float) else value for value in row.values()
    ]
    return _null_safe_sort_key(exact_values), _null_safe_sort_key(row)


def _null_safe_sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_null_safe_sort_key(element) for element in value]
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
