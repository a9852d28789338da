"""Helpers for comparing query results against DuckDB SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from claimsift.schema import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    exact_key = repr([value for value in row.values() if not isinstance(value, float)])
    return exact_key, [
        f"{value + 0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in expected_row
            if not _values_match(actual_row[key], expected_row[key])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the SQL result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            expected_field.type
        ), f"{actual_field} is not {expected_field}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
