"""Test helpers for comparing Spark results with DuckDB query results and with each other."""

import math
import os

import duckdb

from moodline import schemas


def to_records(result) -> list[dict]:
    """Convert a DataFrame or Arrow table to dicts. Timestamps are timezone-aware, so they compare as instants."""
    return (result.toArrow() if hasattr(result, "toArrow") else result).to_pylist()


def to_sorted_tuples(result) -> list[tuple]:
    return sorted((tuple(row.values()) for row in to_records(result)), key=_sort_key)


def run_sql(statement: str, data_dir: str, tables=schemas.TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            if os.path.exists(path := f"{data_dir}/{name}.parquet"):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same columns and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if hasattr(result, "toArrow") else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 8) if isinstance(value, float) else value)
        for value in row
    ]
