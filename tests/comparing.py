"""Helpers for comparing results with expected rows or reference SQL, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfline.plans.sql import build_statement


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def values(rows: DataFrame, column: str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[column] for row in rows.collect()]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query, expanding each ``{name}`` placeholder to that job's SQL as a subquery."""

    class SubqueryLookup(dict):
        def __missing__(self, job_name: str) -> str:
            return f"({build_statement(job_name)})"

    return connect(data_dir).execute(query.format_map(SubqueryLookup())).fetchall()


def assert_matches_sql(actual: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's output has the same columns and rows as its reference SQL."""
    expected = connect(data_dir).execute(build_statement(job_name))
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
