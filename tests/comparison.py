"""Assertion helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from swipelake.queries.dataset import TABLES, table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point noise cannot reorder keyed rows."""
    exact_parts = [
        repr(value) if not isinstance(value, float) else "None" for value in row
    ]
    float_parts = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_parts, float_parts


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_same_table(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert (
        actual.dtypes == expected.dtypes
    ), f"{actual.dtypes} instead of {expected.dtypes}"
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match ``sql`` on ``data_dir``. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(expected.columns, map(_SPARK_TYPES.get, duckdb_types, duckdb_types))
        )
        expected_rows = expected.fetchall()
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual.collect(), expected_rows)
    return len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
