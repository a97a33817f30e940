"""Assertions that compare a Spark result with a DuckDB query or with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from kithgraph.sources.tables import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "BIGINT[]": "array<bigint>"}


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> list:
    """Assert that column names, column types and rows match the DuckDB query, and return the collected rows."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types)), (
            result.dtypes,
            expected.columns,
            expected_types,
        )
        assert_rows(rows := result.collect(), expected.fetchall())
    return rows


def assert_rows(
    result: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, relative or absolute."""
    actual_rows = sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        is_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            is_match
        ), f"row {index} of {len(actual_rows)} is {actual_row}; expected {expected_row} of {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def _sort_key(row: tuple) -> list:
    """Sort by the non-float columns first so that floating-point error cannot reorder rows."""
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return [
        non_float_key,
        [value if isinstance(value, float) else 0.0 for value in row],
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
