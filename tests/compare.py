"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "bramble_ohlc",
    "cinder_ohlc",
    "kestrel_ohlc",
    "payloads",
    "pair_map",
    "pair_map_editions",
    "feed_routes",
)
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def data_folder(name: str) -> str:
    """Return the path of the named test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(
    folder: str, tables: Sequence[str] = TABLES
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table in tables:
        path = f"{folder}/{table}.parquet"
        files = f"{path}/**/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that the rows match, ignoring order and comparing doubles with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, folder: str, tables: Sequence[str] = TABLES
):
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB."""
    result = connect_duckdb(folder, tables).execute(sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert_rows_equal(actual, result.fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, 0.0 if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
