"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from changewake.sources.inputs import INPUT_SCHEMAS, get_input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input in the landing folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(get_input_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = (result.selectExpr(*columns) if columns else result).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match running ``sql`` on the landing folder."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
