"""Helpers for order-insensitive result comparison and for running the plain SQL reference queries."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from drawhouse import plain_sql
from drawhouse.sources.tables import SCHEMAS

INPUT_TABLES = (*SCHEMAS, "orders", "lineitem", "part")


def run_plain_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(plain_sql.statement(query_name)).to_arrow_table()


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sorted_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return _sorted_rows(list(zip(*columns)))


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match in any order. Floats use a tolerance; other values must be equal."""
    actual = collect_rows(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-10, abs=1e-300)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_plain_sql(query_name, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
