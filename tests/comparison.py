"""Helpers for comparing a job's result with its SQL definition."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.definitions import load_sql_definition
from skyledger.sources.schemas import TABLES


def connect(tables: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in (*TABLES, "documents"):
        path = Path(tables, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query(tables: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB with the ``parsed_flights`` view available."""
    with connect(tables) as connection:
        connection.execute(
            f"CREATE VIEW parsed_flights AS {load_sql_definition('parsed_flights')}"
        )
        return connection.execute(statement).fetchall()


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalize_values(column: pa.ChunkedArray) -> list:
    """Convert to a list, casting dates and timestamps to integers as some exceed the year 9999."""
    if pa.types.is_temporal(column.type):
        column = column.cast(
            pa.int32() if pa.types.is_date32(column.type) else pa.int64()
        )
    return column.to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = map(_normalize_values, table.columns)
    sort_keys = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in sort_keys]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_definition(result: DataFrame, name: str, tables: str) -> int:
    """Assert that column names, types and rows (in any order) match, and return the row count."""
    with connect(tables) as connection:
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    actual = result.toArrow()
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows
