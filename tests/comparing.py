"""Helpers for comparing Spark and DuckDB results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.sources.datasets import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    # Queries must not depend on the system time zone. Use one far from UTC to expose any that do.
    connection.sql("SET TimeZone = 'Pacific/Auckland'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def _plain(table: pa.Table) -> pa.Table:
    """Normalize the schema to naive UTC timestamps, a single string type and nullable fields."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        if pa.types.is_struct(dtype):
            return pa.struct(
                [(field.name, normalize_type(field.type)) for field in dtype]
            )
        return pa.string() if pa.types.is_large_string(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def to_arrow_table(result: DataFrame | duckdb.DuckDBPyRelation) -> pa.Table:
    return _plain(
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )


def records(result: DataFrame | duckdb.DuckDBPyRelation) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, preserving row order."""
    return to_arrow_table(result).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def collect_tuples(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect rows as tuples, preserving row order."""
    return [tuple(row.values()) for row in records(result)]


def sorted_rows(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Sort rows deterministically for order-insensitive comparison, keeping duplicates."""
    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_same_result(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual_table = to_arrow_table(actual)
    expected_table = to_arrow_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    sorted_results = (
        sorted_rows([tuple(row.values()) for row in table.to_pylist()])
        for table in (actual_table, expected_table)
    )
    for left, right in zip(*sorted_results):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def parse_utc(text: str) -> datetime:
    """Parse a naive UTC datetime, as returned by `records` and `collect_tuples`."""
    return datetime.fromisoformat(text)
