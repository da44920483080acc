"""Comparing results as multisets of rows, with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapledger.schemas import ENDPOINTS, STORED_TABLES

TABLE_NAMES = [endpoint.table for endpoint in ENDPOINTS] + [
    spec.name for spec in STORED_TABLES
]


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_NAMES:
            path = Path(folder, f"{name}.parquet")
            database.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return database.sql(statement).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple:
    def rank(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return tuple(map(rank, row))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as sorted tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*[result[name].to_pylist() for name in columns or result.column_names]),
        key=_row_sort_key,
    )


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Same column names and types, and the same rows equally often."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert all(map(_values_equal, got, wanted)), f"got {got}, expected {wanted}"
    assert actual.num_rows == expected.num_rows
