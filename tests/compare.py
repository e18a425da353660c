"""Helpers for comparing results with each other and with their reference SQL definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cashtide.definitions import render_definition
from cashtide.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the input tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql)


def get_reference_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL definition and return its rows."""
    return run_sql(data_dir, render_definition(name)).fetchall()


def eval_expression(spark: SparkSession, expression: str) -> object:
    """Evaluate a SQL expression that references no columns."""
    return spark.sql(f"SELECT {expression}").first()[0]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to nine digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference(
    df: DataFrame, name: str, data_dir: str, **parameters: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named SQL definition."""
    expected = run_sql(data_dir, render_definition(name, **parameters))
    dtypes = (str(sql_type).lower() for sql_type in expected.types)
    assert df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = tuple(
            "" if isinstance(value, float) else str(value) for value in row
        )
        return non_float_key, tuple(
            round(value, 6) for value in row if isinstance(value, float)
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
