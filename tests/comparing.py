"""Assertion helpers that compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame

from clickloom.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        columns = connection.execute(f"DESCRIBE {sql}").fetchall()
        rows = connection.execute(sql).fetchall()
    return [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ], rows


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, tables_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding error in a sum cannot reorder rows."""
    return [repr(v) for v in row if not isinstance(v, float)], [
        v for v in row if isinstance(v, float)
    ]


def assert_training_invariants(
    model_rows: Iterable[Sequence],
    initial_model: dict[int, tuple],
    sum_squares: dict[int, float],
) -> None:
    """Assert the invariants that hold for any sharding and order, given each trained feature's sum of squared values."""
    model = {feature_id: (w, z, n) for feature_id, w, z, n, *_ in model_rows}
    assert model.keys() == initial_model.keys() | sum_squares.keys()
    for feature_id, state in model.items():
        if feature_id in sum_squares:
            assert all(map(math.isfinite, state))
            assert (
                0
                <= state[2] - initial_model.get(feature_id, (0, 0, 0))[2]
                <= sum_squares[feature_id] * (1 + 1e-9)
            )
        else:
            assert state == initial_model[feature_id]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
