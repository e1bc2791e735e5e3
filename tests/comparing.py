"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        return pa.table(connection.sql(sql).arrow())


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def _sort_key(row) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, using a relative tolerance for floats."""
    rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(map(tuple, expected), key=_sort_key)
    ):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        ), f"{actual.schema}\n{expected.schema}"
    assert_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_arrays(actual: Mapping, expected: Mapping, tolerance: float = 1e-10) -> None:
    assert actual.keys() == expected.keys()
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=tolerance, atol=tolerance, err_msg=str(name)
        )
