"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so rounding error cannot reorder rows with different keys."""
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly these rows in any order, with floats within ``tolerance``."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        value_pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in value_pairs
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-8
) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` on the same tables."""
    result = create_duckdb_connection(data_dir).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall(), tolerance)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
