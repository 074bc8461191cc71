"""Compare Spark results with DuckDB results or hand-written expected rows, as multisets."""

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


@cache
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a tolerance."""
    left, right = (
        sorted(
            collect_rows(x) if isinstance(x, DataFrame) else x, key=_rounded_sort_key
        )
        for x in (actual, expected)
    )
    if len(left) != len(right) or not all(map(_rows_approx_equal, left, right)):
        actual_counts = Counter(map(_rounded_sort_key, left))
        expected_counts = Counter(map(_rounded_sort_key, right))
        raise AssertionError(
            f"{len(left)} rows, expected {len(right)}\n"
            f"surplus: {list(actual_counts - expected_counts)!s:.600}\nmissing: {list(expected_counts - actual_counts)!s:.600}"
        )


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, column types and rows match the result of ``sql`` in DuckDB. Return the row count."""
    expected = duck(str(folder)).sql(sql)
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types))), columns
    rows = expected.fetchall()
    assert_same_rows(actual, rows)
    return len(rows)


def _rounded_sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    def values_approx_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(left) == len(right) and all(map(values_approx_equal, left, right))
