"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from highstreet.sources.schemas import TABLE_SCHEMAS
from highstreet.sources.tables import get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = get_table_path(data_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query result."""
    schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, connection.sql(sql).fetchall())


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], float_values


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
