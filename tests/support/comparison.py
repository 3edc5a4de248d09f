"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardlens.queries.cross_check import cross_check_sql
from wardlens.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def normalize_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding rarely affects the order."""

    def sort_key(row: tuple) -> tuple:
        reprs = [repr(value) for value in row if not isinstance(value, float | int)]
        integers = [value for value in row if isinstance(value, int)]
        return reprs, integers, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> int:
    """Assert that the rows match, with a 1e-9 float tolerance, and return the row count."""
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return len(actual)


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a query result matches its cross-check SQL and return the row count."""
    expected = connect_duckdb(data_dir).execute(cross_check_sql(query_name))
    assert actual_df.columns == [column[0] for column in expected.description]
    return assert_same_rows(actual_df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
