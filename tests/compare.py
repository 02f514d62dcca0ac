"""Compare the schema and rows of Spark results against DuckDB."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapedeck.sources.dataset import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each exported table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, extra_columns: tuple[str, ...] = ()
) -> None:
    """Assert that ``result_df`` contains ``extra_columns`` and otherwise matches the query's schema and rows."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert set(extra_columns) <= set(result_df.columns)
    actual = result_df.drop(*extra_columns).toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _to_rows(actual)
    expected_rows = _to_rows(expected)
    if Counter(actual_rows) == Counter(expected_rows):
        return
    assert len(actual_rows) == len(expected_rows), _format_diff(
        actual_rows, expected_rows
    )
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=True,
    ):
        assert all(map(_values_match, actual_row, expected_row)), _format_diff(
            [actual_row], [expected_row]
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def _format_diff(actual: list[tuple], expected: list[tuple]) -> str:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    return f"only in Spark: {list(unexpected)[:3]}\nonly in SQL: {list(missing)[:3]}"
