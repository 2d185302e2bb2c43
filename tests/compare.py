"""Helpers to query Parquet tables with DuckDB and compare results as multisets of rows."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_row_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert_rows_equal(actual, to_row_tuples(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = sorted(to_row_tuples(actual), key=_order)
    expected_rows = sorted(expected, key=_order)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 7))
        for value in floats
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
