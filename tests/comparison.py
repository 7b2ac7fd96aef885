"""Helpers to compare Spark results with DuckDB queries on the same tables and inspect query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _records(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Any NaN fails the comparison."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_records(actual), _records(expected)):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, data_dir), tolerance)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
