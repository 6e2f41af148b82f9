"""Helpers for comparing Spark results with expected results from DuckDB or plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return result.toArrow().to_pylist()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order. Doubles are compared with a tolerance; NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _rows_equal(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _flatten(values: Iterable) -> list:
    return [
        leaf
        for v in values
        for leaf in (_flatten(v) if isinstance(v, list | tuple) else [v])
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding error cannot misalign the compared rows."""
    values = _flatten(row)
    exact_key = [
        (value is None, str(value)) for value in values if not isinstance(value, float)
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _rows_equal(left: tuple, right: tuple) -> bool:
    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                a != a and b != b
            )
        return a == b

    left, right = _flatten(left), _flatten(right)
    return len(left) == len(right) and all(map(values_equal, left, right))
