"""Helpers for comparing Spark results with expected rows, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    _assert_rows_equal(_to_tuples(df.toArrow()), list(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = pa.table(conn.sql(sql))
    assert df.columns == expected.column_names
    _assert_rows_equal(_to_tuples(df.toArrow()), _to_tuples(expected))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:1000]}\n!=\n{str(expected_row)[:1000]}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Build a sort key with exact values first, so floating-point error does not change the row order."""
    exact_values, float_values = [], []
    for value in row:
        if isinstance(value, float):
            float_values.append(f"{value + 0.0:.6g}")
        elif not (isinstance(value, list) and value and isinstance(value[0], float)):
            exact_values.append(
                value.astimezone(UTC) if isinstance(value, datetime) else value
            )
    return repr(exact_values), repr(float_values)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
