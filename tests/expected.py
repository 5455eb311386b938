"""Compare job results against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, inexact: tuple[str, ...] = ()
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles must match exactly, except in ``inexact`` columns, which depend on summation order.
    """
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    exact_columns = [name for name in actual.column_names if name not in inexact]
    for row, expected_row in zip(
        _sorted_rows(actual, exact_columns), _sorted_rows(expected, exact_columns)
    ):
        for name, value in row.items():
            tolerance = 1e-9 if name in inexact else 0.0
            assert _values_match(
                value, expected_row[name], tolerance
            ), f"{name} differs: {row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _to_utc_type(field.type)) for field in table.schema]


def _to_utc_type(data_type: pa.DataType) -> pa.DataType:
    is_tz_aware = pa.types.is_timestamp(data_type) and data_type.tz
    return pa.timestamp(data_type.unit, "UTC") if is_tz_aware else data_type


def _sorted_rows(table: pa.Table, sort_columns: list[str]) -> list[dict]:
    utc_table = table.cast(pa.schema(_columns(table)))
    return utc_table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected
