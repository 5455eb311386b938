"""Serialize typed columns to JSON objects for the service, entirely within the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from bipush.functions.columns import rename_by_position
from bipush.functions.datetimes import format_datetime
from bipush.functions.numbers import finite_or_null, widen_float
from bipush.functions.wire_types import DATETIME, DOUBLE, INT64, wire_columns, wire_type

ROW_JSON = "row_json"


def conform(df: DataFrame) -> DataFrame:
    """Widen integers to 64 bits and other numbers to doubles, keeping column names and order.

    Raises ``SchemaError`` if a column has no wire type. A decimal becomes the nearest double.
    """
    wire_columns(df.schema)
    return _convert_columns(df, _conform_value)


def format_datetimes(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Convert every date and timestamp column to a string in the service's format."""

    def format_column(value: Column, data_type: DataType) -> Column:
        is_datetime = wire_type(data_type) == DATETIME
        return format_datetime(value, data_type, time_zone) if is_datetime else value

    return _convert_columns(df, format_column)


def encode_rows(
    df: DataFrame, time_zone: str = "UTC", keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as a JSON object in the ``row_json`` column.

    Null fields are included. NaN and infinities, which JSON cannot represent, become null.
    Columns named in ``keep`` are passed through and excluded from the JSON object.
    """
    wire_columns(StructType([field for field in df.schema if field.name not in keep]))
    renamed_df, columns = rename_by_position(df)
    passthrough_cols = [
        value.alias(field.name) for value, field in columns if field.name in keep
    ]
    payload_cols = [
        _to_wire_value(value, field.dataType, time_zone).alias(field.name)
        for value, field in columns
        if field.name not in keep
    ]
    row_json = to_json(struct(*payload_cols), {"ignoreNullFields": "false"})
    return renamed_df.select(*passthrough_cols, row_json.alias(ROW_JSON))


def _conform_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FloatType):
        return widen_float(value)
    target_type = {INT64: "bigint", DOUBLE: "double"}.get(wire_type(data_type))
    return value.cast(target_type) if target_type else value


def _to_wire_value(value: Column, data_type: DataType, time_zone: str) -> Column:
    if wire_type(data_type) == DATETIME:
        return format_datetime(value, data_type, time_zone)
    if isinstance(data_type, (FloatType, DoubleType)):
        value = finite_or_null(value)
    return _conform_value(value, data_type)


def _convert_columns(
    df: DataFrame, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    renamed_df, columns = rename_by_position(df)
    return renamed_df.select(
        *(convert(value, field.dataType).alias(field.name) for value, field in columns)
    )
