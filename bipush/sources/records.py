"""Convert typed records (dataclasses and named tuples) to DataFrames using their type hints."""

from __future__ import annotations

import dataclasses
import types
import typing
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import islice
from operator import attrgetter

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bipush.errors import SchemaError
from bipush.functions.wire_types import UNSUPPORTED_MESSAGE
from bipush.shipping import ship_package

_SPARK_TYPES = {
    int: LongType(),
    float: DoubleType(),
    Decimal: DoubleType(),
    str: StringType(),
    bool: BooleanType(),
    date: DateType(),
    datetime: TimestampType(),
}

# Arrow rejects Decimal values for double columns and treats naive datetimes as UTC.
_CONVERSIONS = {
    pa.float64(): float,
    pa.timestamp("us", "UTC"): lambda dt: dt.astimezone(timezone.utc),
}
_RECORDS_PER_BATCH = 4096


def record_schema(record_type: type) -> StructType:
    """Derive a schema from a record type's fields, in declaration order, without sampling data."""
    if dataclasses.is_dataclass(record_type):
        names = [field.name for field in dataclasses.fields(record_type)]
    elif hasattr(record_type, "_fields"):
        names = record_type._fields
    else:
        raise SchemaError(
            f"{record_type.__name__} is neither a dataclass nor a named tuple"
        )
    hints = typing.get_type_hints(record_type)
    return StructType(
        [StructField(name, _to_spark_type(hints.get(name))) for name in names]
    )


def from_records(spark: SparkSession, records: RDD, record_type: type) -> DataFrame:
    """Convert an RDD of records to a DataFrame with the schema of ``record_type``.

    ``datetime`` fields map to ``TimestampType``. As elsewhere in PySpark, naive values are
    interpreted in the local time zone of the machine that processes them.
    """
    schema = record_schema(record_type)
    arrow_schema = to_arrow_schema(schema)

    def serialize_partition(partition: Iterable[object]) -> Iterator[tuple[bytes]]:
        return (
            (batch.serialize().to_pybytes(),)
            for batch in _to_record_batches(partition, arrow_schema)
        )

    def deserialize_batches(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = (batch.as_py() for chunk in chunks for batch in chunk["batch"])
        return (pa.ipc.read_record_batch(batch, arrow_schema) for batch in batches)

    ship_package(spark)
    # Pass serialized Arrow batches from the RDD to the DataFrame to convert each record only once.
    serialized_df = spark.createDataFrame(
        records.mapPartitions(serialize_partition), "batch binary"
    )
    return serialized_df.mapInArrow(deserialize_batches, schema)


def map_to_records(
    df: DataFrame, record_type: type, build: Callable[..., object]
) -> DataFrame:
    """Map each row of a batch or streaming DataFrame to a ``record_type`` record using ``build``.

    ``build`` receives each row's values as keyword arguments. Timestamps are timezone-aware.
    """
    schema = record_schema(record_type)
    arrow_schema = to_arrow_schema(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (build(**row) for batch in batches for row in batch.to_pylist()),
            arrow_schema,
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(convert_batches, schema)


def _to_record_batches(
    records: Iterable[object], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(
            [_to_arrow_array(chunk, field) for field in arrow_schema], arrow_schema
        )


def _to_arrow_array(records: list[object], field: pa.Field) -> pa.Array:
    values = list(map(attrgetter(field.name), records))
    if convert := _CONVERSIONS.get(field.type):
        values = [None if value is None else convert(value) for value in values]
    return pa.array(values, field.type)


def _to_spark_type(annotation: object) -> DataType:
    python_type = annotation
    if typing.get_origin(annotation) in (typing.Union, types.UnionType):
        non_null_types = [
            arg for arg in typing.get_args(annotation) if arg is not type(None)
        ]
        python_type = non_null_types[0] if len(non_null_types) == 1 else annotation
    if python_type not in _SPARK_TYPES:
        type_name = python_type.__name__ if type(python_type) is type else python_type
        raise SchemaError(f"{UNSUPPORTED_MESSAGE}{type_name}")
    return _SPARK_TYPES[python_type]
