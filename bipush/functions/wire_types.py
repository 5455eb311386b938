"""Mapping from Spark data types to the service's five column types (wire types)."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from bipush.errors import SchemaError
from bipush.service.protocol import Columns, WireColumn

INT64 = "Int64"
DOUBLE = "Double"
STRING = "String"
BOOLEAN = "Boolean"
DATETIME = "Datetime"

# Report label and error message prefix for Spark types that have no wire type.
UNSUPPORTED = "Unsupported"
UNSUPPORTED_MESSAGE = "Unsupported type "

# For each wire type, a regex matching the Spark SQL type names that map to it.
_SPARK_TYPE_NAMES = {
    INT64: r"tinyint|smallint|int|bigint",
    DOUBLE: r"float|double|decimal\([0-9]+,[0-9]+\)",
    STRING: r"string|char\([0-9]+\)|varchar\([0-9]+\)",
    BOOLEAN: r"boolean",
    DATETIME: r"date|timestamp|timestamp_ntz",
}

# Spark types used to read delivered values back. Datetimes are serialized as strings.
_DELIVERED_TYPES = {
    INT64: LongType(),
    DOUBLE: DoubleType(),
    STRING: StringType(),
    BOOLEAN: BooleanType(),
    DATETIME: StringType(),
}


def wire_type(data_type: DataType) -> str | None:
    """Return the wire type for a Spark type, or ``None`` if it is unsupported."""
    if isinstance(data_type, StringType):
        return STRING
    name = data_type.simpleString()
    matches = (
        wire
        for wire, pattern in _SPARK_TYPE_NAMES.items()
        if re.fullmatch(pattern, name)
    )
    return next(matches, None)


def wire_type_from_name(type_name: Column) -> Column:
    """Map a column of type names like ``decimal(12,2)`` to wire types, or null if unsupported."""
    return coalesce(
        *(
            when(type_name.rlike(rf"\A(?:{pattern})\z"), wire)
            for wire, pattern in _SPARK_TYPE_NAMES.items()
        )
    )


def wire_columns(schema: StructType) -> Columns:
    """Convert a Spark schema to the column definitions of a dashboard table.

    Raises ``SchemaError`` if the schema has unsupported types or duplicate column names.
    """
    for field in schema:
        if wire_type(field.dataType) is None:
            raise SchemaError(UNSUPPORTED_MESSAGE + field.dataType.simpleString())
    duplicate_names = [
        name for name, count in Counter(schema.names).items() if count > 1
    ]
    if duplicate_names:
        raise SchemaError(f"Repeated column names: {', '.join(duplicate_names)}")
    return tuple(WireColumn(field.name, wire_type(field.dataType)) for field in schema)


def build_delivered_schema(columns: Columns) -> StructType:
    """Build the Spark schema for parsing the JSON rows delivered to a table with these columns."""
    return StructType(
        [StructField(name, _DELIVERED_TYPES[wire]) for name, wire in columns]
    )
