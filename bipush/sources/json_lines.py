"""JSON Lines input: schema inference, and parsing with an inferred or declared schema.

Input DataFrames have a ``line`` column. A line is valid only if it is exactly one JSON
object. Field names are matched exactly, and duplicate keys resolve to the last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    map_entries,
    sequence,
    struct,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from bipush.errors import SchemaError
from bipush.functions import strict_json
from bipush.functions.datetimes import parse_date
from bipush.functions.evaluation import evaluate_once, with_non_null_column
from bipush.functions.wire_types import (
    BOOLEAN,
    DATETIME,
    DOUBLE,
    INT64,
    STRING,
    UNSUPPORTED,
    UNSUPPORTED_MESSAGE,
    build_delivered_schema,
)
from bipush.service.protocol import Columns, WireColumn

_MAX_REPEATS_PER_CHUNK = 100_000

# Sets of types are stored as bitmasks so that a plain hash aggregate can merge them.
_TYPE_BITS = {INT64: 1, DOUBLE: 2, BOOLEAN: 4, STRING: 8, UNSUPPORTED: 16}

_STRICT_READERS = {
    INT64: strict_json.as_integer,
    DOUBLE: strict_json.as_number,
    STRING: strict_json.as_string,
    BOOLEAN: strict_json.as_boolean,
    DATETIME: lambda value: parse_date(strict_json.as_string(value)),
}


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not valid JSON objects."""
    parsed = strict_json.parse_strict(col("line"), StructType())
    return lines.filter(col("line").rlike(r"\S") & parsed.isNull()).select("line")


def field_profile(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the line count, non-null count and type bitmask (``kinds``) per ``field_name``."""
    fields_df = lines.select(*by, explode(_fields()).alias("field_name", "value"))
    types_df = fields_df.select(
        *by, "field_name", strict_json.infer_wire_type(col("value")).alias("kind")
    )
    return types_df.groupBy(*by, "field_name").agg(
        count("*").alias("n_present"),
        count("kind").alias("n_filled"),
        bit_or(_kind_bit(col("kind"))).alias("kinds"),
    )


def resolve_common_type(type_mask: Column) -> Column:
    """Return the common wire type for ``type_mask``, a ``kinds`` bitmask from ``field_profile``.

    Integers mixed with doubles widen to Double. Other mixed types and all-null fields are String.
    """
    return (
        when(type_mask.bitwiseAND(_TYPE_BITS[UNSUPPORTED]) != 0, UNSUPPORTED)
        .when(type_mask == _TYPE_BITS[INT64], INT64)
        .when(
            type_mask.isin(_TYPE_BITS[DOUBLE], _TYPE_BITS[DOUBLE] | _TYPE_BITS[INT64]),
            DOUBLE,
        )
        .when(type_mask == _TYPE_BITS[BOOLEAN], BOOLEAN)
        .otherwise(STRING)
    )


def examine(lines: DataFrame) -> DataFrame:
    """Profile lines in one pass: ``kinds`` per ``field_name`` and ``count`` per ``bad_line``."""
    line = col("line")

    def infer_field_types(fields: Column) -> Column:
        field_types = transform_values(
            fields, lambda _, value: strict_json.infer_wire_type(value)
        )
        malformed = struct(lit(None).alias("key"), lit(None).alias("value"))
        return coalesce(
            map_entries(field_types), when(line.rlike(r"\S"), array(malformed))
        )

    type_entries = inline(evaluate_once(_fields(), infer_field_types)).alias(
        "field_name", "kind"
    )
    return (
        lines.select("line", type_entries)
        .groupBy("field_name", when(col("field_name").isNull(), line).alias("bad_line"))
        .agg(bit_or(_kind_bit(col("kind"))).alias("kinds"), count("*").alias("count"))
    )


def extract_bad_lines(profile_df: DataFrame) -> DataFrame:
    """Return the same rows as ``bad_lines``, using the output of ``examine``."""
    malformed_df = profile_df.filter(col("bad_line").isNotNull())
    # Expand duplicates in chunks so that a very frequent line does not create an oversized array.
    chunk_starts = sequence(lit(1), "count", lit(_MAX_REPEATS_PER_CHUNK))
    chunks_df = malformed_df.withColumn("first", explode(chunk_starts))
    repeats = sequence(
        "first", least("count", col("first") + _MAX_REPEATS_PER_CHUNK - 1)
    )
    return chunks_df.select(col("bad_line").alias("line"), explode(repeats)).select(
        "line"
    )


def extract_columns(profile_df: DataFrame) -> Columns:
    """Return the columns found by ``examine``, sorted by name. Raises on any nested value."""
    fields_df = profile_df.filter(col("field_name").isNotNull())
    field_types = sorted(
        fields_df.select("field_name", resolve_common_type(col("kinds"))).collect()
    )
    for name, data_type in field_types:
        if data_type == UNSUPPORTED:
            raise SchemaError(f"{UNSUPPORTED_MESSAGE}array or object in field {name}")
    return tuple(WireColumn(*column) for column in field_types)


def infer_columns(lines: DataFrame) -> Columns:
    """Infer columns from all lines, sorted by name. Raises ``SchemaError`` on any nested value."""
    return extract_columns(examine(lines))


def inferred_rows(lines: DataFrame, columns: Columns | None = None) -> DataFrame:
    """Parse each object into a row, inferring ``columns`` from all lines unless precomputed.

    Numbers and booleans in a String column keep their exact source text.
    """
    schema = build_delivered_schema(
        infer_columns(lines) if columns is None else columns
    )
    # Any value can be parsed as a string, even one that a duplicate key later overrides.
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    row = strict_json.parse_strict(
        strict_json.quote_numbers(col("line")), string_schema
    )
    return lines.select(inline(array_compact(array(row.try_cast(schema)))))


def declared_rows(lines: DataFrame, columns: Columns) -> DataFrame:
    """Parse each object into a row of declared columns, counting type mismatches in ``n_misfits``.

    A value that does not match its column's type becomes null; nothing is coerced.
    Datetime columns accept ``yyyy-MM-dd`` strings. Undeclared fields are ignored.
    """
    values, n_mismatches = [], lit(0)
    for name, data_type in columns:
        raw_value = try_element_at("fields", lit(name))
        value = _STRICT_READERS[data_type](raw_value)
        values.append(value.alias(name))
        n_mismatches += (
            value.isNull() & strict_json.infer_wire_type(raw_value).isNotNull()
        ).cast("int")
    parsed_df = with_non_null_column(lines, "fields", _fields())
    return parsed_df.select(*values, n_mismatches.alias("n_misfits"))


def _fields() -> Column:
    """Parse ``line`` into a map of names to type-marked values, or null if it is not an object."""
    return strict_json.last_members(
        strict_json.parse_with_type_markers(col("line"), strict_json.JSON_OBJECT_TYPE)
    )


def _kind_bit(wire_type: Column) -> Column:
    return coalesce(
        *(when(wire_type == name, bit) for name, bit in _TYPE_BITS.items()), lit(0)
    )
