"""Strict JSON parsing without type coercion.

By default, ``from_json`` coerces numbers to strings, accepts single quotes and ignores trailing
content. These expressions prevent that, and represent each value as a type-marked string from
which its original JSON type can be recovered.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    concat,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    substring,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from bipush.functions.evaluation import evaluate_once
from bipush.functions.wire_types import BOOLEAN, DOUBLE, INT64, STRING, UNSUPPORTED

# The parser stops after the first value. To detect trailing content, the input is wrapped in an
# object that must have exactly these two keys. They are random to avoid collisions with the input.
_SENTINELS = [secrets.token_hex(8), secrets.token_hex(8)]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Both patterns are anchored to the end of the previous match, so they never start inside a string.
_UP_TO_STRING_VALUE = (
    rf'\G((?:[^"]++|"{_REST_OF_STRING}(?=\s*+:))*+)"({_REST_OF_STRING})'
)
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|"{_REST_OF_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'

# The parser reads any value as a string, so JSON strings are prefixed first to distinguish them.
_STRING_MARKER = "s"

# A JSON object as a map from keys to type-marked strings.
JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def parse_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text``, returning null unless it is exactly one JSON value matching ``schema``.

    Fields not declared in a struct are checked for syntax and skipped, which is cheap.
    """
    prefix = f'{{"entries":{{"{_SENTINELS[0]}":'
    suffix = f',"{_SENTINELS[1]}":null}}}}'
    wrapped_json = concat(lit(prefix), text, lit(suffix))
    entries_field = StructField("entries", MapType(StringType(), schema))
    wrapper_schema = StructType([entries_field, StructField("mismatch", StringType())])

    def unwrap(wrapper: Column) -> Column:
        keys_match = map_keys(wrapper["entries"]) == lit(_SENTINELS)
        return when(
            keys_match & wrapper["mismatch"].isNull(), map_values(wrapper["entries"])[0]
        )

    return evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def parse_with_type_markers(text: Column, schema: DataType) -> Column:
    """Parse like ``parse_strict``, but read any value in a string field as a type-marked string."""
    return parse_strict(
        regexp_replace(text, _UP_TO_STRING_VALUE, f'$1"{_STRING_MARKER}$2'), schema
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in a JSON string so that the parser preserves their original text."""
    return regexp_replace(text, _UP_TO_NUMBER, '$1"$2"')


def last_members(json_object: Column) -> Column:
    """Deduplicate the keys of a parsed ``JSON_OBJECT_TYPE`` map, keeping the last value of each."""

    def deduplicate_keys(map_col: Column) -> Column:
        keys = reverse(map_keys(map_col))
        entries = reverse(map_entries(map_col))
        last_entries = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        has_duplicates = size(array_distinct(map_keys(map_col))) < size(map_col)
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(map_col)

    return evaluate_once(json_object, deduplicate_keys)


def infer_wire_type(value: Column) -> Column:
    """Infer the narrowest wire type of a type-marked value: 'Unsupported' if nested, null if null.

    A number is an Int64 only if it has no fraction or exponent and fits in 64 bits.
    """
    first_char = substring(value, 1, 1)
    return (
        when(first_char == _STRING_MARKER, STRING)
        .when(first_char.isin("t", "f"), BOOLEAN)
        .when(first_char.isin("[", "{"), UNSUPPORTED)
        .when(as_integer(value).isNotNull(), INT64)
        .when(value.isNotNull(), DOUBLE)
    )


def as_string(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_integer(value: Column) -> Column:
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    # The parser renders a number that overflows a double as "Infinity", including the quotes.
    return when(value.rlike(r'\A["0-9-]'), btrim(value, lit('"')).try_cast("double"))


def as_boolean(value: Column) -> Column:
    return when(value.isin("true", "false"), value == "true")
