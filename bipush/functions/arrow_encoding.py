"""Row encoding with Arrow kernels, for the custom data source.

A Python data source receives materialized Arrow batches and cannot add expressions to the query
plan, so it needs this counterpart of ``bipush.functions.encoding``. Both produce the same values.
"""

from __future__ import annotations

import json
from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.compute as pc

_CONTROL_ESCAPES = {chr(code): json.dumps(chr(code))[1:-1] for code in range(0x20)}


def encode_record_batch(batch: pa.RecordBatch, time_zone: str = "UTC") -> pa.Array:
    """Encode each row of ``batch`` as a JSON object."""
    fragments = [pa.repeat("{", batch.num_rows)]
    for position, (name, column) in enumerate(zip(batch.schema.names, batch.columns)):
        key = ("," if position else "") + json.dumps(name, ensure_ascii=False) + ":"
        fragments += [key, pc.fill_null(_encode_json_values(column, time_zone), "null")]
    return _concat(*fragments, "}")


def _encode_json_values(column: pa.Array, time_zone: str) -> pa.Array:
    if pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        return column.cast(pa.string())
    if pa.types.is_decimal(column.type):
        # Casting via string gives the nearest double, which a direct cast can miss.
        return _format_numbers(column.cast(pa.string()).cast(pa.float64()))
    if pa.types.is_floating(column.type):
        return _format_numbers(column)
    if pa.types.is_temporal(column.type):
        return _concat('"', _to_local_time(column, time_zone).cast(pa.string()), '"')
    return _concat('"', _escape_json_strings(column.cast(pa.string())), '"')


def _format_numbers(column: pa.Array) -> pa.Array:
    text = pc.if_else(pc.is_finite(column), column, None).cast(pa.string())
    return pc.replace_substring_regex(text, r"^(-?[0-9]+)$", r"\1.0")


def _to_local_time(column: pa.Array, time_zone: str) -> pa.Array:
    if pa.types.is_date(column.type):
        return column.cast(pa.timestamp("s"))
    truncated = pc.floor_temporal(column.cast(pa.timestamp("us")), unit="second")
    timestamps = truncated.cast(pa.timestamp("s"))
    if column.type.tz is None or time_zone == "UTC":
        return timestamps
    # Arrow's time zone conversion does not apply daylight saving time after 2037.
    zone = ZoneInfo(time_zone)
    dict_encoded = timestamps.cast(pa.int64()).dictionary_encode()
    epoch_seconds = dict_encoded.dictionary.to_pylist()
    offsets = [datetime.fromtimestamp(ts, zone).utcoffset() for ts in epoch_seconds]
    return pc.add(
        timestamps, pa.array(offsets, pa.duration("s")).take(dict_encoded.indices)
    )


def _escape_json_strings(text: pa.Array) -> pa.Array:
    text = pc.replace_substring(pc.replace_substring(text, "\\", "\\\\"), '"', '\\"')
    has_control_chars = pc.fill_null(
        pc.match_substring_regex(text, r"[\x00-\x1f]"), False
    )
    replacements = text.filter(has_control_chars)
    for character, escape in _CONTROL_ESCAPES.items():
        replacements = pc.replace_substring(replacements, character, escape)
    return pc.replace_with_mask(text, has_control_chars, replacements)


def _concat(*fragments: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*fragments, "")
