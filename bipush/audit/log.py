"""Shared filters and parsers for request logs.

A log has one row per request, but may contain duplicate rows. Its schema matches
``Journal.request_log``. Request bodies account for most of its size, so reports extract the
values they need before the shuffle in ``deduplicate_requests``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    isnull,
    posexplode,
    regexp_extract,
    regexp_replace,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from bipush.functions.evaluation import evaluate_once
from bipush.functions.strict_json import (
    JSON_OBJECT_TYPE,
    last_members,
    parse_strict,
    parse_with_type_markers,
)

# Composite key that identifies a batch. Nulls compare as equal.
BATCH_KEY = ["run_id", "task_no", "batch_no"]

_TABLE_ROWS_PATH = r"/datasets/([^/]+)/tables/([^/]+)/rows\z"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def is_accepted() -> Column:
    """Return whether the status is 2xx. False, not null, if there was no response."""
    return col("status").between(200, 299).eqNullSafe(True)


def is_row_request() -> Column:
    return (col("http_method") == "POST") & col("url_path").endswith("/rows")


def is_clear() -> Column:
    return (col("http_method") == "DELETE") & col("url_path").endswith("/rows")


def deduplicate_requests(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns, dropping duplicate rows."""
    return log_df.select("request_id", *columns).distinct()


def decode_segment(segment: Column) -> Column:
    """URL-decode a path segment as UTF-8, treating ``+`` as a space. Return null if malformed."""
    # The decoder accepts signs as hex digits and replaces invalid UTF-8 bytes with U+FFFD.
    masked = regexp_replace(segment, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_utf8 = ~try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return when(
        ~segment.rlike("%(?![0-9A-Fa-f]{2})") & is_utf8, try_url_decode(segment)
    )


def filter_table_requests(log_df: DataFrame) -> DataFrame:
    """Keep requests to a table's rows endpoint, adding ``dataset_id`` and ``table_name``."""
    return log_df.filter(col("url_path").rlike(_TABLE_ROWS_PATH)).withColumns(
        {
            "dataset_id": regexp_extract("url_path", _TABLE_ROWS_PATH, 1),
            "table_name": decode_segment(
                regexp_extract("url_path", _TABLE_ROWS_PATH, 2)
            ),
        }
    )


def count_body_rows() -> Column:
    """Return the number of rows in the request body, or null if the body is malformed.

    A valid body is a JSON object whose ``rows`` field is an array of objects.
    """
    rows = parse_strict(col("body"), _build_body_schema(StructType()))["rows"]
    return array_size(_null_if_any_null(rows))


def explode_body_rows(log_df: DataFrame) -> DataFrame:
    """Explode each valid body into one row per object, with its ``position`` and a ``row`` map."""
    rows = parse_with_type_markers(col("body"), _build_body_schema(JSON_OBJECT_TYPE))[
        "rows"
    ]
    row_maps = _null_if_any_null(transform(rows, last_members))
    return log_df.select("*", posexplode(row_maps).alias("position", "row")).drop(
        "body"
    )


def _build_body_schema(row_type: DataType) -> StructType:
    return StructType().add("rows", ArrayType(row_type))


def _null_if_any_null(elements: Column) -> Column:
    return evaluate_once(elements, lambda array: when(~exists(array, isnull), array))
