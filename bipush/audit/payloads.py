"""Reports on the table definitions and rows in logged request bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    from_json,
    initcap,
    lit,
    map_filter,
    map_from_arrays,
    map_zip_with,
    struct,
    substring_index,
    transform,
    transform_values,
    when,
)

from bipush.audit.log import (
    explode_body_rows,
    deduplicate_requests,
    is_accepted,
    is_row_request,
    filter_table_requests,
)
from bipush.functions.datetimes import parse_datetime
from bipush.functions.strict_json import as_string, infer_wire_type
from bipush.functions.wire_types import DATETIME, DOUBLE, INT64
from bipush.service.protocol import RETENTION_QUERY
from bipush.storage import materialize

_VIOLATION_KEY = ["dataset_id", "table_name", "column_name", "problem"]
_DATASET_DEFINITION_SCHEMA = """
    name string,
    tables array<struct<name: string, columns: array<struct<name: string, dataType: string>>>>
"""


def extract_created_tables(log_df: DataFrame) -> DataFrame:
    """Return the tables in accepted create requests, with their ``columns`` and ``retention``."""
    is_create = (col("http_method") == "POST") & col("url_path").contains(
        RETENTION_QUERY
    )
    requests_df = deduplicate_requests(
        log_df.filter(is_create & is_accepted()), "run_id", "url_path", "body"
    )
    return (
        requests_df.withColumn(
            "definition", from_json("body", _DATASET_DEFINITION_SCHEMA)
        )
        .withColumn("table", explode("definition.tables"))
        .select(
            "run_id",
            col("definition.name").alias("dataset_name"),
            col("table.name").alias("table_name"),
            "table.columns",
            substring_index("url_path", RETENTION_QUERY, -1).alias("retention"),
        )
    )


def extract_delivered_rows(log_df: DataFrame, table_segment: str) -> DataFrame:
    """Return the accepted rows for a table name as ``request_id``, ``row_no`` and a ``row`` map.

    ``table_segment`` is the name as encoded in request paths. Malformed bodies produce no rows.
    Duplicate log entries are identified by request ID, and only their bodies are deduplicated.
    """
    is_target_table = col("url_path").endswith(f"/tables/{table_segment}/rows")
    accepted_df = log_df.filter(
        is_row_request() & is_accepted() & is_target_table
    ).select("request_id", "body")
    # Materialize so that Spark has size statistics when choosing the join strategy.
    duplicate_ids_df = materialize(
        accepted_df.groupBy("request_id").count().filter("count > 1").drop("count")
    )
    unique_df = accepted_df.join(duplicate_ids_df, "request_id", "left_anti")
    duplicates_df = accepted_df.join(duplicate_ids_df, "request_id", "left_semi")
    requests_df = unique_df.union(duplicates_df.dropDuplicates(["request_id"]))
    return explode_body_rows(requests_df).select(
        "request_id", (col("position") + 1).alias("row_no"), "row"
    )


def find_schema_violations(log_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Count the rows and requests in which each table column is undeclared, missing or mistyped.

    Bodies are validated in the task that reads them and are never shuffled. Each request's
    affected rows are tracked in 64-bit bitmap blocks, so duplicate log entries set the same bits
    and are counted once. Block 0 is kept even when empty, so counting those blocks gives the
    request count without the extra shuffle of a distinct count.
    """
    wire_types = transform("declared_columns.data_type", lambda name: initcap(name))
    schemas_df = tables_df.select(
        "dataset_id",
        col("name").alias("table_name"),
        map_from_arrays("declared_columns.name", wire_types).alias("types"),
    )
    requests_df = filter_table_requests(log_df.filter(is_row_request()))
    violations = explode(_find_row_violations(col("row"), col("types"))).alias(
        "column_name", "problem"
    )
    row_block = expr("position div 64")
    row_mask = expr("shiftleft(1L, pmod(position, 64))")
    return (
        explode_body_rows(requests_df.join(schemas_df, ["dataset_id", "table_name"]))
        .select("dataset_id", "table_name", "request_id", "position", violations)
        .withColumn("block", explode(array_distinct(array(lit(0), row_block))))
        .groupBy(*_VIOLATION_KEY, "request_id", "block")
        .agg(
            bit_or(when(col("block") == row_block, row_mask).otherwise(0)).alias(
                "affected"
            )
        )
        .groupBy(*_VIOLATION_KEY)
        .agg(
            F.sum(bit_count("affected")).alias("n_rows"),
            count(when(col("block") == 0, col("request_id"))).alias("n_requests"),
        )
    )


def _find_row_violations(row: Column, declared_types: Column) -> Column:
    """Return a map from each invalid column in a row to its violation type.

    Spark map lookups are linear scans, so one lookup per column would be quadratic in the number
    of columns. ``map_zip_with`` pairs the two maps in a single pass.
    """
    # Wrap each value in a struct to distinguish a null value from a missing key.
    fields = transform_values(row, lambda _, value: struct(value.alias("value")))
    violations = map_zip_with(
        fields,
        declared_types,
        lambda _, field, wire_type: _classify_violation(field, wire_type),
    )
    return map_filter(violations, lambda _, violation: violation.isNotNull())


def _classify_violation(field: Column, wire_type: Column) -> Column:
    value = field["value"]
    inferred_type = infer_wire_type(value)
    is_compatible = (
        when(wire_type == DOUBLE, inferred_type.isin(INT64, DOUBLE))
        .when(wire_type != DATETIME, inferred_type == wire_type)
        .otherwise(parse_datetime(as_string(value)).isNotNull() | value.isNull())
    )
    return (
        when(wire_type.isNull(), "undeclared")
        .when(field.isNull(), "missing")
        .when(~is_compatible, "wrong_type")
    )
