"""Schema validation, table definitions and schema drift detection for queued writes.

A write's schema is its ``source_columns``, an array of ``name`` and ``spark_type`` structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    lower,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bipush.functions.wire_types import (
    UNSUPPORTED,
    UNSUPPORTED_MESSAGE,
    wire_type_from_name,
)
from bipush.operators.ordering import first_per_key
from bipush.plans.outcomes import Catalog, resolve_targets

_DATASET_KEY = ["group_name", "dataset_name"]
_TARGET_KEY = [*_DATASET_KEY, "table_name"]


def validate_schemas(writes_df: DataFrame) -> DataFrame:
    """Count each write's unsupported types and duplicate names; report its error or wire types."""
    first_unsupported_index = array_position("types", UNSUPPORTED).cast("int") - 1
    unsupported_type = get("source_columns", first_unsupported_index)["spark_type"]
    return _with_wire_types(writes_df).select(
        "write_id",
        size("names").alias("n_columns"),
        (size("types") - size(array_remove("types", UNSUPPORTED))).alias(
            "n_unsupported"
        ),
        _count_duplicate_names().alias("n_repeated"),
        concat(lit(UNSUPPORTED_MESSAGE), unsupported_type).alias("error"),
        when(unsupported_type.isNull(), array_join("types", ",")).alias("wire_types"),
    )


def derive_table_columns(writes_df: DataFrame) -> DataFrame:
    """Derive each target table's columns from its earliest write with a valid schema."""
    valid_df = _with_wire_types(
        writes_df.dropna(subset=["dataset_name", "table_name"])
    ).filter(
        (size("names") > 0)
        & (_count_duplicate_names() == 0)
        & ~array_contains("types", UNSUPPORTED)
    )
    candidates_df = valid_df.select(
        *_TARGET_KEY, "queued_at", "write_id", "source_columns"
    )
    earliest_df = first_per_key(candidates_df, _TARGET_KEY, ["queued_at", "write_id"])
    return earliest_df.select(
        "*", posexplode("source_columns").alias("position", "column")
    ).select(
        *_TARGET_KEY,
        (col("position") + 1).alias("column_no"),
        col("column.name").alias("column_name"),
        wire_type_from_name(col("column.spark_type")).alias("data_type"),
        "write_id",
    )


def build_creation_bodies(columns: DataFrame) -> DataFrame:
    """Build each dataset's creation request ``body`` from the output of ``derive_table_columns``.

    A dataset's tables are aggregated into one row because a single request must create them all.
    """
    column = struct(
        col("column_name").alias("name"), col("data_type").alias("dataType")
    )
    sorted_columns = sort_array(
        collect_list(struct("column_no", column.alias("column")))
    )
    tables_df = columns.groupBy(*_TARGET_KEY).agg(
        sorted_columns["column"].alias("columns")
    )
    table = struct(col("table_name").alias("name"), "columns")
    body = struct(
        col("dataset_name").alias("name"),
        sort_array(collect_list(table)).alias("tables"),
    )
    return tables_df.groupBy(*_DATASET_KEY).agg(body.alias("body"))


def detect_schema_drift(writes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each write's 'added', 'missing' and 'retyped' columns relative to its target table."""
    matched_df = resolve_targets(writes_df, catalog).filter(
        col("declared_columns").isNotNull()
    )
    declared_names = col("declared_columns.name")
    column_name = col("column_name")
    columns_df = (
        _with_wire_types(matched_df)
        .select(
            "write_id",
            "declared_columns",
            # Reverse so that lookups return the last occurrence of a duplicate name.
            reverse("names").alias("names"),
            reverse("types").alias("types"),
        )
        .withColumn("column_name", explode(array_union("names", declared_names)))
    )
    source_type = _look_up(column_name, col("names"), col("types"))
    declared_type = _look_up(
        column_name, declared_names, col("declared_columns.data_type")
    )
    change = (
        when(declared_type.isNull(), "added")
        .when(source_type.isNull(), "missing")
        .when(lower(source_type) != lower(declared_type), "retyped")
    )
    return columns_df.select(
        "write_id",
        "column_name",
        change.alias("change"),
        source_type.alias("source_type"),
        declared_type.alias("declared_type"),
    ).filter(col("change").isNotNull())


def _with_wire_types(writes_df: DataFrame) -> DataFrame:
    """Add the array columns ``names`` and ``types`` (wire types or 'Unsupported')."""
    wire_types = transform(
        "source_columns.spark_type",
        lambda type_name: coalesce(wire_type_from_name(type_name), lit(UNSUPPORTED)),
    )
    return writes_df.withColumns(
        {"names": col("source_columns.name"), "types": wire_types}
    )


def _count_duplicate_names() -> Column:
    return size("names") - size(array_distinct("names"))


def _look_up(key: Column, keys: Column, values: Column) -> Column:
    return get(values, array_position(keys, key).cast("int") - 1)
