"""Predicting the outcome of each queued write, with the rules of ``push`` expressed as joins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from bipush.functions.numbers import parse_int
from bipush.operators.lookups import as_lookup
from bipush.operators.ordering import first_per_key
from bipush.operators.targets import SaveMode
from bipush.service.protocol import MAX_ROWS_PER_REQUEST


class Catalog(NamedTuple):
    """A snapshot of the service's listings; ``list_pos`` is an entry's position in its listing.

    ``groups`` has ``group_id``, ``list_pos`` and ``name``. ``datasets`` has the same columns plus
    ``dataset_id``. ``tables`` has ``dataset_id``, ``name`` and ``declared_columns``.
    """

    groups: DataFrame
    datasets: DataFrame
    tables: DataFrame


def resolve_targets(writes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``group_found``, plus ``dataset_id`` and ``declared_columns`` (null if unmatched).

    Names must match exactly, and duplicates resolve to the first entry listed. The catalog is
    deduplicated first to avoid join fan-out. When it is small enough, Spark broadcasts it, which
    avoids shuffling a queue that is skewed toward a few targets.
    """
    groups_df = first_per_key(catalog.groups, ["name"], ["list_pos"]).select(
        col("name").alias("group_name"), "group_id"
    )
    datasets_df = first_per_key(
        catalog.datasets, ["group_id", "name"], ["list_pos"]
    ).select(
        col("group_id").alias("listed_in"), col("name").alias("listed_as"), "dataset_id"
    )
    tables_df = catalog.tables.select(
        "dataset_id", col("name").alias("table_name"), "declared_columns"
    )
    dataset_join_condition = (
        col("group_found")
        & col("group_id").eqNullSafe(col("listed_in"))
        & (col("dataset_name") == col("listed_as"))
    )
    return (
        writes_df.join(as_lookup(groups_df), "group_name", "left")
        .withColumn(
            "group_found", col("group_name").isNull() | col("group_id").isNotNull()
        )
        .join(datasets_df, dataset_join_condition, "left")
        .join(tables_df, ["dataset_id", "table_name"], "left")
        .select(*writes_df.columns, "group_found", "dataset_id", "declared_columns")
    )


def predict_write_outcomes(writes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the ``outcome``, resolved ``dataset_id`` and ``batch_rows`` for each ``write_id``."""
    batch_size = col("batch_size")
    batch_rows = when(batch_size.isNull(), MAX_ROWS_PER_REQUEST).otherwise(
        parse_int(batch_size)
    )
    mode = coalesce("save_mode", lit(SaveMode.ERROR_IF_EXISTS.value))
    option_error = (
        when(col("dataset_name").isNull(), "no_dataset_option")
        .when(col("table_name").isNull(), "no_table_option")
        .when(batch_rows.isNull() | (batch_rows < 1), "bad_batch_size")
    )
    target_outcome = (
        when(~col("group_found"), "group_not_found")
        .when(col("dataset_id").isNull(), "create")
        .when(mode == SaveMode.ERROR_IF_EXISTS.value, "already_exists")
        .when(col("declared_columns").isNull(), "table_not_found")
        .when(mode == SaveMode.OVERWRITE.value, "overwrite")
        .otherwise("append")
    )
    outcome = coalesce(option_error, target_outcome)
    sends_rows = outcome.isin("create", "overwrite", "append")
    return resolve_targets(writes_df, catalog).select(
        "write_id",
        outcome.alias("outcome"),
        when(option_error.isNull(), col("dataset_id")).alias("dataset_id"),
        when(sends_rows, batch_rows).cast("bigint").alias("batch_rows"),
    )
