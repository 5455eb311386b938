"""Order-dependent operations that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from bipush.functions.columns import all_quoted
from bipush.storage import materialize


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Nulls sort first.

    Partial aggregation leaves one row per key in each task, so hot keys do not skew the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def with_row_index(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based row index per key, without moving all rows of a key to one task.

    Rows are range-partitioned by the key and ordering columns, then numbered within each partition.
    A window over only the counts per key and partition gives each partition's offset. Range bounds
    are sampled, so the partitions are materialized: both reads and any retry must see the same ones.
    """
    key = all_quoted(key)
    order_by = all_quoted(order_by)
    sorted_df = df.repartitionByRange(*key, *order_by).sortWithinPartitions(
        *key, *order_by
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(position_columns)).withColumn(
        "_key", struct(*key)
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy("_key").orderBy("_range")
    ) - col("_size")
    offsets_df = (
        partitioned_df.groupBy("_key", "_range")
        .agg(count("*").alias("_size"), F.min("_place").alias("_first_place"))
        .select("_key", "_range", (n_preceding - col("_first_place")).alias("_shift"))
    )
    return (
        partitioned_df.join(offsets_df, ["_key", "_range"])
        .withColumn(index_column, col("_place") + col("_shift"))
        .drop("_key", "_shift", *position_columns)
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    key, order_by, columns = map(all_quoted, (key, order_by, df.columns))
    # Break ties on the remaining columns so the result is deterministic across retries.
    tiebreakers = [name for name in columns if name not in (*key, *order_by)]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *tiebreakers)).alias("_picked")
    )
    return deduplicated_df.select(*key, "_picked.*").select(*columns)
