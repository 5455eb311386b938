"""Skew handling for joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def as_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining on its grouping key.

    Otherwise Spark reuses the aggregate's partitioning for the join. It then can neither measure
    the aggregate's size nor split skewed partitions, so all rows of a hot key land in one task.
    An extra shuffle of this smaller side lets Spark broadcast it if its runtime size allows, or
    else split the skewed partitions on the other side.
    """
    return aggregated_df.hint("rebalance")
