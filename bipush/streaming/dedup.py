"""Deduplicate an at-least-once stream by key before publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from bipush.functions.columns import quote_column_name
from bipush.streaming.sink import Feed, push_stream


def push_first_arrivals(
    stream_df: DataFrame,
    key: str,
    arrival: str,
    dataset: str,
    table: str,
    **options: object,
) -> Feed:
    """Start publishing the earliest row per key by ``arrival``, dropping all later duplicates.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle every duplicate
    of a hot key to one task. Here the state is only a count per key, pre-aggregated in each task.
    A key is new if its running count equals its count in the current micro-batch.

    Options are passed to ``push_stream``.
    """
    keyed_df = stream_df.select(
        col(quote_column_name(key)).alias("key"), struct("*").alias("row")
    )
    running_counts_df = keyed_df.groupBy("key").agg(count("*").alias("seen_so_far"))

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        sort_key = when(col("row").isNotNull(), struct(col("row")[arrival], "row"))
        per_key_df = batch.groupBy("key").agg(
            F.min(sort_key)["row"].alias("earliest"),
            (count("row") == F.max("seen_so_far")).alias("is_new"),
        )
        return per_key_df.filter("is_new").select("earliest.*")

    combined_df = keyed_df.unionByName(running_counts_df, allowMissingColumns=True)
    return push_stream(
        combined_df,
        dataset,
        table,
        shape=deduplicate_batch,
        output_mode="update",
        **options,
    )
