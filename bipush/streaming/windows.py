"""Tumbling window counts, each published once when its window closes.

The service cannot update rows, so a count is appended only when it is final. This keeps both the
state size and the traffic per micro-batch independent of how long the stream has been running.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bipush.functions.evaluation import explode_once
from bipush.storage import Folder


def windowed_counts(
    events_df: DataFrame, window_duration: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    """Count occurrences of each key in ``keys`` per tumbling ``event_time`` window.

    Events must be ordered by ``arrival_time``. An event is dropped if and only if it arrives more
    than ``allowed_lateness`` after its event time, regardless of micro-batch boundaries.
    Use the result in append mode, with ``extract_final_counts`` as the ``shape`` transform.
    """
    watermark_delay = f"{allowed_lateness.total_seconds():.0f} seconds"
    on_time_df = events_df.filter(
        col("arrival_time") <= col("event_time") + allowed_lateness
    )
    keyed_df = explode_once(on_time_df, "keys", "key").select("event_time", "key")
    # A future-dated event would close windows early. Spark uses the minimum of the two
    # watermarks, so keyless heartbeat rows based on arrival time keep the windows open.
    heartbeats_df = events_df.select(col("arrival_time").alias("event_time"))
    combined_df = keyed_df.withWatermark("event_time", watermark_delay).unionByName(
        heartbeats_df.withWatermark("event_time", watermark_delay),
        allowMissingColumns=True,
    )
    window = F.window("event_time", f"{window_duration.total_seconds():.0f} seconds")
    return combined_df.groupBy(window, "key").count()


def extract_final_counts(windows_df: DataFrame) -> DataFrame:
    """Return ``window_start``, ``key`` and ``count`` from a ``windowed_counts`` micro-batch."""
    counts_df = windows_df.filter(col("key").isNotNull())
    return counts_df.select(col("window.start").alias("window_start"), "key", "count")


def read_open_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Return the open window counts in a stopped query's state store, or ``None`` if it has none.

    Publish them only if the query has stopped permanently, as resuming it would send them again.
    """
    if not Folder.at(spark, checkpoint).has("state"):
        return None
    state_df = spark.read.format("statestore").load(checkpoint)
    return extract_final_counts(state_df.select("key.*", "value.count"))
