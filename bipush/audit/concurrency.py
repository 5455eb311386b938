"""Row request concurrency, computed with a sweep line instead of a self-join.

Each request emits a +1 event when it is sent and a -1 event when it ends, so concurrency is a
running total. To avoid a global window, the total is computed in stages. Each UTC day restarts
from the requests still in flight at midnight, and within a day each second's running total is
added to the total of the preceding seconds. Events are pre-aggregated by timestamp, so a window
partition has at most one row per microsecond of a second or per second of a day, regardless of
traffic bursts or skew across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from bipush.audit.log import deduplicate_requests, is_row_request
from bipush.functions.datetimes import SECONDS_PER_DAY, truncate_to_utc_hour
from bipush.service.protocol import MAX_CONCURRENT_REQUESTS

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = SECONDS_PER_DAY * _MICROS_PER_SECOND


def compute_hourly_concurrency(
    log_df: DataFrame, limit: int = MAX_CONCURRENT_REQUESTS
) -> DataFrame:
    """Compute the row request count, peak load and requests over ``limit`` per UTC hour.

    A request's load is the number of requests in flight when it is sent, including itself.
    ``peak_own_load`` counts only requests from the same run.
    """
    concurrency = col("level")
    is_global = col("scope.run_id").isNull()
    # A zero-duration request is never in flight, so the running total excludes it.
    load = concurrency + (col("n_instant") > 0).cast("int")
    n_over_limit = (
        when(concurrency > limit, col("n_sent"))
        .when(concurrency == limit, col("n_instant"))
        .otherwise(0)
    )
    return (
        _with_running_concurrency(_compute_concurrency_deltas(log_df))
        .filter(col("n_sent") > 0)
        .groupBy(truncate_to_utc_hour(timestamp_micros("at")).alias("hour_start"))
        .agg(
            F.sum(when(is_global, col("n_sent"))).alias("n_requests"),
            F.max(when(is_global, load)).alias("peak_load"),
            F.max(when(~is_global, load)).alias("peak_own_load"),
            F.sum(when(is_global, n_over_limit)).alias("n_over_limit"),
        )
    )


def peak_in_flight(log_df: DataFrame) -> int:
    """Return the maximum number of concurrent row requests."""
    return compute_hourly_concurrency(log_df).agg(F.max("peak_load")).first()[0] or 0


def _compute_concurrency_deltas(log_df: DataFrame) -> DataFrame:
    """Compute the net concurrency change (``step``) at each microsecond, per run and globally."""
    start_micros = unix_micros("sent_at")
    end_micros = start_micros + col("duration_ms").cast("bigint") * 1000
    interval_cols = start_micros.alias("from"), end_micros.alias("to")
    requests_df = deduplicate_requests(
        log_df.filter(is_row_request()), "run_id", *interval_cols
    )

    start = col("from")
    end = col("to")
    day = col("day")
    days = sequence(_floor_to_unit(start, _MICROS_PER_DAY), end, lit(_MICROS_PER_DAY))
    start_event = _build_event(greatest(start, day), 1, is_send=start >= day)
    end_event = _build_event(end, -1, is_send=lit(False))
    scopes = array(struct("run_id"), struct(lit(None).cast("bigint").alias("run_id")))
    return (
        requests_df.withColumn("day", explode(days))
        .select("*", inline(array(start_event, end_event)))
        .filter(col("at") < day + _MICROS_PER_DAY)
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "at")
        .agg(
            F.sum("step").alias("step"),
            count_if("is_send").alias("n_sent"),
            count_if(col("is_send") & (start == end)).alias("n_instant"),
        )
    )


def _with_running_concurrency(deltas_df: DataFrame) -> DataFrame:
    deltas_df = deltas_df.withColumn(
        "second", _floor_to_unit(col("at"), _MICROS_PER_SECOND)
    )
    second_window = Window.partitionBy("scope", "second").orderBy("at")
    day_window = Window.partitionBy(
        "scope", _floor_to_unit(col("second"), _MICROS_PER_DAY)
    ).orderBy("second")
    offsets_df = (
        deltas_df.groupBy("scope", "second")
        .agg(F.sum("step").alias("net"))
        .select(
            "scope",
            "second",
            (F.sum("net").over(day_window) - col("net")).alias("carried"),
        )
    )
    return (
        deltas_df.withColumn("so_far", F.sum("step").over(second_window))
        .join(offsets_df, ["scope", "second"])
        .withColumn("level", col("carried") + col("so_far"))
    )


def _build_event(event_time: Column, delta: int, is_send: Column) -> Column:
    return struct(
        event_time.alias("at"), lit(delta).alias("step"), is_send.alias("is_send")
    )


def _floor_to_unit(micros: Column, unit: int) -> Column:
    return micros - pmod(micros, lit(unit))
