"""Streaming dashboards.

Each ``start_`` function takes any streaming DataFrame with the source's columns, plus the options
of ``push_stream``. Each ``stream_`` job runs one of them over a stored table, replayed in order.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from bipush.audit.concurrency import peak_in_flight
from bipush.errors import OptionError
from bipush.functions.text import extract_distinct_tags
from bipush.functions.wire_types import build_delivered_schema
from bipush.jobs import job
from bipush.jobs.common import get_configured_service, create_job_service
from bipush.operators.matching import make_term_filter
from bipush.operators.publish import push
from bipush.service.config import Service, get_setting
from bipush.service.protocol import RETENTION_FIFO
from bipush.sources.replay import MAX_BATCH_BYTES, replay
from bipush.sources.tables import read_table, read_table_stream
from bipush.storage import Folder, new_temp_folder
from bipush.streaming.dedup import push_first_arrivals
from bipush.streaming.leaders import make_leaderboard_transform
from bipush.streaming.sink import (
    Feed,
    push_record_stream,
    push_stream,
    push_stream_tables,
)
from bipush.streaming.windows import (
    extract_final_counts,
    read_open_window_counts,
    windowed_counts,
)

_MESSAGE_COLUMNS = ("post_id", "created_at", "text", "author")
_TREND_TABLE = ("Tag Trends", "Hours")
_TREND_COLUMNS = ("window_start", "tag", "n_messages")


class Reading(NamedTuple):
    reading_id: int
    pulse_count: int | None
    power_w: float | None
    note: str | None
    is_online: bool | None
    taken_at: datetime | None


def message_rows(posts: DataFrame) -> DataFrame:
    return posts.select(
        col("post_id").alias("id"), "created_at", "text", "author.screen_name"
    )


def tag_rows(posts: DataFrame) -> DataFrame:
    tag = explode("hashtags.text").alias("tag")
    return posts.select(col("post_id").alias("id"), tag, "author.screen_name")


def start_fanout(posts: DataFrame, **options: object) -> Feed:
    """Publish messages to one table and their tags to another table in the same dataset."""
    projected_posts = posts.select(*_MESSAGE_COLUMNS, "hashtags")
    transforms = {"Tweets": message_rows, "HashTags": tag_rows}
    return push_stream_tables(projected_posts, "Messages", transforms, **options)


def start_live_posts(posts: DataFrame, **options: object) -> Feed:
    """Continuously publish messages to a table with FIFO retention."""
    messages = message_rows(posts)
    return push_stream(
        messages, "Live Posts", "Posts", retention=RETENTION_FIFO, **options
    )


def start_tracked_posts(posts: DataFrame, terms: DataFrame, **options: object) -> Feed:
    """Publish the messages that match any of the filter terms."""
    messages = posts.select("post_id", "created_at", "text")
    return push_stream(
        messages, "Tracked Posts", "Posts", shape=make_term_filter(terms), **options
    )


def start_unique_posts(posts: DataFrame, **options: object) -> Feed:
    """Publish posts deduplicated by ``post_id``, keeping the earliest received record."""
    rows = posts.select("post_id", "user_id", "text", "created_at", "received_at")
    return push_first_arrivals(
        rows, "post_id", "received_at", "Unique Posts", "Posts", **options
    )


def start_tag_leaderboard(
    posts: DataFrame, size: int = 100, *, checkpoint: str, **options: object
) -> Feed:
    """Maintain a table of the top ``size`` tags by running message count."""
    rank_tags = make_leaderboard_transform(
        Folder.at(posts.sparkSession, checkpoint), size
    )
    tags = posts.select(explode(extract_distinct_tags(col("hashtags"))).alias("tag"))
    return push_stream(
        tags.groupBy("tag").count(),
        "Tag Leaderboard",
        "Tags",
        checkpoint=checkpoint,
        shape=lambda updated_counts: rank_tags(updated_counts).toDF(
            "place", "tag", "n_messages"
        ),
        output_mode="update",
        replace=True,
        **options,
    )


def start_tag_trends(
    posts: DataFrame, grace: timedelta = timedelta(minutes=10), **options: object
) -> Feed:
    """Append tag counts as each hourly window closes, dropping late data beyond ``grace``."""
    events = posts.select(
        col("created_at").alias("event_time"),
        col("received_at").alias("arrival_time"),
        extract_distinct_tags(col("hashtags")).alias("keys"),
    )
    return push_stream(
        windowed_counts(events, timedelta(hours=1), grace),
        *_TREND_TABLE,
        shape=lambda windows: extract_final_counts(windows).toDF(*_TREND_COLUMNS),
        **options,
    )


def flush_tag_trends(
    spark: SparkSession, checkpoint: str, service: Service, group: str | None = None
) -> None:
    """Append counts for the windows still open after ``start_tag_trends`` stopped permanently."""
    counts = read_open_window_counts(spark, checkpoint)
    if counts is not None:
        push(
            counts.toDF(*_TREND_COLUMNS),
            *_TREND_TABLE,
            "append",
            group=group,
            service=service,
        )


def start_status_board(readings: DataFrame, **options: object) -> Feed:
    """Maintain a table of each device's latest reading. Streaming state is one row per device."""
    latest = F.max(struct("taken_at", "reading_id", "is_online", "power_w"))
    device_status = readings.groupBy("device_id").agg(
        count("*").alias("n_readings"),
        *(
            latest[name].alias(name)
            for name in ("reading_id", "is_online", "power_w", "taken_at")
        ),
    )
    return push_stream(
        device_status, "Status Board", "Devices", output_mode="complete", **options
    )


@job
def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streaming events to a table that is resolved or created only once."""
    start_feed = partial(push_stream, dataset="Activity", table="Events")
    return _replay_and_read_rows(
        read_table(spark, data_dir, "events"), "event_id", start_feed
    )


@job
def stream_posts_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the message stream to a message table and a tag table."""
    service = create_job_service(spark)
    posts = _read_posts(spark, data_dir, *_MESSAGE_COLUMNS, "hashtags")
    feed = _run_feed(posts, "received_at", start_fanout, service)
    rows = service.journal.dataset_rows(spark, feed.targets.values())
    return rows.select("table_name", "id", "created_at", "text", "tag", "screen_name")


@job
def stream_live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages to the hosted service with FIFO retention.

    Progress is checkpointed to ``spark.bipush.checkpoint``, so later runs only process new files.
    If ``spark.bipush.interval`` is set (e.g. "5 seconds"), the job keeps polling for them. Each
    writer refreshes its own token, and each request uses the service's timeout. A hosted feed has
    no journal, and therefore returns no rows, unless ``spark.bipush.journal`` is configured.
    """
    service = get_configured_service(spark)
    interval = get_setting(spark, "interval")
    checkpoint = get_setting(spark, "checkpoint")
    if not get_setting(spark, "uri"):
        # A dry run must not advance the real checkpoint, or a later run would skip unsent data.
        checkpoint = new_temp_folder(spark, "checkpoint").uri
    elif not checkpoint:
        raise OptionError("'spark.bipush.checkpoint' must be specified")
    feed = start_live_posts(
        read_table_stream(spark, data_dir, "posts", MAX_BATCH_BYTES),
        checkpoint=checkpoint,
        trigger={"processingTime": interval} if interval else {"availableNow": True},
        service=service,
    )
    feed.query.awaitTermination()
    (target,) = feed.targets.values()
    if service.journal is None:
        return spark.createDataFrame([], build_delivered_schema(target.columns))
    return service.journal.table_rows(spark, target)


@job
def stream_reading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a stream of ``Reading`` records, deriving the table schema from the record type."""
    service = create_job_service(spark)
    readings = read_table(spark, data_dir, "readings")
    start_feed = partial(
        push_record_stream, record_type=Reading, dataset="Plant", table="Readings"
    )
    feed = _run_feed(
        readings.select(*Reading._fields), "reading_id", start_feed, service
    )
    (target,) = feed.targets.values()
    declared_schema = ",".join(map(":".join, target.columns))
    return service.journal.table_rows(spark, target).withColumn(
        "declared", lit(declared_schema)
    )


@job
def stream_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event and reading feeds concurrently, within the service's shared limits."""
    service = create_job_service(spark)
    sources = {
        ("Site", "Events"): ("events", "event_id", "value", "ts"),
        ("Plant", "Readings"): ("readings", "reading_id", "power_w", "taken_at"),
    }
    with ExitStack() as stack, ThreadPoolExecutor() as pool:
        replay_tasks, targets = [], []
        for destination, (name, *columns) in sources.items():
            rows = (
                read_table(spark, data_dir, name)
                .select(columns)
                .toDF("id", "value", "seen_at")
            )
            source = stack.enter_context(replay(rows, "id"))
            options = {
                "checkpoint": new_temp_folder(spark, "checkpoint").uri,
                "service": service,
            }
            feed = push_stream(source.stream, *destination, **options)
            stack.callback(feed.query.stop)
            replay_tasks.append(partial(source.play, feed.query))
            targets += feed.targets.values()
        for future in [pool.submit(task) for task in replay_tasks]:
            future.result()
    peak = lit(peak_in_flight(service.journal.row_requests(spark)))
    return service.journal.dataset_rows(spark, targets).withColumn(
        "peak_in_flight", peak
    )


@job
def stream_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the streamed messages that match the stored filter terms."""
    start_feed = partial(
        start_tracked_posts, terms=read_table(spark, data_dir, "track_terms")
    )
    return _replay_and_read_rows(
        _read_posts(spark, data_dir, "post_id", "created_at", "text"),
        "received_at",
        start_feed,
    )


@job
def stream_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish streamed messages to keep dashboard counts accurate."""
    posts = _read_posts(spark, data_dir, "post_id", "user_id", "text", "created_at")
    return _replay_and_read_rows(posts, "received_at", start_unique_posts)


@job
def stream_tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the running top 100 tags after every micro-batch."""
    return _replay_and_read_rows(
        _read_posts(spark, data_dir, "hashtags"), "received_at", start_tag_leaderboard
    )


@job
def stream_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly tag counts as windows close, and flush open windows when the stream ends."""
    service = create_job_service(spark)
    posts = _read_posts(spark, data_dir, "created_at", "hashtags")
    feed = _run_feed(posts, "received_at", start_tag_trends, service)
    flush_tag_trends(spark, feed.checkpoint, service)
    return service.journal.table_rows(spark, *feed.targets.values())


@job
def stream_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each device's latest reading after every micro-batch."""
    readings = read_table(spark, data_dir, "readings").select(
        "device_id", "reading_id", "is_online", "power_w", "taken_at"
    )
    return _replay_and_read_rows(readings, "reading_id", start_status_board)


def _read_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").select("received_at", *columns)


def _run_feed(
    table: DataFrame, order_by: str, start_feed: Callable[..., Feed], service: Service
) -> Feed:
    checkpoint = new_temp_folder(table.sparkSession, "checkpoint").uri
    with replay(table, order_by) as source:
        feed = start_feed(source.stream, checkpoint=checkpoint, service=service)
        source.play(feed.query)
    return feed


def _replay_and_read_rows(
    table: DataFrame, order_by: str, start_feed: Callable[..., Feed]
) -> DataFrame:
    """Replay stored rows through a single-table feed and return the target table's final rows."""
    service = create_job_service(table.sparkSession)
    feed = _run_feed(table, order_by, start_feed, service)
    return service.journal.table_rows(table.sparkSession, *feed.targets.values())
