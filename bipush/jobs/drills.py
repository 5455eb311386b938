"""Jobs that verify the delivery guarantees using real tables on a real cluster.

They always run against an offline service, some with fault injection, and return the observed
results.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    zeroifnull,
)

from bipush.audit.concurrency import peak_in_flight
from bipush.errors import PublishError, SchemaError
from bipush.functions.wire_types import wire_columns, wire_type
from bipush.jobs import job
from bipush.jobs.feeds import start_fanout
from bipush.operators.ordering import with_row_index
from bipush.operators.publish import push
from bipush.operators.targets import index_ids_by_name
from bipush.service.client import RetryPolicy
from bipush.service.config import SETTINGS_PREFIX, Service
from bipush.service.faults import (
    CRASH_MESSAGE,
    JobCrash,
    Outage,
    WriterCrash,
    Throttling,
)
from bipush.sessions import session_settings
from bipush.sources.datasource import FORMAT, register
from bipush.sources.replay import replay
from bipush.sources.tables import create_local_table, read_table
from bipush.storage import new_temp_folder

_TYPE_REPORT_SCHEMA = """
    table_name string, column_no int, column_name string, wire_type string,
    refused boolean, rows_delivered bigint
"""
_SETTINGS_REPORT_SCHEMA = """
    write_no int, n_rows bigint, n_orders bigint, n_requests bigint, largest_request bigint,
    n_short bigint, peak_in_flight int
"""


@job
def rehearse_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish tables unchanged, and report which columns cause a table to be rejected."""
    service, report = Service.offline(spark), []
    for name in ("people", "posts", "readings"):
        df = read_table(spark, data_dir, name)
        try:
            is_rejected, n_rows = False, push(df, name, name, service=service).n_rows
        except SchemaError:
            is_rejected, n_rows = True, 0
        report += [
            (
                name,
                column_no,
                field.name,
                wire_type(field.dataType),
                is_rejected,
                n_rows,
            )
            for column_no, field in enumerate(df.schema, start=1)
        ]
    return create_local_table(spark, report, _TYPE_REPORT_SCHEMA)


@job
def rehearse_writer_cap(
    spark: SparkSession, data_dir: str, partition_counts: tuple[int, ...] = (16, 3)
) -> DataFrame:
    """Publish the posts with different input partition counts, and count writers and requests."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "user_id", "text")

    def publish_and_measure(n_partitions: int) -> DataFrame:
        service = Service.offline(spark)
        receipt = push(
            posts.repartition(n_partitions), "Writer Cap", "Posts", service=service
        )
        requests = service.journal.row_requests(spark, receipt.target.columns[:1])
        rows = requests.select(
            "task_no", posexplode("rows.post_id").alias("row_no", "post_id")
        )
        return rows.agg(
            lit(n_partitions).alias("input_partitions"),
            count("*").alias("n_rows"),
            count_distinct("post_id").alias("n_posts"),
            count_distinct("task_no").cast("int").alias("n_writers"),
            count_if(col("row_no") == 0).alias("n_requests"),
        )

    return reduce(DataFrame.union, map(publish_and_measure, partition_counts))


@job
def rehearse_writer_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings during a transient outage, and count deliveries per reading."""
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "device_id", "note"
    )
    max_id = readings.agg(F.max("reading_id")).first()[0]
    base_service = Service.offline(spark)
    state_folder = new_temp_folder(spark, "outage")
    outage = Outage(base_service.transport, "reading_id", max_id, ends_in=state_folder)
    service = replace(
        base_service, transport=outage, retries=RetryPolicy(first_pause_seconds=0.05)
    )
    receipt = push(
        readings, "Plant", "Readings", "append", batch_size=500, service=service
    )
    delivered = service.journal.table_rows(spark, receipt.target)
    return delivered.groupBy(*readings.columns).agg(count("*").alias("copies"))


@job
def rehearse_writer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a writer process midway through an append, and count deliveries per reading."""
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "device_id", "note"
    )
    ids = readings.select("reading_id", lit(0).alias("table"))
    indexed_ids = with_row_index(ids, ["table"], ["reading_id"], "index")
    median_row = indexed_ids.filter(col("index") == (readings.count() - 1) // 2)
    median_id = median_row.agg(F.max("reading_id")).first()[0]
    base_service = Service.offline(spark)
    journal = base_service.journal
    state_folder = new_temp_folder(spark, "death")
    crash = WriterCrash(
        base_service.transport, "reading_id", median_id, journal, state_folder
    )
    service = replace(base_service, transport=crash)
    receipt = push(
        readings, "Plant", "Readings", "append", batch_size=250, service=service
    )
    was_in_flight = array_contains("rows.reading_id", lit(median_id).cast("bigint"))
    return (
        journal.row_requests(spark, receipt.target.columns)
        .withColumn("in_flight", was_in_flight)
        .select(inline("rows"), "in_flight")
        .groupBy(*readings.columns)
        .agg(bool_or("in_flight").alias("in_flight"), count("*").alias("copies"))
    )


@job
def rehearse_format_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders through the data source with different settings, and count the requests."""
    orders = read_table(spark, data_dir, "orders")
    overrides = {
        f"{SETTINGS_PREFIX}batch_size": 1000,
        f"{SETTINGS_PREFIX}max_partitions": 2,
    }

    def write_and_measure(write_no: int, **options: int) -> tuple[int, ...]:
        dataset = f"Orders {write_no}"
        writer = orders.repartition(16).write.format(FORMAT).mode("append")
        writer.options(dataset=dataset, table="Orders", **options).save()
        with service.connect() as client:
            targets_dataset = col("url_path").contains(
                index_ids_by_name(client.datasets())[dataset]
            )
        key_columns = wire_columns(orders.select("o_orderkey").schema)
        requests = service.journal.row_requests(spark, key_columns).filter(
            targets_dataset
        )
        rows = requests.withColumn("size", size("rows")).select(
            "size", posexplode("rows")
        )
        is_first_row = col("pos") == 0
        batch_size = options.get("batchSize", service.tuned_by(spark).batch_size)
        counts = rows.agg(
            count("*"),
            count_distinct("col"),
            count_if(is_first_row),
            zeroifnull(F.max("size")),
            count_if(is_first_row & (col("size") < batch_size)),
        )
        return write_no, *counts.first(), peak_in_flight(requests)

    with session_settings(spark, dict.fromkeys(overrides)):
        service = Service.offline(spark)
        register(spark, service)
        report = [write_and_measure(1)]
    with session_settings(spark, overrides):
        report += [write_and_measure(2), write_and_measure(3, batchSize=2500)]
    return create_local_table(spark, report, _SETTINGS_REPORT_SCHEMA)


@job
def rehearse_throttling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append person records while the initial token expires and every writer is throttled."""
    people = read_table(spark, data_dir, "people").select(
        "person_id", "name", "age", "recorded_at"
    )
    base_service = Service.offline(spark)
    throttling = Throttling(
        base_service.transport, expired_token=base_service.credentials.token()
    )
    service = replace(base_service, transport=throttling)
    receipt = push(people, "Roster", "People", "append", service=service)
    return service.journal.table_rows(spark, receipt.target)


@job
def rehearse_stream_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the fan-out feed between table writes, restart it, and count deliveries per row."""
    base_service = Service.offline(spark)
    crash = JobCrash(
        base_service.transport, "HashTags", new_temp_folder(spark, "crash")
    )
    checkpoint = new_temp_folder(spark, "checkpoint").uri
    with replay(read_table(spark, data_dir, "posts"), "received_at") as source:
        faulty_service = replace(base_service, transport=crash)
        feed = start_fanout(
            source.stream, checkpoint=checkpoint, service=faulty_service
        )
        source.advance(feed.query)
        crash.arm()
        try:
            source.play(feed.query)
        except StreamingQueryException as exc:
            if CRASH_MESSAGE not in str(exc):
                raise
        else:
            if source.n_batches > 1:
                raise PublishError(
                    "No crash was rehearsed, as no later batch has a tag"
                )
        feed = start_fanout(source.stream, checkpoint=checkpoint, service=base_service)
        source.play(feed.query)
    delivered = base_service.journal.dataset_rows(spark, feed.targets.values())
    return delivered.groupBy("table_name", "id", "tag").agg(count("*").alias("copies"))
