"""Jobs that audit the stored request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, struct, try_element_at

from bipush.audit import calls, concurrency, deliveries, payloads
from bipush.audit.log import BATCH_KEY
from bipush.audit.resend import find_failed_batches, resend_batches
from bipush.functions.datetimes import parse_datetime, ntz_to_utc_timestamp
from bipush.functions.strict_json import as_integer, as_string
from bipush.jobs import job
from bipush.jobs.common import create_job_service, create_output_folder
from bipush.sources.tables import read_table
from bipush.storage import materialize


@job
def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by API operation and target."""
    return calls.classified(_read_request_log(spark, data_dir))


@job
def request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed requests by status and error message."""
    return calls.summarize_errors(_read_request_log(spark, data_dir))


@job
def request_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles for tuning the batch size and timeout."""
    return calls.compute_daily_latency(_read_request_log(spark, data_dir))


@job
def concurrency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each hour whether writes exceeded the limit on concurrent row requests."""
    return concurrency.compute_hourly_concurrency(_read_request_log(spark, data_dir))


@job
def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were delivered more than once because of retries."""
    return deliveries.find_duplicate_batches(_read_request_log(spark, data_dir))


@job
def run_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past write, flagging partial writes and oversized requests."""
    return deliveries.summarize_runs(_read_request_log(spark, data_dir))


@job
def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was last truncated and loaded, and the rows received since."""
    tables = read_table(spark, data_dir, "service_tables")
    return deliveries.compute_table_freshness(
        _read_request_log(spark, data_dir), tables
    )


@job
def payload_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged row against its table's declared schema."""
    tables = read_table(spark, data_dir, "service_tables")
    return payloads.find_schema_violations(_read_request_log(spark, data_dir), tables)


@job
def decode_people_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct delivered person rows from the log, since the service never returns rows."""

    def get_field(key: str) -> Column:
        return try_element_at("row", lit(key))

    return payloads.extract_delivered_rows(
        _read_request_log(spark, data_dir), "People"
    ).select(
        "request_id",
        "row_no",
        as_string(get_field("name")).alias("name"),
        as_integer(get_field("age")).alias("age"),
        parse_datetime(as_string(get_field("birthday"))).cast("date").alias("birthday"),
        ntz_to_utc_timestamp(parse_datetime(as_string(get_field("timestamp")))).alias(
            "recorded_at"
        ),
    )


@job
def resend_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend batches that were never accepted, and quarantine the non-retryable ones."""
    service = create_job_service(spark)
    batches = materialize(find_failed_batches(_read_request_log(spark, data_dir)))
    non_retryable = batches.filter(col("action").isin("rejected", "unreadable"))
    non_retryable.write.parquet(create_output_folder(spark, "hopeless-batches").uri)
    resend_batches(batches, service)

    resend_counts = (
        service.journal.row_requests(spark)
        .groupBy(struct(*BATCH_KEY).alias("batch"))
        .agg(F.sum(size("rows")).alias("rows_resent"), count("*").alias("n_requests"))
    )
    return (
        batches.join(resend_counts, struct(*BATCH_KEY) == col("batch"), "left")
        .select(*BATCH_KEY, "request_id", "action", "rows_resent", "n_requests")
        .fillna(0, ["rows_resent", "n_requests"])
    )


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")
