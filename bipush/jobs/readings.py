"""Jobs over the meter readings table, which has a column of every publishable type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from bipush.functions.datetimes import format_datetime, truncate_to_utc_hour
from bipush.functions.encoding import conform, format_datetimes
from bipush.functions.numbers import finite_or_null
from bipush.functions.wire_types import wire_columns
from bipush.jobs import job
from bipush.jobs.common import create_job_service, refresh_dashboard
from bipush.operators.batching import keyed_batch_payloads
from bipush.operators.losses import profile_conversion_losses
from bipush.operators.targets import index_ids_by_name
from bipush.service.protocol import Target
from bipush.sources.datasource import FORMAT, register
from bipush.sources.tables import read_table

_UNSUPPORTED_COLUMNS = ("samples", "place", "raw_frame")


def read_publishable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, dropping the unsupported array, struct and binary columns."""
    return read_table(spark, data_dir, "readings").drop(*_UNSUPPORTED_COLUMNS)


@job
def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the readings to the service's column types."""
    return conform(read_publishable_readings(spark, data_dir))


@job
def reading_times(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Format datetimes for the service, with ``taken_at`` in both UTC and ``time_zone``."""
    readings = read_table(spark, data_dir, "readings")
    taken_utc = format_datetime(col("taken_at"), readings.schema["taken_at"].dataType)
    times = readings.select(
        "reading_id",
        taken_utc.alias("taken_utc"),
        col("taken_at").alias("taken_zoned"),
        "wall_clock",
        "serviced_on",
    )
    return format_datetimes(times, time_zone)


@job
def site_payloads(
    spark: SparkSession, data_dir: str, batch_size: int = 250
) -> DataFrame:
    """Build the request payloads for each site, ordered by ``reading_id``."""
    readings = read_table(spark, data_dir, "readings").select(
        "site", "reading_id", "device_id", "is_online", "taken_at"
    )
    payloads = keyed_batch_payloads(readings, ["site"], "reading_id", batch_size)
    return payloads.withColumnsRenamed({"first": "first_id", "last": "last_id"})


@job
def reading_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reading values that lossy conversion would alter when published."""
    return profile_conversion_losses(
        read_table(spark, data_dir, "readings"), "reading_id"
    )


@job
def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all readings through the DataFrameWriter API, configured with writer options."""
    service = create_job_service(spark)
    register(spark, service)
    readings = read_publishable_readings(spark, data_dir)
    writer = readings.write.format(FORMAT).mode("append")
    writer.options(dataset="Plant", table="Readings", batchSize=2500).save()

    with service.connect() as client:
        dataset_id = index_ids_by_name(client.datasets())["Plant"]
    target = Target(None, dataset_id, "Readings", wire_columns(readings.schema))
    return service.journal.table_rows(spark, target)


@job
def publish_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish aggregates per site and UTC hour, keeping the output small at any input volume."""
    power = finite_or_null(col("power_w"))
    hourly = (
        read_table(spark, data_dir, "readings")
        .groupBy("site", truncate_to_utc_hour(col("taken_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            count_distinct("device_id").alias("n_devices"),
            count_if(~col("is_online")).alias("n_offline"),
            avg(power).alias("avg_power_w"),
            F.max(power).alias("max_power_w"),
        )
    )
    return refresh_dashboard(hourly, "Hourly Readings", "Hours")
