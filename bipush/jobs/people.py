"""Jobs that process typed person records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    get,
    grouping_id,
    inline,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from bipush.functions.encoding import encode_rows
from bipush.functions.wire_types import wire_columns
from bipush.jobs import job
from bipush.jobs.common import refresh_dashboard
from bipush.operators.incremental import merge_latest
from bipush.operators.publish import Receipt, push
from bipush.operators.routing import push_by_group
from bipush.service.config import Service
from bipush.shipping import ship_package
from bipush.sources.records import from_records
from bipush.sources.tables import create_local_table, read_table

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_AGE_BAND_YEARS = 10
_MAX_PLAUSIBLE_AGE = 119


@dataclass(frozen=True)
class Person:
    name: str | None
    age: int
    birthday: date | None
    recorded_at: datetime | None


def to_person_rdd(people: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD of ``Person`` objects."""
    ship_package(people.sparkSession)
    # Use epoch microseconds, since PySpark would convert a timestamp to the worker's local time.
    rows = people.select("name", "age", "birthday", unix_micros("recorded_at"))
    return rows.rdd.map(_row_to_person)


def _row_to_person(row: Row) -> Person:
    *fields, micros = row
    return Person(
        *fields, None if micros is None else _EPOCH + timedelta(microseconds=micros)
    )


@job
def tabulate_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an RDD of ``Person`` records to a DataFrame, deriving the schema from their type."""
    return from_records(
        spark, to_person_rdd(read_table(spark, data_dir, "people")), Person
    )


@job
def encode_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each person record to the JSON object that the service would receive."""
    people = read_table(spark, data_dir, "people").select(
        "person_id", "name", "age", "birthday", col("recorded_at").alias("timestamp")
    )
    return encode_rows(people, keep=["person_id"])


@job
def publish_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish record counts and distinct person counts by group and age band, with all subtotals.

    A person can appear in several cube cells, so distinct counts are not additive and a dashboard
    could not compute the subtotals itself.
    """
    age = col("age")
    age_band = when(
        age.between(0, _MAX_PLAUSIBLE_AGE),
        floor(age / _AGE_BAND_YEARS) * _AGE_BAND_YEARS,
    )
    grain_labels = array(*map(lit, ["group_band", "group", "band", "total"]))
    band_counts = (
        read_table(spark, data_dir, "people")
        .select("group_name", age_band.alias("age_band"), "person_id")
        .cube("group_name", "age_band")
        .agg(
            get(grain_labels, grouping_id().cast("int")).alias("grain"),
            count("*").alias("n_records"),
            count_distinct("person_id").alias("n_people"),
        )
        .select("grain", "group_name", "age_band", "n_records", "n_people")
    )
    return refresh_dashboard(band_counts, "Age Bands", "Bands")


def refresh_current_people(
    updates: DataFrame, store_path: str, service: Service
) -> Receipt:
    """Upsert person records into the stored current-state table and republish it.

    Keeps the latest record per person, breaking ties by greatest age, then name, then birthday.
    """
    records = updates.select("person_id", "name", "age", "birthday", "recorded_at")
    order_by = ["recorded_at", "age", "name", "birthday"]
    current_people = merge_latest(records, ["person_id"], order_by, store_path)
    return push(
        current_people, "Current People", "People", "overwrite", service=service
    )


@job
def rehearse_group_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing each person to their team's group, and report deliveries per group.

    The offline service is seeded with the groups in the catalog snapshot, so the report reveals
    unknown group names before a real run drops their rows.
    """
    service = Service.offline(spark)
    service.transport.restore_groups(read_table(spark, data_dir, "service_groups"))
    people = read_table(spark, data_dir, "people").select(
        "group_name", "person_id", "name", "age"
    )
    routing = push_by_group(people, "group_name", "Roster", "People", service=service)

    routed_groups = create_local_table(
        spark,
        [
            (name, target.group_id, target.rows_path)
            for name, target in routing.targets.items()
        ],
        "name string, group_id string, url_path string",
    )
    unrouted_groups = routing.unrouted.select(
        col("group_name").alias("name"), "error"
    ).distinct()
    outcomes = routed_groups.unionByName(unrouted_groups, allowMissingColumns=True)
    delivery_totals = (
        service.journal.row_requests(spark, wire_columns(people.select("age").schema))
        .select("url_path", inline("rows"))
        .groupBy("url_path")
        .agg(count("*").alias("rows_delivered"), F.sum("age").alias("age_sum"))
    )
    return (
        people.groupBy("group_name")
        .agg(count("*").alias("n_rows"))
        .join(outcomes, col("group_name").eqNullSafe(col("name")), "left")
        .join(delivery_totals, "url_path", "left")
        .select(
            "group_name",
            "group_id",
            "n_rows",
            zeroifnull("rows_delivered").alias("rows_delivered"),
            zeroifnull("age_sum").alias("age_sum"),
            "error",
        )
    )
