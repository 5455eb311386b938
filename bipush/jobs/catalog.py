"""Jobs that analyze a snapshot of the service catalog and the queue of pending writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bipush.jobs import job
from bipush.jobs.common import create_output_folder
from bipush.plans.outcomes import Catalog, predict_write_outcomes
from bipush.plans.schemas import (
    detect_schema_drift,
    build_creation_bodies,
    derive_table_columns,
    validate_schemas,
)
from bipush.service.config import Service
from bipush.sources.datasource import FORMAT, register
from bipush.sources.tables import read_table
from bipush.storage import materialize


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(
        *(read_table(spark, data_dir, f"service_{name}") for name in Catalog._fields)
    )


@job
def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reachable group, dataset and table in a service restored from the snapshot."""
    snapshot = read_catalog(spark, data_dir)
    service = Service.offline(spark)
    service.transport.restore_groups(snapshot.groups)
    service.transport.restore_datasets(snapshot.datasets, snapshot.tables)
    register(spark, service)
    return spark.read.format(FORMAT).option("level", "all").load()


@job
def plan_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outcome of each queued write, including the reason for any failure."""
    return predict_write_outcomes(
        read_table(spark, data_dir, "write_queue"), read_catalog(spark, data_dir)
    )


@job
def validate_write_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each queued write for unsupported types and duplicate column names."""
    return validate_schemas(read_table(spark, data_dir, "write_queue"))


@job
def dataset_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive complete dataset definitions from the queue, since tables cannot be added later.

    Writes each dataset's creation request body as a JSON line and returns the column definitions.
    """
    output_folder = create_output_folder(spark, "definitions")
    writes = read_table(spark, data_dir, "write_queue")
    columns = materialize(derive_table_columns(writes), output_folder / "columns")
    build_creation_bodies(columns).write.json(
        (output_folder / "bodies").uri, ignoreNullFields=False
    )
    return columns


@job
def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column-level schema drift between queued writes and their target tables."""
    return detect_schema_drift(
        read_table(spark, data_dir, "write_queue"), read_catalog(spark, data_dir)
    )
