"""Service, output and publishing helpers shared by the built-in jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bipush.operators.publish import push
from bipush.service.config import Service, get_setting
from bipush.service.journal import Journal
from bipush.storage import Folder, get_shared_folder, new_temp_folder

logger = logging.getLogger(__name__)


def get_configured_service(spark: SparkSession) -> Service:
    """The hosted service if ``spark.bipush.uri`` is set, and otherwise a new offline one."""
    if get_setting(spark, "uri"):
        return Service.from_session(spark)
    logger.warning(
        "spark.bipush.uri is not set: this is a dry run, and nothing is published"
    )
    return Service.offline(spark)


def create_job_service(spark: SparkSession) -> Service:
    """Return the configured service with a journal, so a job can read back the delivered rows."""
    service = get_configured_service(spark)
    journal = service.journal or Journal(new_temp_folder(spark, "journal"))
    return service.with_settings(journal=journal)


def create_output_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder for a job's files, under ``spark.bipush.output`` or else the shared folder."""
    output_path = get_setting(spark, "output")
    parent = Folder.at(spark, output_path) if output_path else get_shared_folder(spark)
    return parent.new_child(purpose)


def refresh_dashboard(df: DataFrame, dataset: str, table: str) -> DataFrame:
    """Overwrite a table with a DataFrame and return the rows that the service accepted."""
    service = create_job_service(df.sparkSession)
    receipt = push(df, dataset, table, "overwrite", service=service)
    return service.journal.table_rows(df.sparkSession, receipt.target)
