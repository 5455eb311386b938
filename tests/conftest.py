from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bipush import RetryPolicy, Service


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and a DST time zone, which must not affect any result."""
    # Disable the JVM's optimizing compiler, which costs more than it saves on tiny test jobs.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    )
    session = (
        SparkSession.builder.master("local[8,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def service(spark: SparkSession) -> Service:
    fast_retry_policy = RetryPolicy(outage_seconds=0.5, first_pause_seconds=0.01)
    return Service.offline(spark).with_settings(retries=fast_retry_policy)


@pytest.fixture
def configure(spark: SparkSession):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))
