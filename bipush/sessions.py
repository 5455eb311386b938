"""Context managers for temporarily overriding Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply settings and restore the previous values on exit. ``None`` unsets a key."""

    def apply_settings(values: Mapping[str, object]) -> None:
        for key, value in values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(previous_settings)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> AbstractContextManager:
    """Temporarily apply defaults for keys that are not already set in the session."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, unset)
