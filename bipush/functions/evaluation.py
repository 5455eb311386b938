"""Helpers that stop Catalyst from re-evaluating expensive expressions, such as parsing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    posexplode_outer,
    transform,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def explode_once(df: DataFrame, column: str, *aliases: str) -> DataFrame:
    """Explode a computed array or map into ``position`` and ``aliases``, evaluating it once.

    For a plain ``explode``, Catalyst infers a filter on the column and pushes it below the
    projection, which evaluates the column three times. No filter is inferred for an outer explode.
    """
    elements = posexplode_outer(column).alias("position", *aliases)
    return df.select("*", elements).filter(col("position").isNotNull())


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column and drop the rows where it is null.

    A filter would be pushed below the projection and evaluate the expression a second time.
    """
    return df.withColumn(name, explode(array_compact(array(value))))
