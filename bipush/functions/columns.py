"""Reference columns named after dashboard labels, which may contain dots, spaces or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name so that Spark does not parse it as a nested field path."""
    return "`" + name.replace("`", "``") + "`"


def all_quoted(names: Iterable[str]) -> list[str]:
    return [quote_column_name(name) for name in names]


def rename_by_position(
    df: DataFrame,
) -> tuple[DataFrame, list[tuple[Column, StructField]]]:
    """Rename columns by position, which disambiguates even names that differ only in case."""
    names = [f"c{position}" for position in range(len(df.columns))]
    return df.toDF(*names), list(zip(map(col, names), df.schema))
