"""Helpers for reading ``name, age`` text files and unpacking text files archived in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from bipush.operators.ordering import with_row_index
from bipush.storage import new_temp_folder

# Matches through the end of the second field, treating characters up to U+0020 as its padding.
_SECOND_FIELD_TEMPLATE = r"\A[^,]*+,[\x00-\x20]*+({})[\x00-\x20]*+(?:,|\z)"
_INTEGER_AGE_PATTERN = _SECOND_FIELD_TEMPLATE.format("[+-]?[0-9]++")
_EMPTY_AGE_PATTERN = _SECOND_FIELD_TEMPLATE.format("")

_BYTE_ORDER_MARK = "\ufeff"
# The ID offset between consecutive partitions in ``monotonically_increasing_id``.
_ROWS_PER_TASK = 1 << 33


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select the ``value`` column of a batch or streaming text source as ``line``."""
    return text_df.select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``file_name``, ``line_no`` (1-based) and ``line``. Files may span partitions."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line"),
    )
    indexed_df = with_row_index(
        lines, ["file_name"], ["block", "place_in_block"], "index"
    )
    return indexed_df.select("file_name", (col("index") + 1).alias("line_no"), "line")


def parse_people_lines(lines: DataFrame) -> DataFrame:
    """Add ``name``, ``age`` and ``reason`` to a DataFrame with a ``line`` column.

    Lines are split on every comma, regardless of quoting. The name is the untrimmed first field
    and the age is the trimmed second; further fields are ignored. ``reason`` is null for a valid
    line, and otherwise 'no_age', 'not_integer' or 'out_of_range' (for a 32-bit integer).
    """
    line = col("line")
    age = nullif(regexp_extract(line, _INTEGER_AGE_PATTERN, 1), lit("")).try_cast("int")
    reason = (
        when(age.isNotNull(), None)
        .when(~line.contains(",") | line.rlike(_EMPTY_AGE_PATTERN), "no_age")
        .when(line.rlike(_INTEGER_AGE_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )
    name = substring_index(line, ",", 1)
    return lines.withColumns({"name": name, "age": age, "reason": reason})


def unpack_lines(archive_df: DataFrame, lines_per_file: int = _ROWS_PER_TASK) -> str:
    """Write the ``line`` column of an archive as temporary text files and return the folder URI.

    Each task writes its own partition, so one large source file becomes many files.
    """
    folder = new_temp_folder(archive_df.sparkSession, "lines")
    # Readers strip a file's leading BOM, so duplicate it when it is part of the first line.
    is_first = monotonically_increasing_id() % _ROWS_PER_TASK % lines_per_file == 0
    line, bom = col("line"), lit(_BYTE_ORDER_MARK)
    escaped_line = when(is_first & line.startswith(bom), concat(bom, line)).otherwise(
        line
    )
    # This coalesce merges no partitions. It makes Spark evaluate is_first in tasks, not at planning.
    output_df = archive_df.coalesce(2**31 - 1).select(escaped_line)
    output_df.write.option("maxRecordsPerFile", lines_per_file).text(folder.uri)
    return folder.uri
