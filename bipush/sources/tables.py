"""Read Parquet tables and create small in-memory lookup tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, stored as a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Stream a table's files without copying them, including files added later."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # Use a glob so that the path can be either a directory or a single file.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Spark task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
