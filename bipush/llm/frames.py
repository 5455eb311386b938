"""Shared helpers for corpus operators: row keys, size-bounded Arrow batches and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from bipush.functions.columns import all_quoted, quote_column_name
from bipush.functions.evaluation import evaluate_once
from bipush.llm.arrays import split_ranges_by_size
from bipush.sessions import session_defaults
from bipush.shipping import ship_package
from bipush.storage import Folder, ScratchFolder, materialize, get_shared_folder

BATCH_BYTES = 1 << 20

# Spark's default Arrow batches can reach 64 MB, and each task holds several copies in memory.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_STEP_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]
Store = Callable[[DataFrame], DataFrame]


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique.

    Keys sort by id, nulls first. Duplicate rows share a key and therefore get the same result.
    """
    # Stay nullable to match keys read from a table: casting between the two would add a shuffle.
    version = when(col("text").isNotNull(), F.hash("text"))
    return struct(col("doc_id"), version.alias("version"))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def ngrams(items: Column, length: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each n-gram of ``length`` consecutive array elements, in order."""

    def build_ngrams(array: Column) -> Column:
        first_items = F.slice(array, 1, greatest(size(array) - length + 1, lit(0)))
        return transform(
            first_items,
            lambda first, i: combine(first, *(array[i + n] for n in range(1, length))),
        )

    return evaluate_once(items, build_ngrams)


def pack_row(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a ``row`` struct to avoid name collisions with internal columns."""
    return struct(*all_quoted(columns)).alias("row")


def pack_row_without_text(docs: DataFrame) -> Column:
    """Pack all columns with ``pack_row``, leaving a placeholder for ``text`` to be filled later."""
    return pack_row(docs.columns).withField("text", lit("")).alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``row`` and append ``extra_columns``, replacing same-named columns in place."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col(f"row.{quote_column_name(name)}") for name in names}
    return df.select(
        *(columns | {name.lower(): col(name) for name in extra_columns}).values()
    )


def build_schema(*parts: StructField | str) -> StructType:
    """Build a nullable schema from existing fields and DDL strings."""
    field_groups = (
        StructType.fromDDL(part) if isinstance(part, str) else [part] for part in parts
    )
    return StructType([field for group in field_groups for field in group]).toNullable()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    sized_by: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches holding about ``max_bytes`` of the ``sized_by`` column.

    Spark splits batches by row count, which is a poor proxy for the memory used by text.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                split_batch(batch, sized_by, max_bytes) if sized_by else [batch]
            ):
                yield to_record_batch(func(chunk), arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Columns],
    output_ddl: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus the ``output_ddl`` columns ``func`` derives from each text."""
    source = docs.select(pack_row(keep), sanitize_text(column).alias("text"))
    schema = build_schema(source.schema["row"], output_ddl)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return {"row": batch["row"], **func(batch["text"].to_pylist())}

    return unpack_row(
        map_batches(source, process_batch, schema, "text"), *schema.names[1:]
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns unchanged."""
    packed_df = docs.select(pack_row_without_text(docs), col("text").cast("binary"))

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            (data or b"").decode(errors="replace") for data in batch["text"].to_pylist()
        ]
        return batch.filter(predicate(texts))

    filtered_df = map_batches(
        packed_df, filter_batch, build_schema(*packed_df.schema), "text"
    )
    return unpack_row(
        filtered_df.withColumn("text", col("text").cast("string")), "text"
    )


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared folder, then clean up its shuffle files.

    Downstream steps read the stored table, so losing an executor never triggers recomputation.
    """
    with session_defaults(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, folder)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a ``store`` function for temporary tables that are deleted when the context exits."""
    with ScratchFolder(get_shared_folder(spark), purpose) as folder:
        yield lambda df: store(df, folder.new_child("step"))


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each holding about ``max_bytes`` of ``column``."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
    for start, end in split_ranges_by_size(sizes, max_bytes):
        yield batch.slice(start, end - start)


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns listed in ``arrow_schema``."""
    arrays = [
        _to_arrow_array(columns[field.name], field.type) for field in arrow_schema
    ]
    return pa.record_batch(arrays, arrow_schema.names)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, data_type)
