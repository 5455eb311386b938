"""Cap writer concurrency and request size to stay within the service's limits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
)

from bipush.functions.columns import all_quoted, quote_column_name
from bipush.functions.encoding import ROW_JSON, encode_rows
from bipush.operators.ordering import with_row_index
from bipush.service.config import parse_positive_int
from bipush.service.protocol import (
    BODY_END,
    BODY_START,
    MAX_CONCURRENT_REQUESTS,
    MAX_ROWS_PER_REQUEST,
)
from bipush.shipping import ship_package


def cap_partitions(
    df: DataFrame, limit: int = MAX_CONCURRENT_REQUESTS, by: Column | None = None
) -> DataFrame:
    """Coalesce to at most ``limit`` partitions, without shuffling or adding partitions.

    Coalescing also limits the parallelism of all work since the last shuffle, so ``push`` stages
    its rows first and caps only the tasks that send them. If an integer column ``by`` is given,
    rows are instead shuffled to partition ``by`` modulo ``limit``.
    """
    limit = parse_positive_int("max_partitions", limit)
    if by is None:
        return df.coalesce(limit)
    return df.repartitionById(limit, pmod(by, lit(limit)).cast("int"))


def build_request_bodies(
    chunks: Iterable[pa.Array], batch_size: int
) -> Iterator[tuple[int, bytes]]:
    """Rebatch arrays of encoded rows into ``(n_rows, body)``, buffering one batch at a time."""
    parts, n_rows = [], 0
    for chunk in chunks:
        while len(chunk):
            remaining_capacity = batch_size - n_rows
            head = chunk[:remaining_capacity]
            chunk = chunk[remaining_capacity:]
            parts.append(_join_with_commas(head))
            n_rows += len(head)
            if n_rows == batch_size:
                yield n_rows, _build_body(parts)
                parts, n_rows = [], 0
    if n_rows:
        yield n_rows, _build_body(parts)


def batch_payloads(
    df: DataFrame, batch_size: int = MAX_ROWS_PER_REQUEST, time_zone: str = "UTC"
) -> DataFrame:
    """Split each Spark partition into consecutive batches and build their request bodies.

    Returns ``partition_id``, ``batch_no``, ``n_rows`` and ``body``. Only a partition's last batch
    can be partial, and empty partitions produce no batches. Does not shuffle.
    """
    batch_size = parse_positive_int("batch_size", batch_size)

    def batch_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bodies = build_request_bodies((chunk[ROW_JSON] for chunk in chunks), batch_size)
        for batch_no, (n_rows, body) in enumerate(bodies):
            values = [
                [partition_id],
                [batch_no],
                [n_rows],
                pa.array([body], pa.string()),
            ]
            yield pa.record_batch(
                values, ["partition_id", "batch_no", "n_rows", "body"]
            )

    ship_package(df.sparkSession)
    schema = "partition_id bigint, batch_no bigint, n_rows bigint, body string"
    return encode_rows(df, time_zone).mapInArrow(batch_partition, schema)


def keyed_batch_payloads(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    batch_size: int = MAX_ROWS_PER_REQUEST,
    time_zone: str = "UTC",
) -> DataFrame:
    """Split each key's rows into ordered batches, independent of the input partitioning.

    Returns the ``by`` columns (excluded from the bodies), then ``batch_no``, ``n_rows``, the
    ``first`` and ``last`` value of ``order_by``, and ``body``. A key may span multiple tasks.
    """
    batch_size = parse_positive_int("batch_size", batch_size)
    indexed_df = with_row_index(df, by, [order_by], "_index")
    indexed_df = indexed_df.withColumn("_order", col(quote_column_name(order_by)))
    encoded_df = encode_rows(indexed_df, time_zone, keep=[*by, "_order", "_index"])
    sorted_rows = sort_array(collect_list(struct("_index", ROW_JSON)))[ROW_JSON]
    return encoded_df.groupBy(
        *all_quoted(by), expr(f"_index div {batch_size}").alias("batch_no")
    ).agg(
        count("*").alias("n_rows"),
        F.min("_order").alias("first"),
        F.max("_order").alias("last"),
        concat(lit(BODY_START), array_join(sorted_rows, ","), lit(BODY_END)).alias(
            "body"
        ),
    )


def _join_with_commas(rows: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(rows)], rows)
    return pc.binary_join(list_array, pa.scalar(",", rows.type))[0].as_buffer()


def _build_body(parts: list[pa.Buffer]) -> bytes:
    return b"".join([BODY_START.encode(), b",".join(parts), BODY_END.encode()])
