"""Replay a stored table as a stream to run streaming jobs over historical data."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from bipush.functions.columns import all_quoted, quote_column_name
from bipush.storage import Folder, ScratchFolder, get_shared_folder

MIN_BATCHES = 3
MAX_BATCH_BYTES = 1 << 30

_SAMPLE_PER_BATCH = 100


class Replay:
    """A table split into slices that are fed to ``stream``. Create one with ``replay``."""

    def __init__(
        self, table: DataFrame, order_by: str, max_batch_bytes: int, folder: Folder
    ):
        staging_dir = folder / "waiting"
        sliced_df = _with_slice_no(table, order_by, max_batch_bytes)
        sliced_df.write.partitionBy("slice_no").parquet(staging_dir.uri)
        partition_names = (
            entry.base_name for entry in staging_dir.entries() if "=" in entry.base_name
        )
        self._slices = deque(
            staging_dir / name
            for name in sorted(partition_names, key=lambda n: (len(n), n))
        )
        self.n_batches = len(self._slices)
        self._arrived = (folder / "arrived").create()
        reader = table.sparkSession.readStream.schema(table.schema)
        self.stream = reader.parquet(self._arrived.uri, recursiveFileLookup=True)

    def advance(self, query: StreamingQuery) -> None:
        """Feed the next slice, if any, to the stream and wait for ``query`` to process it."""
        if self._slices:
            self._slices.popleft().move_to(self._arrived.new_child("slice"))
        query.processAllAvailable()

    def play(self, query: StreamingQuery) -> None:
        """Feed the remaining slices to the stream, one per micro-batch, then stop ``query``.

        If the query fails, restart it from its checkpoint and call this method again.
        """
        try:
            query.processAllAvailable()
            while self._slices:
                self.advance(query)
        finally:
            query.stop()


@contextmanager
def replay(
    table: DataFrame, order_by: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Replay]:
    """Yield a ``Replay`` of a table, range-partitioned by a numeric or timestamp column.

    Creates at least ``MIN_BATCHES`` roughly equal slices, and more if needed to limit each to about
    ``max_batch_bytes`` of JSON. Nulls sort first. Ties are broken by row hash, so only exact
    duplicates are guaranteed to share a slice.

    Slicing requires no shuffle, and each slice is a directory of files that can be read in
    parallel. It is published by one atomic rename, so a micro-batch never sees a partial slice.
    """
    with ScratchFolder(get_shared_folder(table.sparkSession), "replay") as folder:
        yield Replay(table, order_by, max_batch_bytes, folder)


def _with_slice_no(table: DataFrame, order_by: str, max_batch_bytes: int) -> DataFrame:
    columns = all_quoted(table.columns)
    sort_value = coalesce(
        col(quote_column_name(order_by)).cast("double"), lit(-math.inf)
    )
    keyed_df = table.withColumn(
        "_place", array(sort_value, xxhash64(*columns).cast("double"))
    )

    def collect_sample(n_batches: int) -> list[Row]:
        sample_df = keyed_df.orderBy(xxhash64("_place")).limit(
            n_batches * _SAMPLE_PER_BATCH
        )
        row_bytes = octet_length(to_json(struct(*columns)))
        return sorted(sample_df.select("_place", row_bytes).collect())

    sample = collect_sample(MIN_BATCHES)
    estimated_bytes = (
        table.count() * sum(row_bytes for _, row_bytes in sample) / max(len(sample), 1)
    )
    n_batches = max(math.ceil(estimated_bytes / max_batch_bytes), MIN_BATCHES)
    sample = sample if n_batches == MIN_BATCHES else collect_sample(n_batches)
    bounds = [
        sample[len(sample) * i // n_batches][0] for i in range(1, n_batches) if sample
    ]
    # Binary search for the number of range bounds at or below each row's sort key.
    keyed_df, bounds_col = keyed_df.withColumn("slice_no", lit(0)), lit(bounds)
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        reaches_bound = get(bounds_col, col("slice_no") + step - 1) <= col("_place")
        increment = when(reaches_bound, step).otherwise(0)
        keyed_df = keyed_df.withColumn("slice_no", col("slice_no") + increment)
    return keyed_df.drop("_place")
