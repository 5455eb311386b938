"""Publish a streaming query through a ``foreachBatch`` sink."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from bipush.functions.encoding import encode_rows
from bipush.functions.wire_types import wire_columns
from bipush.operators.delivery import open_outbox
from bipush.operators.targets import DatasetWrite, SaveMode, resolve_group
from bipush.operators.writers import make_table_batcher
from bipush.service.config import Service
from bipush.service.protocol import RETENTION_FIFO, Target
from bipush.shipping import ship_package
from bipush.sources.records import map_to_records
from bipush.storage import Folder
from bipush.streaming.state import state_store_defaults

# Derives a table's rows from a micro-batch using any batch operation. It is also called with an
# empty batch on every query start to infer the table's schema.
BatchTransform = Callable[[DataFrame], DataFrame]

# Written to the checkpoint directory once the tables are ready, so a restart never truncates them.
_STARTED_MARKER = "bipush-started"
# Records which tables received the latest micro-batch, so they are skipped if it is replayed.
_DELIVERED_MARKER = "bipush-delivered"


class Feed(NamedTuple):
    """A started streaming query with its target tables and checkpoint location."""

    query: StreamingQuery
    targets: Mapping[str, Target]
    checkpoint: str


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a feed was previously started with this checkpoint."""
    return Folder.at(spark, checkpoint).has(_STARTED_MARKER)


def push_stream(
    stream_df: DataFrame,
    dataset: str,
    table: str,
    *,
    checkpoint: str,
    shape: BatchTransform = lambda batch: batch,
    **options: object,
) -> Feed:
    """Start publishing a stream to one table. See ``push_stream_tables`` for options."""
    return push_stream_tables(
        stream_df, dataset, {table: shape}, checkpoint=checkpoint, **options
    )


def push_record_stream(
    stream_df: DataFrame,
    record_type: type,
    dataset: str,
    table: str,
    *,
    checkpoint: str,
    build: Callable[..., object] | None = None,
    append: bool = True,
    group: str | None = None,
    **options: object,
) -> Feed:
    """Start publishing a stream of typed records with the schema of ``record_type``.

    ``build`` creates a record from each row's values, passed as keyword arguments, and defaults to
    ``record_type``. See ``push_stream_tables`` for options.
    """
    records_df = map_to_records(stream_df, record_type, build or record_type)
    return push_stream(
        records_df,
        dataset,
        table,
        checkpoint=checkpoint,
        append=append,
        group=group,
        **options,
    )


def push_stream_tables(
    stream_df: DataFrame,
    dataset: str,
    shapes: Mapping[str, BatchTransform],
    *,
    checkpoint: str,
    append: bool = True,
    replace: bool = False,
    output_mode: str = "append",
    trigger: Mapping[str, object] | None = None,
    side_output: Callable[[DataFrame, int], None] | None = None,
    group: str | None = None,
    retention: str = RETENTION_FIFO,
    service: Service | None = None,
) -> Feed:
    """Start publishing a stream to tables in one dataset, which is looked up or created once.

    Args:
        shapes: Maps each table name to the transform that derives its rows from a micro-batch.
        checkpoint: Checkpoint location for progress and state. Reuse it to resume the query.
        append: If false, truncate the tables on the first start, but never when resuming.
        replace: Whether each micro-batch overwrites the tables instead of appending to them.
        output_mode: Spark's output mode. ``complete`` implies ``replace``.
        trigger: Arguments for Spark's ``trigger``, such as ``{"processingTime": "5 seconds"}``.
        side_output: Called with each micro-batch and its ID before its rows are sent.

    Delivery is at-least-once. A micro-batch is committed only after every table has received it.
    On restart, an interrupted micro-batch is resent to the tables that did not receive it in full,
    which may duplicate rows in those tables.
    """
    spark = stream_df.sparkSession
    service = service or Service.from_session(spark)
    checkpoint_dir = Folder.at(spark, checkpoint)
    empty_df = _empty_batch(stream_df)
    table_columns = {
        table: wire_columns(transform(empty_df).schema)
        for table, transform in shapes.items()
    }
    mode = (
        SaveMode.APPEND
        if append or checkpoint_dir.has(_STARTED_MARKER)
        else SaveMode.OVERWRITE
    )
    dataset_write = DatasetWrite(dataset, table_columns, mode, retention)
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    if trigger:
        writer = writer.trigger(**trigger)
    should_replace = replace or output_mode.lower() == "complete"
    sink = _Sink(service, checkpoint_dir, Future(), shapes, should_replace, side_output)
    ship_package(spark)
    with service.connect() as client:
        group_id = resolve_group(client, group)
        # Start the query first, so no tables are created or truncated if Spark rejects it.
        with state_store_defaults(spark):
            query = writer.foreachBatch(sink).start()
        try:
            targets = dataset_write.prepare(client, group_id)
            checkpoint_dir.write(_STARTED_MARKER)
        except BaseException:
            sink.targets.cancel()
            query.stop()
            raise
    sink.targets.set_result(targets)
    return Feed(query, targets, checkpoint_dir.uri)


@dataclass(frozen=True)
class _Sink:
    service: Service
    progress: Folder
    targets: Future[Mapping[str, Target]]
    shapes: Mapping[str, BatchTransform]
    replaces: bool
    side_output: Callable[[DataFrame, int], None] | None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        targets = self.targets.result()
        delivered_tables = json.loads(
            self.progress.read(_DELIVERED_MARKER) or "{}"
        ).get(str(batch_id), [])
        # On replay, a stateless query can skip computing tables that were already delivered.
        if delivered_tables and not self.progress.has("state"):
            targets = {
                table: target
                for table, target in targets.items()
                if table not in delivered_tables
            }
        # Cache the micro-batch, or each action would re-read the source and update the state again.
        if len(targets) > 1 or self.side_output:
            batch.persist()
        try:
            if self.side_output:
                self.side_output(batch, batch_id)
            self._publish(batch, batch_id, targets, delivered_tables)
        finally:
            batch.unpersist()

    def _publish(
        self,
        batch: DataFrame,
        batch_id: int,
        targets: Mapping[str, Target],
        delivered_tables: list[str],
    ) -> None:
        spark, service = batch.sparkSession, self.service
        with service.connect() as client, open_outbox(
            spark, service, client.run_id
        ) as outbox:
            for load_no, (table, target) in enumerate(targets.items()):
                # Compute already delivered tables too, because evaluation is what updates the state.
                encoded_df = encode_rows(self.shapes[table](batch), service.time_zone)
                staged_load = outbox.stage(encoded_df, load_no)
                if table in delivered_tables:
                    continue
                if self.replaces:
                    client.clear_rows(target)
                outbox.deliver(
                    staged_load,
                    make_table_batcher(target.rows_path, service.batch_size),
                )
                delivered_tables.append(table)
                self.progress.write(
                    _DELIVERED_MARKER, json.dumps({batch_id: delivered_tables}).encode()
                )


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_columns)
