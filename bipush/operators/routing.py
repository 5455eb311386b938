"""Routing rows to service groups based on a column value."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, xxhash64

from bipush.functions.columns import quote_column_name
from bipush.functions.encoding import ROW_JSON, encode_rows
from bipush.functions.wire_types import wire_columns
from bipush.operators.batching import build_request_bodies
from bipush.operators.delivery import open_outbox
from bipush.operators.targets import (
    GROUP_NOT_FOUND,
    DatasetWrite,
    SaveMode,
    index_ids_by_name,
)
from bipush.operators.writers import Batch
from bipush.service.config import Service
from bipush.service.protocol import Target
from bipush.sources.tables import create_local_table


class RoutingResult(NamedTuple):
    """The ``targets`` that received rows, by group name, and the rows that could not be routed.

    ``unrouted`` is lazily evaluated. It has the input columns plus an ``error`` naming the group.
    """

    targets: dict[str | None, Target]
    unrouted: DataFrame


def push_by_group(
    df: DataFrame,
    group_column: str,
    dataset: str,
    table: str,
    mode: str = "errorifexists",
    *,
    service: Service | None = None,
) -> RoutingResult:
    """Publish rows to the same dataset and table name in multiple groups, as a single write.

    ``group_column`` holds group names (null for the personal workspace) and is not published.
    Rows with an unknown group are returned as ``unrouted`` and do not fail the write.

    All groups share the same writers, so the limit on concurrent requests applies to the whole
    write, and a large group is spread across writers instead of causing a straggler. Rows are
    globally sorted by group, so each writer sends at most one partial batch per group.
    """
    spark = df.sparkSession
    group_expr = df[quote_column_name(group_column)]
    service = service or Service.from_session(spark)
    columns = wire_columns(df.drop(group_column).schema)
    write = DatasetWrite(dataset, {table: columns}, SaveMode.named(mode))
    with service.connect() as client, open_outbox(
        spark, service, client.run_id
    ) as outbox:
        group_ids = {None: None, **index_ids_by_name(client.groups())}
        groups_df = create_local_table(
            spark, [(name,) for name in group_ids], "name string"
        )
        join_condition = group_expr.eqNullSafe(groups_df["name"])
        routable_df = df.join(groups_df, join_condition, "left_semi")
        encoded_df = encode_rows(
            routable_df, service.time_zone, keep=[group_column]
        ).toDF("group", ROW_JSON)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = encoded_df.repartitionByRange(
            n_partitions, "group", xxhash64(ROW_JSON)
        )
        load = outbox.stage(partitioned_df.sortWithinPartitions("group"))
        staged_df = spark.read.schema("group string").parquet(*load.file_uris)
        # Safe to collect: the distinct names are bounded by the service's group listing.
        group_names = [row.group for row in staged_df.distinct().collect()]
        for name in group_names:
            write.check(client, group_ids[name])
        targets = {
            name: write.prepare(client, group_ids[name])[table] for name in group_names
        }
        outbox.deliver(load, partial(_batch_by_group, targets, service.batch_size))
    error = format_string(GROUP_NOT_FOUND, group_expr)
    return RoutingResult(
        targets,
        df.join(groups_df, join_condition, "left_anti").withColumn("error", error),
    )


def _batch_by_group(
    targets: dict[str | None, Target], batch_size: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Batch]:
    for group_name, runs in groupby(_iter_group_runs(chunks), key=itemgetter(0)):
        for n_rows, body in build_request_bodies(
            (rows for _, rows in runs), batch_size
        ):
            yield Batch(targets[group_name].rows_path, n_rows, body)


def _iter_group_runs(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.Array]]:
    for chunk in chunks:
        runs, start = pc.run_end_encode(chunk["group"]), 0
        for group_name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield group_name, chunk[ROW_JSON][start:end]
            start = end
