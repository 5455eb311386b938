"""Publishing DataFrames and typed records to dashboard tables."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from bipush.errors import OptionError
from bipush.functions.encoding import encode_rows
from bipush.functions.wire_types import wire_columns
from bipush.operators.delivery import open_outbox
from bipush.operators.targets import DatasetWrite, SaveMode, resolve_group
from bipush.operators.writers import make_table_batcher
from bipush.service.config import Service
from bipush.service.protocol import RETENTION_FIFO, RETENTION_NONE, Target
from bipush.sources.records import from_records

# Outbox metadata files: the write that owns the outbox, and the dataset's ids once it is prepared.
_WRITE, _PREPARED = "write", "prepared"


@dataclass(frozen=True)
class Receipt:
    """Summary of a completed write to one table."""

    target: Target
    run_id: int
    n_rows: int
    n_requests: int
    n_writers: int


def push(
    df: DataFrame,
    dataset: str,
    table: str,
    mode: str = "errorifexists",
    *,
    group: str | None = None,
    batch_size: int | None = None,
    retention: str = RETENTION_FIFO,
    update_schema: bool = False,
    outbox: str | None = None,
    service: Service | None = None,
) -> Receipt:
    """Publish a DataFrame to one table, creating the dataset from its schema if missing.

    Args:
        mode: What to do if the dataset exists. ``errorifexists`` raises ``TargetError``,
            ``overwrite`` truncates the table first, and ``append`` and ``ignore`` append to it.
        group: The group that owns the dataset. Defaults to the account's personal workspace.
        batch_size: Rows per request. Overrides the service's setting.
        retention: The retention policy to use if this write creates the dataset.
        update_schema: Whether to replace an existing table's schema with the DataFrame's.
        outbox: A shared folder for this write's staged rows and checkpoints. It is never deleted.
            Passing the same folder again resumes the write, even from another application.
        service: The service to publish to. Defaults to the one configured in the session.

    The dataset is not modified until every row has been computed, so a failed query leaves the
    dashboard unchanged. However, the service has no transactions: if sending fails, accepted rows
    are not rolled back. An overwrite is safe to rerun; use an ``outbox`` for long appends.
    """
    receipts = push_tables(
        {table: df},
        dataset,
        mode,
        group=group,
        batch_size=batch_size,
        retention=retention,
        update_schema=update_schema,
        outbox=outbox,
        service=service,
    )
    return receipts[table]


def push_tables(
    table_dfs: Mapping[str, DataFrame],
    dataset: str,
    mode: str = "errorifexists",
    *,
    group: str | None = None,
    batch_size: int | None = None,
    retention: str = RETENTION_NONE,
    update_schema: bool = False,
    outbox: str | None = None,
    service: Service | None = None,
) -> dict[str, Receipt]:
    """Publish DataFrames to the tables of one dataset. See ``push`` for the arguments.

    A missing dataset is created with all its tables at once, as none can be added later. Tables
    are sent sequentially because they share the limit on concurrent requests.
    """
    schemas = {table: wire_columns(df.schema) for table, df in table_dfs.items()}
    write = DatasetWrite(
        dataset, schemas, SaveMode.named(mode), retention, update_schema
    )
    spark = next(iter(table_dfs.values())).sparkSession
    service = (service or Service.from_session(spark)).with_settings(
        batch_size=batch_size
    )
    with service.connect() as client, open_outbox(
        spark, service, client.run_id, outbox
    ) as active_outbox:
        write_metadata = json.dumps([group, dataset, schemas]).encode()
        if active_outbox.folder.read(_WRITE) not in (None, write_metadata):
            raise OptionError(f"The outbox {outbox} belongs to another write")
        active_outbox.folder.write(_WRITE, write_metadata)
        if is_new := not active_outbox.folder.has(_PREPARED):
            group_id = resolve_group(client, group)
            write.check(client, group_id)
        loads = [
            active_outbox.stage(encode_rows(df, service.time_zone), load_no)
            for load_no, df in enumerate(table_dfs.values())
        ]
        if is_new:
            first_target, *_ = write.prepare(client, group_id).values()
            active_outbox.folder.write(
                _PREPARED, json.dumps([group_id, first_target.dataset_id]).encode()
            )
        target_ids = json.loads(active_outbox.folder.read(_PREPARED))
        receipts = {}
        for (table, columns), load in zip(schemas.items(), loads):
            target = Target(*target_ids, table, columns)
            totals = active_outbox.deliver(
                load, make_table_batcher(target.rows_path, service.batch_size)
            )
            receipts[table] = Receipt(target, client.run_id, *totals)
        return receipts


def push_records(
    records: RDD,
    record_type: type,
    dataset: str,
    table: str,
    *,
    append: bool = True,
    group: str | None = None,
    service: Service | None = None,
) -> Receipt:
    """Publish an RDD of dataclass or named-tuple records, deriving the schema from their type.

    If ``append`` is false, an existing table is truncated first.
    """
    df = from_records(SparkSession.active(), records, record_type)
    mode = "append" if append else "overwrite"
    return push(df, dataset, table, mode, group=group, service=service)
