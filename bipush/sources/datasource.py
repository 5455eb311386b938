"""The ``bipush`` data source, for ``DataFrame.write`` and ``SparkSession.read``.

Writes have the same two phases as ``push``. Tasks only encode their rows and stage them in an
outbox, at the query's full parallelism. When Spark commits the write, the driver prepares the
table and runs the writers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, NoReturn
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from bipush.errors import OptionError
from bipush.functions.arrow_encoding import encode_record_batch
from bipush.functions.encoding import ROW_JSON
from bipush.functions.wire_types import wire_columns
from bipush.operators.delivery import StagedLoad, Outbox
from bipush.operators.targets import DatasetWrite, SaveMode, resolve_group
from bipush.operators.writers import make_table_batcher
from bipush.service.config import Service
from bipush.service.protocol import RETENTION_FIFO
from bipush.shipping import ship_package
from bipush.sources.catalog import CatalogEntry, CatalogReader
from bipush.sources.mailbox import Mailbox
from bipush.sources.records import record_schema
from bipush.storage import Folder, ScratchFolder, get_shared_folder, new_temp_folder

FORMAT = "bipush"

_STAGING_SCHEMA = pa.schema({ROW_JSON: pa.large_string()})
_mailboxes: WeakKeyDictionary[SparkSession, Mailbox] = WeakKeyDictionary()


def register(spark: SparkSession, service: Service | None = None) -> None:
    """Register the data source in a session. ``service`` defaults to the configured service.

    Each write uses the ``spark.bipush.*`` settings in effect when it starts.

    Writes require the options ``dataset`` and ``table``, and also accept ``group``, ``batchSize``,
    ``retention``, ``timeZone``, ``updateSchema`` and ``saveMode``. Spark limits Python data sources
    to the ``append`` and ``overwrite`` modes; for ``errorifexists`` or ``ignore``, write in
    append mode and set ``saveMode``.

    Reads list the catalog at the given ``level``: groups, datasets, tables or all (the default).
    """
    catalog_service = service or Service.from_session(spark)
    shared_folder = get_shared_folder(spark)
    mailbox = _mailboxes[spark] = Mailbox(new_temp_folder(spark, "format"))

    class DashboardFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> StructType:
            return record_schema(CatalogEntry)

        def reader(self, schema: StructType) -> CatalogReader:
            return CatalogReader(catalog_service, self.options.get("level", "all"))

        def writer(self, schema: StructType, overwrite: bool) -> TableWriter:
            return TableWriter(mailbox, shared_folder, self.options, schema, overwrite)

        def streamWriter(self, schema: StructType, overwrite: bool) -> NoReturn:
            raise OptionError("Publish a stream with bipush.push_stream")

    ship_package(spark)
    spark.dataSource.register(DashboardFormat)
    dispatcher = _Dispatcher(spark, service)
    mailbox.attend(
        dispatcher, lambda: _mailboxes[spark] is mailbox or bool(dispatcher.writes)
    )


@dataclass
class _StagedCommitMessage(WriterCommitMessage):
    file: str
    n_rows: int


class TableWriter(DataSourceArrowWriter):
    """Data source writer that stages one file per task and sends only committed files."""

    def __init__(
        self,
        mailbox: Mailbox,
        shared_folder: Folder,
        options: Mapping[str, str],
        schema: StructType,
        overwrite: bool,
    ):
        self._mailbox = mailbox
        self._write_id, self._time_zone = mailbox.call(
            "begin",
            options=dict(options),
            schema=schema.jsonValue(),
            overwrite=overwrite,
        )
        self._outbox = ScratchFolder(shared_folder, "outbox")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedCommitMessage:
        message = _StagedCommitMessage(f"{uuid.uuid4().hex}.parquet", 0)
        with self._outbox.folder.open_new(message.file) as file:
            with pq.ParquetWriter(file, _STAGING_SCHEMA, store_schema=False) as writer:
                for batch in iterator:
                    encoded = encode_record_batch(batch, self._time_zone)
                    writer.write_table(pa.table([encoded], _STAGING_SCHEMA))
                    message.n_rows += len(batch)
        return message

    def commit(self, messages: list[_StagedCommitMessage]) -> None:
        files = {message.file: message.n_rows for message in messages if message.n_rows}
        with self._outbox as folder:
            self._mailbox.call(
                "send", write_id=self._write_id, folder=folder.uri, files=files
            )

    def abort(self, messages: list[_StagedCommitMessage | None]) -> None:
        self._mailbox.call("forget", write_id=self._write_id)
        self._outbox.discard()


class _PendingWrite(NamedTuple):
    service: Service
    dataset: DatasetWrite
    group_id: str | None


@dataclass
class _Dispatcher:
    """Driver-side RPC handler for writes. Spark passes option names in lowercase."""

    spark: SparkSession
    service: Service | None
    writes: dict[str, _PendingWrite] = field(default_factory=dict)

    def begin(
        self, options: dict[str, str], schema: dict, overwrite: bool
    ) -> tuple[str, str]:
        """Capture the settings and validate the write before its query runs."""
        mode = SaveMode.named(
            options.get("savemode", "overwrite" if overwrite else "append")
        )
        if overwrite and mode is not SaveMode.OVERWRITE:
            raise OptionError(f"'saveMode' {mode.value} contradicts the mode overwrite")
        dataset = DatasetWrite(
            options.get("dataset"),
            {options.get("table"): wire_columns(StructType.fromJson(schema))},
            mode,
            options.get("retention", RETENTION_FIFO),
            _parse_bool_option(options, "updateSchema"),
        )
        service = (self.service or Service.from_session(self.spark)).tuned_by(
            self.spark
        )
        service = service.with_settings(
            batch_size=options.get("batchsize"), time_zone=options.get("timezone")
        )
        with service.connect() as client:
            group_id = resolve_group(client, options.get("group"))
            dataset.check(client, group_id)
        write_id = uuid.uuid4().hex
        self.writes[write_id] = _PendingWrite(service, dataset, group_id)
        return write_id, service.time_zone

    def send(self, write_id: str, folder: str, files: dict[str, int]) -> None:
        service, dataset, group_id = self.writes.pop(write_id)
        with service.connect() as client:
            outbox = Outbox(self.spark, service, client.run_id, Folder(folder))
            (target,) = dataset.prepare(client, group_id).values()
        staged_load = StagedLoad.deal(outbox.folder, files, service.max_partitions)
        outbox.deliver(
            staged_load, make_table_batcher(target.rows_path, service.batch_size)
        )

    def forget(self, write_id: str) -> None:
        self.writes.pop(write_id, None)


def _parse_bool_option(options: Mapping[str, str], name: str) -> bool:
    value = options.get(name.lower(), "false").lower()
    if value not in ("true", "false"):
        raise OptionError(f"'{name}' must be true or false")
    return value == "true"
