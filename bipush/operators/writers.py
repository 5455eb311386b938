"""Writer tasks, each of which sends its assigned outbox files one request at a time.

A writer checkpoints its cursor (file index and row offset) after every accepted request. It resumes
from there when rerun, whether by Spark after executor loss or by a later application. Delivery is
at-least-once, since the service has no idempotency keys, but only the in-flight batch can repeat.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from bipush.errors import ServiceError
from bipush.functions.encoding import ROW_JSON
from bipush.operators.batching import build_request_bodies
from bipush.service.client import Client
from bipush.service.config import Service
from bipush.service.protocol import BatchId
from bipush.storage import Folder

_CHUNK_BYTES = 8 << 20


class Batch(NamedTuple):
    """A batch of rows sent in a single request.

    ``origin`` is set when replaying a batch from an earlier write. A replayed batch occupies one
    outbox row; any other batch occupies ``n_rows``.
    """

    rows_path: str
    n_rows: int
    body: bytes
    origin: BatchId | None = None


# Converts one writer's outbox rows into request batches, preserving row order.
Batcher = Callable[[Iterator[pa.RecordBatch]], Iterable[Batch]]


def make_table_batcher(rows_path: str, batch_size: int) -> Batcher:
    """Return a batcher for encoded rows that target a single table."""

    def build_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
        for n_rows, body in build_request_bodies(
            (chunk[ROW_JSON] for chunk in chunks), batch_size
        ):
            yield Batch(rows_path, n_rows, body)

    return build_batches


class WriterCursor(NamedTuple):
    """The position of a writer's next unsent row, and its accepted row and request counts."""

    file_no: int = 0
    row_no: int = 0
    n_rows: int = 0
    n_requests: int = 0

    def after(self, batch: Batch, file_row_counts: dict[int, int]) -> WriterCursor:
        file_no = self.file_no
        row_no = self.row_no + (1 if batch.origin else batch.n_rows)
        while file_no in file_row_counts and row_no >= file_row_counts[file_no]:
            file_no, row_no = file_no + 1, row_no - file_row_counts[file_no]
        return WriterCursor(
            file_no, row_no, self.n_rows + batch.n_rows, self.n_requests + 1
        )


class WriterReport(NamedTuple):
    """A writer's final cursor, any error that stopped it, and whether it fetched a new token."""

    cursor: WriterCursor
    error: ServiceError | None
    signed_in: bool


@dataclass(frozen=True)
class Writer:
    """Sends the Parquet ``files`` in ``folder``, where it also checkpoints its cursor.

    A non-retryable error is written to the ``alarm`` file, which signals other writers to abort.
    """

    service: Service
    run_id: int
    writer_no: int
    folder: Folder
    files: Sequence[str]
    cut: Batcher
    alarm: str

    def cursor(self) -> WriterCursor:
        return WriterCursor(*json.loads(self.folder.read(self._cursor_file) or "[]"))

    def run(self) -> WriterReport:
        """Send the remaining rows. Service errors are returned to avoid Spark task retries."""
        cursor = self.cursor()
        error = None
        file_row_counts = {}
        issued_at = self.service.credentials.issued_at
        try:
            with self.service.connect(self.run_id) as client:
                for batch in self.cut(self._rows_from(cursor, file_row_counts)):
                    client.retries.persist(
                        partial(self._send, client, batch, cursor.n_requests)
                    )
                    cursor = cursor.after(batch, file_row_counts)
                    self.folder.write(self._cursor_file, json.dumps(cursor).encode())
        except ServiceError as exc:
            error = exc
            if not error.transient:
                self.folder.write(
                    self.alarm, json.dumps([str(error), error.status]).encode()
                )
        return WriterReport(
            cursor, error, self.service.credentials.issued_at != issued_at
        )

    @property
    def _cursor_file(self) -> str:
        return f"cursor-{self.writer_no}"

    def _send(
        self, client: Client, batch: Batch, batch_no: int, n_retries: int
    ) -> None:
        if fatal_error := self.folder.read(self.alarm):
            raise ServiceError(*json.loads(fatal_error))
        batch_id = batch.origin or BatchId(self.run_id, self.writer_no, batch_no)
        attempt = n_retries + TaskContext.get().attemptNumber()
        client.add_rows(batch.rows_path, batch.body, batch_id, attempt)

    def _rows_from(
        self, cursor: WriterCursor, file_row_counts: dict[int, int]
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches from ``cursor`` onward, recording each opened file's row count."""
        rows_to_skip = cursor.row_no
        for file_no, file_name in enumerate(
            self.files[cursor.file_no :], cursor.file_no
        ):
            with self.folder.open(file_name) as source:
                parquet_file = pq.ParquetFile(source)
                file_row_counts[file_no] = parquet_file.metadata.num_rows
                for row_group_no in range(parquet_file.num_row_groups):
                    row_group = parquet_file.metadata.row_group(row_group_no)
                    if rows_to_skip >= row_group.num_rows:
                        rows_to_skip -= row_group.num_rows
                        continue
                    rows_per_chunk = (
                        row_group.num_rows * _CHUNK_BYTES // row_group.total_byte_size
                        + 1
                    )
                    for chunk in parquet_file.iter_batches(
                        min(rows_per_chunk, 2048), [row_group_no]
                    ):
                        yield chunk.slice(min(rows_to_skip, len(chunk)))
                        rows_to_skip = max(rows_to_skip - len(chunk), 0)
