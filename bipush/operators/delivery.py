"""Stage rows using the whole cluster, then deliver them with a few long-running writers.

The service allows only a few concurrent requests. Coalescing a query to that many partitions
would limit the parallelism of its last stage, so a write has two steps:

1. The query runs at full parallelism and stages its encoded rows in an outbox in the shared
   folder. A manifest permanently assigns the files to at most ``max_partitions`` writers.
2. Each writer runs as a separate Spark job, so losing one does not interrupt the others.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bipush.operators.writers import Batcher, WriterReport, Writer
from bipush.service.config import Service
from bipush.shipping import ship_package
from bipush.storage import Folder, ScratchFolder, get_shared_folder

logger = logging.getLogger(__name__)

_MANIFEST = "manifest"
# Spark errors that indicate a lost worker process or machine, rather than a cancelled job.
_WRITER_LOST_PATTERN = re.compile(
    "exited unexpectedly|ExecutorLostFailure|Connection reset"
)


class DeliveryTotals(NamedTuple):
    """Counts of accepted rows and requests, and of writers that sent them. Each batch counts once."""

    n_rows: int
    n_requests: int
    n_writers: int


class StagedLoad(NamedTuple):
    """Rows staged for delivery. ``shares`` lists each writer's files, relative to ``folder``."""

    folder: Folder
    shares: list[list[str]]

    @classmethod
    def deal(
        cls, folder: Folder, file_sizes: Mapping[str, int], max_writers: int
    ) -> StagedLoad:
        """Assign each writer a contiguous range of files, balanced by size, and write the manifest."""
        files = list(file_sizes.items())[::-1]
        assignments = []
        for writers_left in range(min(max_writers, len(files)), 0, -1):
            byte_budget = sum(size for _, size in files) / writers_left
            assigned_files = []
            while len(files) >= writers_left and (
                not assigned_files or files[-1][1] <= 2 * byte_budget
            ):
                name, size = files.pop()
                assigned_files.append(name)
                byte_budget -= size
            assignments.append(assigned_files)
        folder.write(_MANIFEST, json.dumps(assignments).encode())
        return cls(folder, assignments)

    @property
    def file_uris(self) -> list[str]:
        return [(self.folder / name).uri for files in self.shares for name in files]


@dataclass(frozen=True)
class Outbox:
    """Staging area for the rows of a single write. Create one with ``open_outbox``."""

    spark: SparkSession
    service: Service
    run_id: int
    folder: Folder

    def stage(self, df: DataFrame, load_no: int = 0) -> StagedLoad:
        """Stage ``df`` at full parallelism, unless an earlier run has already staged this load."""
        folder = self.folder / f"load-{load_no}"
        if manifest := folder.read(_MANIFEST):
            return StagedLoad(folder, json.loads(manifest))
        data_dir = f"rows-{uuid.uuid4().hex}"
        # Write one file per partition, so there are never more writers than input partitions.
        df.write.options(maxRecordsPerFile=0, compression="snappy").parquet(
            (folder / data_dir).uri
        )
        files = (
            entry
            for entry in (folder / data_dir).entries()
            if entry.extension == "parquet"
        )
        sorted_files = sorted(files, key=lambda file: int(file.base_name.split("-")[1]))
        file_sizes = {
            f"{data_dir}/{file.base_name}": file.size for file in sorted_files
        }
        return StagedLoad.deal(folder, file_sizes, self.service.max_partitions)

    def deliver(self, load: StagedLoad, batcher: Batcher) -> DeliveryTotals:
        """Send a load's undelivered rows. No request is in flight when this returns or raises."""
        credentials = self.service.credentials
        abort_marker = f"alarm-{uuid.uuid4().hex}"
        credentials.token()
        writers = [
            Writer(
                self.service,
                self.run_id,
                writer_no,
                load.folder,
                files,
                batcher,
                abort_marker,
            )
            for writer_no, files in enumerate(load.shares)
        ]
        with ThreadPoolExecutor(max(len(writers), 1)) as pool:
            # Inherit the job group so that stopping a stream or cancelling a job cancels its writers.
            tasks = (partial(self._run_to_end, writer) for writer in writers)
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(task))
                for task in tasks
            ]
        reports = [future.result() for future in futures]
        if any(report.signed_in for report in reports):
            # Invalidate the cached token, or writers in later micro-batches would start with a stale one.
            credentials.forget()
        if errors := [report.error for report in reports if report.error]:
            raise min(errors, key=lambda error: error.transient)
        totals = DeliveryTotals(
            n_rows=sum(report.cursor.n_rows for report in reports),
            n_requests=sum(report.cursor.n_requests for report in reports),
            n_writers=sum(report.cursor.n_requests > 0 for report in reports),
        )
        logger.info("Delivered %d rows in %d requests from %d writers", *totals)
        return totals

    def _run_to_end(self, writer: Writer) -> WriterReport:
        """Run a writer, resubmitting it after worker loss until too many attempts make no progress."""
        writer_rdd = self.spark.sparkContext.parallelize([None], 1).map(
            lambda _: writer.run()
        )
        cursor, stalled_attempts = None, 0
        while True:
            try:
                with _WRITER_LIMITER.admitted(self.service):
                    return writer_rdd.collect()[0]
            except Py4JJavaError as error:
                previous_cursor, cursor = cursor, writer.cursor()
                stalled_attempts = (
                    stalled_attempts + 1 if cursor == previous_cursor else 0
                )
                writer_lost = _WRITER_LOST_PATTERN.search(str(error))
                if not writer_lost or stalled_attempts >= self.service.retries.reruns:
                    raise
                logger.warning("Writer %d was lost and is run again", writer.writer_no)


class _WriterLimiter:
    """Limits concurrent writers per service across all writes in this application."""

    def __init__(self) -> None:
        self._running = Counter()
        self._changed = threading.Condition()

    @contextmanager
    def admitted(self, service: Service) -> Iterator[None]:
        with self._changed:
            while self._running[service.transport] >= service.max_partitions:
                self._changed.wait()
            self._running[service.transport] += 1
        try:
            yield
        finally:
            with self._changed:
                self._running -= Counter([service.transport])
                self._changed.notify_all()


_WRITER_LIMITER = _WriterLimiter()


@contextmanager
def open_outbox(
    spark: SparkSession, service: Service, run_id: int, path: str | None = None
) -> Iterator[Outbox]:
    """Open a persistent outbox at ``path``, or by default a temporary one that is deleted on exit."""
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        logger.warning(
            "spark.speculation is on: a second copy of a writer can repeat batches"
        )
    ship_package(spark)
    if path is not None:
        yield Outbox(spark, service, run_id, Folder.at(spark, path))
        return
    with ScratchFolder(get_shared_folder(spark), "outbox") as folder:
        yield Outbox(spark, service, run_id, folder)
