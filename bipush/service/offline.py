"""A fake service for dry runs and tests.

It serves list requests, persists created datasets and accepts all other requests. It stores no
rows: as with a hosted service, sent rows are recorded in the journal.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_list, sort_array, struct

from bipush.service import protocol
from bipush.service.protocol import Request, Response, Send
from bipush.shipping import ship_package
from bipush.storage import Folder


@dataclass(frozen=True)
class OfflineTransport:
    """Stores one file per listing in a shared folder."""

    folder: Folder

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        yield self._answer

    def restore_groups(self, groups_df: DataFrame) -> None:
        """Restore groups from a catalog snapshot with ``group_id``, ``list_pos`` and ``name``."""
        ship_package(groups_df.sparkSession)
        groups_df.agg(_entries("group_id")).foreach(
            lambda row: self._store(protocol.GROUPS_PATH, _as_dicts(row.entries))
        )

    def restore_datasets(self, datasets_df: DataFrame, tables_df: DataFrame) -> None:
        """Restore datasets and tables from a catalog snapshot. Executors write the listings."""
        ship_package(datasets_df.sparkSession)
        datasets_df.groupBy("group_id").agg(_entries("dataset_id")).foreach(
            lambda row: self._store(
                protocol.datasets_path(row.group_id), _as_dicts(row.entries)
            )
        )
        names_df = tables_df.groupBy("dataset_id").agg(
            collect_list(struct("name")).alias("entries")
        )
        names_df.join(datasets_df, "dataset_id").foreach(
            lambda row: self._store(
                protocol.tables_path(row.group_id, row.dataset_id),
                _as_dicts(row.entries),
            )
        )

    def _answer(self, request: Request) -> Response:
        if request.method == "GET":
            return Response.of_json(200, "OK", {"value": self._listing(request.path)})
        if request.method == "POST" and not request.adds_rows:
            return self._create_dataset(request)
        return Response(200, "OK")

    def _create_dataset(self, request: Request) -> Response:
        path = request.path.partition("?")[0]
        definition = json.loads(request.body)
        dataset = {"id": str(uuid.uuid4()), "name": definition["name"]}
        tables = [{"name": table["name"]} for table in definition["tables"]]
        self._store(f"{path}/{dataset['id']}/tables", tables)
        self._store(path, [*self._listing(path), dataset])
        return Response.of_json(201, "Created", dataset)

    def _listing(self, path: str) -> list[dict]:
        return json.loads(self.folder.read(_file_name(path)) or "[]")

    def _store(self, path: str, listing: list[dict]) -> None:
        self.folder.write(_file_name(path), json.dumps(listing).encode())


def _file_name(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()


def _entries(id_column: str) -> Column:
    """Collect a listing into an ordered array, whose size is bounded by the original response."""
    entry = struct("list_pos", col(id_column).alias("id"), "name")
    return sort_array(collect_list(entry)).alias("entries")


def _as_dicts(entries: Iterable[Row]) -> list[dict]:
    return [entry.asDict() for entry in entries]
