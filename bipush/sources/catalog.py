"""Data source reader that exposes the service's groups, datasets and tables as rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.datasource import DataSourceReader, InputPartition

from bipush.errors import OptionError
from bipush.service.client import Client, ListingEntry
from bipush.service.config import Service

# The entry kinds returned for each value of the 'level' option.
_KINDS_BY_LEVEL = {
    "groups": {"group"},
    "datasets": {"dataset"},
    "tables": {"table"},
    "all": {"group", "dataset", "table"},
}


class CatalogEntry(NamedTuple):
    """A catalog object. Lower-level columns are null, as is the group for the personal workspace."""

    kind: str
    group_id: str | None
    group_name: str | None
    dataset_id: str | None = None
    dataset_name: str | None = None
    table_name: str | None = None


@dataclass
class _GroupPartition(InputPartition):
    """The groups that one task lists. ``None`` represents the personal workspace."""

    groups: list[ListingEntry | None]


class CatalogReader(DataSourceReader):
    """Lists the groups once and partitions them round-robin, up to the service's partition limit."""

    def __init__(self, service: Service, level: str):
        if level not in _KINDS_BY_LEVEL:
            raise OptionError(f"'level' must be one of {', '.join(_KINDS_BY_LEVEL)}")
        self._service = service
        self._kinds = _KINDS_BY_LEVEL[level]

    def partitions(self) -> list[_GroupPartition]:
        with self._service.connect() as client:
            workspaces = [None, *client.groups()]
        n_partitions = min(len(workspaces), self._service.max_partitions)
        return [
            _GroupPartition(workspaces[i::n_partitions]) for i in range(n_partitions)
        ]

    def read(self, partition: _GroupPartition) -> Iterator[CatalogEntry]:
        with self._service.connect() as client:
            for group in partition.groups:
                entries = self._entries(client, group)
                yield from (entry for entry in entries if entry.kind in self._kinds)

    def _entries(
        self, client: Client, group: ListingEntry | None
    ) -> Iterator[CatalogEntry]:
        """Yield the catalog entries of one workspace, down to the requested level."""
        group_id, group_name = group or (None, None)
        if group is not None:
            yield CatalogEntry("group", group_id, group_name)
        if self._kinds == {"group"}:
            return
        for dataset in client.datasets(group_id):
            entry = CatalogEntry(
                "dataset", group_id, group_name, dataset.id, dataset.name
            )
            yield entry
            if "table" in self._kinds:
                for table in client.tables(group_id, dataset.id):
                    yield entry._replace(kind="table", table_name=table)
