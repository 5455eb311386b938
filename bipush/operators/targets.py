"""Resolving or creating a write's target dataset according to its save mode."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum

from bipush.errors import OptionError, TargetError
from bipush.service.client import Client, ListingEntry
from bipush.service.protocol import RETENTION_FIFO, RETENTION_NONE, Columns, Target

GROUP_NOT_FOUND = "group %s not found"


class SaveMode(Enum):
    """Write behavior when the dataset exists. A missing dataset is created in every mode."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    ERROR_IF_EXISTS = "errorifexists"
    # Appends to an existing dataset, unlike Spark's file sinks, which skip the write.
    IGNORE = "ignore"

    @classmethod
    def named(cls, name: str) -> SaveMode:
        normalized_name = name.lower()
        if normalized_name in ("error", "default"):
            return cls.ERROR_IF_EXISTS
        try:
            return cls(normalized_name)
        except ValueError:
            raise OptionError(f"Unknown save mode {name!r}") from None


def index_ids_by_name(listing: Iterable[ListingEntry]) -> dict[str, str]:
    """Map exact names to ids, keeping the first entry for duplicate names."""
    ids_by_name = {}
    for entry in listing:
        ids_by_name.setdefault(entry.name, entry.id)
    return ids_by_name


def resolve_group(client: Client, name: str | None) -> str | None:
    """Look up a group's id by name. ``None`` means the personal workspace, which has no id."""
    if name is None:
        return None
    group_id = index_ids_by_name(client.groups()).get(name)
    if group_id is None:
        raise TargetError(GROUP_NOT_FOUND % name)
    return group_id


@dataclass(frozen=True)
class DatasetWrite:
    """A write's target dataset, table schemas and options, known before any row is computed."""

    dataset: str
    tables: Mapping[str, Columns]
    mode: SaveMode
    retention: str = RETENTION_FIFO
    update_schema: bool = False

    def __post_init__(self) -> None:
        if not self.dataset:
            raise OptionError("'dataset' must be specified")
        if not self.tables or not all(self.tables):
            raise OptionError("'table' must be specified")
        if {".", ".."} & self.tables.keys():
            raise OptionError(
                "A table cannot be named . or .., which no URL can hold as a name"
            )
        if self.retention not in (RETENTION_NONE, RETENTION_FIFO):
            raise OptionError(
                f"'retention' must be {RETENTION_NONE} or {RETENTION_FIFO}"
            )

    def check(self, client: Client, group_id: str | None) -> str | None:
        """Return the dataset's id, or ``None`` if missing. Raise if the write cannot succeed."""
        dataset_id = index_ids_by_name(client.datasets(group_id)).get(self.dataset)
        if dataset_id is None:
            return None
        if self.mode is SaveMode.ERROR_IF_EXISTS:
            raise TargetError(f"table {next(iter(self.tables))} already exists")
        existing_tables = client.tables(group_id, dataset_id)
        for table in self.tables:
            if table not in existing_tables:
                # The service cannot add a table to an existing dataset.
                raise TargetError(f"table {table} not found in dataset {self.dataset}")
        return dataset_id

    def prepare(self, client: Client, group_id: str | None) -> dict[str, Target]:
        """Create the dataset, or truncate its tables and update their schemas as configured."""
        existing_id = self.check(client, group_id)
        dataset_id = existing_id or client.create_dataset(
            group_id, self.dataset, self.tables, self.retention
        )
        targets = {
            table: Target(group_id, dataset_id, table, columns)
            for table, columns in self.tables.items()
        }
        if existing_id is not None:
            for target in targets.values():
                if self.mode is SaveMode.OVERWRITE:
                    client.clear_rows(target)
                if self.update_schema:
                    client.update_schema(target)
        return targets
