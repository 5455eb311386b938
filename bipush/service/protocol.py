"""Endpoint paths and request and response types for the service's REST API."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import quote

# Service limits: rows per request and concurrent row requests.
MAX_ROWS_PER_REQUEST = 10_000
MAX_CONCURRENT_REQUESTS = 5

DEFAULT_TIMEOUT_SECONDS = 30

# The service's retention policies: keep every row, or evict the oldest rows of a full table.
RETENTION_NONE = "none"
RETENTION_FIFO = "basicFIFO"

# Prefix and suffix that wrap the comma-separated JSON objects in a row request body.
BODY_START = '{"rows":['
BODY_END = "]}"

JSON_MEDIA_TYPE = "application/json"
GROUPS_PATH = "/groups"
RETENTION_QUERY = "?retentionPolicy="


def datasets_path(group_id: str | None) -> str:
    """Return the datasets endpoint for a group, or for the personal workspace if ``None``."""
    prefix = "" if group_id is None else f"{GROUPS_PATH}/{quote(group_id, safe='')}"
    return f"{prefix}/datasets"


def tables_path(group_id: str | None, dataset_id: str) -> str:
    return f"{datasets_path(group_id)}/{quote(dataset_id, safe='')}/tables"


class WireColumn(NamedTuple):
    """A column as it is declared to the service."""

    name: str
    data_type: str


Columns = tuple[WireColumn, ...]


def table_definition(name: str, columns: Columns) -> dict:
    return {
        "name": name,
        "columns": [
            {"name": column.name, "dataType": column.data_type} for column in columns
        ],
    }


@dataclass(frozen=True)
class Target:
    """A dashboard table, identified by its service IDs, and the columns written to it."""

    group_id: str | None
    dataset_id: str
    table: str
    columns: Columns

    @property
    def path(self) -> str:
        return f"{tables_path(self.group_id, self.dataset_id)}/{quote(self.table, safe='')}"

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"


class BatchId(NamedTuple):
    """Identifies a row request's batch by run, writer task and batch number."""

    run_id: int
    task_no: int | None = None
    batch_no: int | None = None


@dataclass(frozen=True)
class Request:
    method: str
    path: str
    body: bytes | None = field(repr=False)
    token: str = field(repr=False)

    @property
    def adds_rows(self) -> bool:
        return self.method == "POST" and self.path.endswith("/rows")


@dataclass(frozen=True)
class Response:
    """A service response. ``status`` is ``None`` if no response was received."""

    status: int | None
    status_text: str = ""
    media_type: str | None = None
    body: str = ""
    retry_after: float | None = None

    @classmethod
    def of_json(cls, status: int, status_text: str, content: object) -> Response:
        return cls(status, status_text, JSON_MEDIA_TYPE, json.dumps(content))

    @property
    def accepted(self) -> bool:
        return self.status is not None and 200 <= self.status <= 299

    @property
    def error_text(self) -> str:
        """The service's error message, falling back to the body and then the status text."""
        if (self.media_type or "").startswith(JSON_MEDIA_TYPE):
            try:
                message = json.loads(self.body)["error"]["message"]
            except (ValueError, LookupError, TypeError):
                message = None
            if isinstance(message, str):
                return message
        return self.body or self.status_text


Send = Callable[[Request], Response]


class Transport(Protocol):
    """Sends requests to a service. Must be picklable; each task opens its own connection."""

    def open(self, timeout: float) -> AbstractContextManager[Send]:
        """Open a connection with a per-request timeout of ``timeout`` seconds."""
