"""Client for the service's seven API calls, with token refresh and retry backoff."""

from __future__ import annotations

import itertools
import json
import logging
import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from http import HTTPStatus
from typing import NamedTuple, TypeVar

from bipush.errors import ServiceError
from bipush.service import protocol
from bipush.service.auth import Credentials
from bipush.service.journal import Journal
from bipush.service.protocol import BatchId, Columns, Request, Response, Send, Target

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# These statuses mean the service did not apply the request, so it is safe to retry later.
_RETRYABLE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limits and exponential backoff settings for a write.

    ``resends`` limits the retries of a throttled request. ``outage_seconds`` limits how long a
    request is retried after transient service errors. ``reruns`` limits how many times a writer
    whose process was lost is restarted without making progress.
    """

    resends: int = 8
    outage_seconds: float = 600.0
    reruns: int = 2
    first_pause_seconds: float = 1.0
    longest_pause_seconds: float = 60.0

    def persist(self, action: Callable[[int], Result]) -> Result:
        """Call ``action`` with the attempt number, retrying transient errors until the deadline."""
        deadline = None
        for attempt in itertools.count():
            try:
                return action(attempt)
            except ServiceError as error:
                deadline = deadline or time.monotonic() + self.outage_seconds
                if not error.transient or time.monotonic() >= deadline:
                    raise
                logger.warning("Trying again after: %s", error)
                self.pause(attempt)

    def pause(self, n_retries: int, retry_after: float | None = None) -> None:
        """Sleep for ``retry_after`` (capped), or back off with jitter to stagger writer retries."""
        backoff = (
            self.first_pause_seconds
            * 2 ** min(n_retries, 32)
            * random.uniform(0.5, 1.0)
        )
        time.sleep(
            min(
                backoff if retry_after is None else retry_after,
                self.longest_pause_seconds,
            )
        )


class ListingEntry(NamedTuple):
    """A group or dataset in one of the service's listings."""

    id: str
    name: str


@dataclass(frozen=True)
class Client:
    """An open connection that sends one request at a time. Create it with ``Service.connect``."""

    send: Send
    credentials: Credentials
    retries: RetryPolicy
    journal: Journal | None
    run_id: int

    def groups(self) -> list[ListingEntry]:
        return self._listing(protocol.GROUPS_PATH)

    def datasets(self, group_id: str | None = None) -> list[ListingEntry]:
        return self._listing(protocol.datasets_path(group_id))

    def tables(self, group_id: str | None, dataset_id: str) -> list[str]:
        listing = json.loads(
            self._persist("GET", protocol.tables_path(group_id, dataset_id))
        )
        return [table["name"] for table in listing["value"]]

    def create_dataset(
        self,
        group_id: str | None,
        name: str,
        tables: Mapping[str, Columns],
        retention: str,
    ) -> str:
        """Create a dataset with all its tables and return its service-assigned id."""
        definitions = [protocol.table_definition(*table) for table in tables.items()]
        path = protocol.datasets_path(group_id) + protocol.RETENTION_QUERY + retention
        body = _encode_json({"name": name, "tables": definitions})

        def create(attempt: int) -> str:
            # A request whose response was lost may have succeeded, so check to avoid a duplicate.
            existing_datasets = self.datasets(group_id) if attempt else []
            matching_ids = [
                dataset.id for dataset in existing_datasets if dataset.name == name
            ]
            return (
                matching_ids[0]
                if matching_ids
                else json.loads(self._call("POST", path, body))["id"]
            )

        return self.retries.persist(create)

    def update_schema(self, target: Target) -> None:
        definition = protocol.table_definition(target.table, target.columns)
        self._persist("PUT", target.path, _encode_json(definition))

    def clear_rows(self, target: Target) -> None:
        self._persist("DELETE", target.rows_path)

    def add_rows(
        self, rows_path: str, body: bytes, batch_id: BatchId, attempt: int
    ) -> None:
        self._call("POST", rows_path, body, batch_id, attempt)

    def _listing(self, path: str) -> list[ListingEntry]:
        listing = json.loads(self._persist("GET", path))
        return [ListingEntry(entry["id"], entry["name"]) for entry in listing["value"]]

    def _persist(self, method: str, path: str, body: bytes | None = None) -> str:
        return self.retries.persist(lambda _: self._call(method, path, body))

    def _call(
        self,
        method: str,
        path: str,
        body: bytes | None = None,
        batch_id: BatchId | None = None,
        attempt: int | None = None,
    ) -> str:
        """Send a request and return the response body, handling token refresh and throttling."""
        n_retries, token_refreshed = 0, False
        while True:
            request = Request(method, path, body, self.credentials.token())
            response = self._exchange(
                request, batch_id or BatchId(self.run_id), attempt
            )
            if response.accepted:
                return response.body
            if response.status == HTTPStatus.UNAUTHORIZED and not token_refreshed:
                self.credentials.forget()
                token_refreshed = True
            elif (
                response.status in _RETRYABLE_STATUSES
                and n_retries < self.retries.resends
            ):
                self.retries.pause(n_retries, response.retry_after)
                n_retries, token_refreshed = n_retries + 1, False
            else:
                raise ServiceError(response.error_text, response.status)

    def _exchange(
        self, request: Request, batch_id: BatchId, attempt: int | None
    ) -> Response:
        sent_at = time.time()
        response = self.send(request)
        if not response.accepted:
            # Error responses can echo the token. Redact it so it stays out of errors and the journal.
            response = replace(
                response, body=response.body.replace(request.token, "[token]")
            )
        if self.journal is not None:
            self.journal.record(request, response, batch_id, attempt, sent_at)
        return response


def _encode_json(payload: dict) -> bytes:
    return json.dumps(payload, ensure_ascii=False, separators=(",", ":")).encode()
