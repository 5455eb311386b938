"""Fault-injecting transports for testing how writes handle service failures."""

from __future__ import annotations

import os
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from bipush.service.journal import Journal, new_id
from bipush.service.protocol import BatchId, Request, Response, Send, Transport
from bipush.storage import Folder

CRASH_MESSAGE = "refused to rehearse a crash"


@dataclass(frozen=True)
class Outage:
    """Returns HTTP 500 for row requests in which the integer ``column`` contains ``value``.

    If ``ends_in`` is set to a shared folder for a marker file, the outage ends after one failure.
    """

    inner: Transport
    column: str
    value: int
    message: str = "store offline"
    ends_in: Folder | None = None

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        def send_with_fault(request: Request) -> Response:
            if _contains_value(
                request, self.column, self.value
            ) and _is_first_occurrence(self.ends_in):
                error = {"error": {"message": self.message}}
                return Response.of_json(500, "Internal Server Error", error)
            return send(request)

        with self.inner.open(timeout) as send:
            yield send_with_fault


@dataclass(frozen=True)
class WriterCrash:
    """Kills a writer process once, right after the request containing ``value`` is accepted.

    The writer never receives the response, so this transport logs the request to ``journal``.
    """

    inner: Transport
    column: str
    value: int
    journal: Journal
    noted_in: Folder

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        def send_with_fault(request: Request) -> Response:
            sent_at, response = time.time(), send(request)
            if _contains_value(
                request, self.column, self.value
            ) and _is_first_occurrence(self.noted_in):
                self.journal.record(request, response, BatchId(new_id()), None, sent_at)
                os._exit(1)
            return response

        with self.inner.open(timeout) as send:
            yield send_with_fault


@dataclass(frozen=True)
class Throttling:
    """Returns 401 for row requests with ``expired_token``, and 429 for each writer's first valid one."""

    inner: Transport
    expired_token: str = field(repr=False)
    retry_after: float = 0.05

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        throttled = False

        def send_with_fault(request: Request) -> Response:
            nonlocal throttled
            if request.adds_rows and request.token == self.expired_token:
                return Response(401, "Unauthorized")
            if request.adds_rows and not throttled:
                throttled = True
                return Response(429, "Too Many Requests", retry_after=self.retry_after)
            return send(request)

        with self.inner.open(timeout) as send:
            yield send_with_fault


@dataclass(frozen=True)
class JobCrash:
    """After ``arm()``, fails the job by rejecting one table's row requests with a permanent 403."""

    inner: Transport
    table: str
    switch: Folder

    def arm(self) -> None:
        self.switch.write("armed")

    @contextmanager
    def open(self, timeout: float) -> Iterator[Send]:
        path_suffix = f"/tables/{quote(self.table, safe='')}/rows"

        def send_with_fault(request: Request) -> Response:
            if (
                request.adds_rows
                and request.path.endswith(path_suffix)
                and self.switch.has("armed")
            ):
                return Response(403, CRASH_MESSAGE)
            return send(request)

        with self.inner.open(timeout) as send:
            yield send_with_fault


def _contains_value(request: Request, column: str, value: int) -> bool:
    field_pattern = re.escape(f'"{column}":{value}')
    return request.adds_rows and bool(
        re.search(rf"[{{,]{field_pattern}[,}}]".encode(), request.body)
    )


def _is_first_occurrence(marker_folder: Folder | None) -> bool:
    """Mark the fault as triggered and return True the first time, or always if there is no folder."""
    if marker_folder is None:
        return True
    already_triggered = marker_folder.has("struck")
    marker_folder.write("struck")
    return not already_triggered
