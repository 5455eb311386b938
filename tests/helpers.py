"""Helpers for building small test inputs and inspecting requests sent to a service."""

from __future__ import annotations

import io
import json
import sys
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from bipush import Service
from bipush.service.protocol import Request, Response, Transport

# Pickle this module's classes by value, because test modules are not shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)

GROUPS_SCHEMA = "group_id string, list_pos bigint, name string"
DATASETS_SCHEMA = f"dataset_id string, {GROUPS_SCHEMA}"
TABLES_SCHEMA = """
    dataset_id string, name string, declared_columns array<struct<name: string, data_type: string>>
"""


def at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, so timestamps stay timezone-aware."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def read_journal_files(service: Service) -> dict[Path, bytes]:
    """Return the decompressed contents of each journal file, keyed by path."""
    files = local_path(service.journal.folder.uri).rglob("*.json.zst")
    return {file: pa.input_stream(file).read() for file in files}


def read_sent_requests(service: Service) -> list[dict]:
    """Read all requests from the journal, oldest first, without using Spark."""
    entries = map(json.loads, read_journal_files(service).values())
    return sorted(entries, key=lambda entry: datetime.fromisoformat(entry["sent_at"]))


def classify_request(request: dict) -> str:
    if request["http_method"] == "POST":
        return "rows" if request["url_path"].endswith("/rows") else "create"
    return {"GET": "list", "PUT": "update", "DELETE": "clear"}[request["http_method"]]


def accepted(service: Service, kind: str) -> list[dict]:
    return [
        r
        for r in read_sent_requests(service)
        if classify_request(r) == kind and r["status"] in (200, 201)
    ]


def get_mutation_kinds(service: Service) -> list[str]:
    """Return the kind of each mutating request, collapsing consecutive row requests into one."""
    kinds = [
        classify_request(request)
        for request in read_sent_requests(service)
        if classify_request(request) != "list"
    ]
    return [
        kind
        for kind, previous in zip(kinds, [None, *kinds])
        if not kind == previous == "rows"
    ]


def extract_rows(requests: Iterable[dict]) -> list[dict]:
    return [row for request in requests for row in request["body"]["rows"]]


def delivered_ids(service: Service) -> list[int]:
    return sorted(row["id"] for row in extract_rows(accepted(service, "rows")))


def peak_concurrency(service: Service) -> int:
    starts = [
        (datetime.fromisoformat(r["sent_at"]), r) for r in accepted(service, "rows")
    ]
    intervals = [
        (start, start + timedelta(milliseconds=r["duration_ms"])) for start, r in starts
    ]
    return max(
        sum(start <= sent_at < end for start, end in intervals)
        for sent_at, _ in intervals
    )


@dataclass(frozen=True)
class _InterceptingTransport:
    inner: Transport
    intercept: Callable[[Request], Response | None]

    @contextmanager
    def open(self, timeout):
        with self.inner.open(timeout) as send:
            yield lambda request: (
                request.adds_rows and self.intercept(request)
            ) or send(request)


def with_interceptor(
    service: Service, intercept: Callable[[Request], Response | None]
) -> Service:
    """Copy ``service`` so that ``intercept`` runs before each row request and may stub its response."""
    return replace(
        service, transport=_InterceptingTransport(service.transport, intercept)
    )
