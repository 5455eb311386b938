"""Publish Spark DataFrames, typed records and streams to a dashboard service's REST API."""

from bipush.errors import (
    OptionError,
    PublishError,
    SchemaError,
    ServiceError,
    TargetError,
)
from bipush.functions.encoding import conform, encode_rows, format_datetimes
from bipush.functions.wire_types import wire_columns
from bipush.operators.batching import (
    batch_payloads,
    cap_partitions,
    keyed_batch_payloads,
)
from bipush.operators.incremental import merge_latest, push_new
from bipush.operators.publish import Receipt, push, push_records, push_tables
from bipush.operators.routing import push_by_group
from bipush.service.client import RetryPolicy
from bipush.service.config import Service
from bipush.sources.datasource import register
from bipush.sources.records import from_records, record_schema
from bipush.streaming.backfill import push_with_backfill
from bipush.streaming.dedup import push_first_arrivals
from bipush.streaming.sink import (
    Feed,
    push_record_stream,
    push_stream,
    push_stream_tables,
)

__all__ = [
    "Feed",
    "OptionError",
    "PublishError",
    "Receipt",
    "RetryPolicy",
    "SchemaError",
    "Service",
    "ServiceError",
    "TargetError",
    "batch_payloads",
    "cap_partitions",
    "conform",
    "encode_rows",
    "format_datetimes",
    "from_records",
    "keyed_batch_payloads",
    "merge_latest",
    "push",
    "push_by_group",
    "push_first_arrivals",
    "push_new",
    "push_record_stream",
    "push_records",
    "push_stream",
    "push_stream_tables",
    "push_tables",
    "push_with_backfill",
    "record_schema",
    "register",
    "wire_columns",
]
