"""Find and resend batches from earlier runs that were never accepted."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, replace, struct, when

from bipush.audit.log import (
    BATCH_KEY,
    count_body_rows,
    deduplicate_requests,
    is_accepted,
    is_clear,
    is_row_request,
)
from bipush.operators.delivery import DeliveryTotals, open_outbox
from bipush.operators.lookups import as_lookup
from bipush.operators.writers import Batch
from bipush.service.config import Service
from bipush.service.journal import new_id
from bipush.service.protocol import BODY_END, BODY_START, BatchId

# After these statuses, the service would reject the same rows again.
_NON_RETRYABLE_STATUSES = (400, 404)

_JSON_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_DECODER = json.JSONDecoder(parse_float=str, parse_int=str)


def find_failed_batches(log_df: DataFrame) -> DataFrame:
    """Return the last attempt of each batch that was never accepted, with a recovery ``action``.

    The action is 'rejected' if the status is non-retryable, 'superseded' if the table has since
    been cleared, 'unreadable' if the logged body is truncated or malformed, and 'resent' otherwise.
    Failed batches are identified without reading request bodies, so only their bodies are fetched.
    """
    last_attempts_df = (
        log_df.filter(is_row_request())
        .groupBy(*BATCH_KEY)
        .agg(
            bool_or(is_accepted()).alias("accepted"),
            F.max(struct("sent_at", "request_id"))["request_id"].alias("request_id"),
        )
        .filter(~col("accepted"))
    )
    failed_requests_df = log_df.filter(is_row_request() & ~is_accepted())
    failed_batches_df = deduplicate_requests(
        failed_requests_df.join(
            last_attempts_df.select("request_id"), "request_id", "left_semi"
        ),
        *BATCH_KEY,
        "sent_at",
        "status",
        "url_path",
        "body",
    )
    clears_df = (
        log_df.filter(is_clear() & is_accepted())
        .groupBy(_normalize_table_path().alias("table_path"))
        .agg(F.max("sent_at").alias("cleared_at"))
    )
    action = (
        when(col("status").isin(*_NON_RETRYABLE_STATUSES), "rejected")
        .when(col("cleared_at") > col("sent_at"), "superseded")
        .when(col("n_rows").isNull(), "unreadable")
        .otherwise("resent")
    )
    return (
        failed_batches_df.withColumn("n_rows", count_body_rows())
        .join(
            as_lookup(clears_df), _normalize_table_path() == col("table_path"), "left"
        )
        .select(*failed_batches_df.columns, "n_rows", action.alias("action"))
    )


def resend_batches(batches_df: DataFrame, service: Service) -> DeliveryTotals:
    """Resend the batches that ``find_failed_batches`` marked 'resent' to their original paths.

    Bodies are sent as logged. A body that exceeds the batch size is split on row boundaries
    without re-encoding the rows, and a single writer sends the parts in order. The journal records
    the requests under the original batch ID, so a log that includes them shows it as accepted.
    """
    should_resend = (col("action") == "resent") & (col("n_rows") > 0)
    payloads_df = batches_df.filter(should_resend).select(
        *BATCH_KEY, "url_path", "n_rows", "body"
    )
    with open_outbox(batches_df.sparkSession, service, new_id()) as outbox:
        parts_df = payloads_df.mapInArrow(
            partial(_split_oversized_batches, service.batch_size), payloads_df.schema
        )
        return outbox.deliver(outbox.stage(parts_df), _build_request_batches)


def _split_oversized_batches(
    batch_size: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batch(batch: dict) -> Iterator[dict]:
        if batch["n_rows"] <= batch_size:
            yield batch
            return
        rows = _extract_raw_rows(batch["body"])
        for part in (rows[i : i + batch_size] for i in range(0, len(rows), batch_size)):
            yield batch | {
                "n_rows": len(part),
                "body": BODY_START + ",".join(part) + BODY_END,
            }

    for chunk in chunks:
        parts = [part for batch in chunk.to_pylist() for part in split_batch(batch)]
        yield pa.RecordBatch.from_pylist(parts, chunk.schema)


def _extract_raw_rows(body: str) -> list[str]:
    """Return the raw JSON text of each row in a valid request body."""
    tokens = _split_json_elements(body.strip())
    return _split_json_elements(
        dict(zip(map(json.loads, tokens[::2]), tokens[1::2]))["rows"]
    )


def _split_json_elements(json_text: str) -> list[str]:
    """Split a valid JSON array into raw elements, or an object into alternating keys and values."""
    elements, end = [], 1
    while (start := _JSON_SEPARATORS.match(json_text, end).end()) < len(json_text) - 1:
        end = _DECODER.raw_decode(json_text, start)[1]
        elements.append(json_text[start:end])
    return elements


def _build_request_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    for part in (part for chunk in chunks for part in chunk.to_pylist()):
        original_batch_id = BatchId(*(part[name] for name in BATCH_KEY))
        yield Batch(
            part["url_path"], part["n_rows"], part["body"].encode(), original_batch_id
        )


def _normalize_table_path() -> Column:
    return replace("url_path", lit("%20"), lit("+"))
