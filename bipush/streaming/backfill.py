"""Backfill a table with one batch write, then switch to streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from bipush.operators.publish import push
from bipush.service.config import Service
from bipush.streaming.sink import Feed, has_started, push_stream


def push_with_backfill(
    history_df: DataFrame,
    stream_df: DataFrame,
    is_history: Column,
    dataset: str,
    table: str,
    *,
    checkpoint: str,
    group: str | None = None,
    service: Service | None = None,
    **options: object,
) -> Feed:
    """Overwrite a table with the rows matching ``is_history``, then stream the remaining rows.

    The same predicate splits both inputs, so there are no gaps or overlaps. Rows where it is null
    belong to the stream. A restart resumes the stream and skips the backfill, which would
    overwrite rows already streamed. Additional options are passed to ``push_stream``.
    """
    if not has_started(stream_df.sparkSession, checkpoint):
        push(
            history_df.filter(is_history),
            dataset,
            table,
            "overwrite",
            group=group,
            service=service,
        )
    live_df = stream_df.filter(~is_history.eqNullSafe(True))
    return push_stream(
        live_df,
        dataset,
        table,
        checkpoint=checkpoint,
        group=group,
        service=service,
        **options,
    )
