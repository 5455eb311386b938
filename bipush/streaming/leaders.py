"""Maintain a running top-k table at a per-micro-batch cost independent of total key count."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bipush.sources.tables import create_local_table
from bipush.storage import Folder
from bipush.streaming.sink import BatchTransform

_LEADERBOARD_DIR = "bipush-leaders"


def make_leaderboard_transform(checkpoint: Folder, size: int) -> BatchTransform:
    """Build a transform that ranks count updates per string key as ``place``, ``key`` and ``count``.

    Use it in update mode with ``replace``, since complete mode would scan the entire state on every
    micro-batch. Counts only increase, so the new top k can be merged from the previous top k and
    the top k of the updated keys. The previous top k is stored in the checkpoint, and the merge is
    idempotent if a micro-batch is replayed. Ties are broken by ascending key.
    """

    def update_leaderboard(updates_df: DataFrame) -> DataFrame:
        counts = dict(json.loads(checkpoint.read(_LEADERBOARD_DIR) or "[]"))
        counts.update(
            updates_df.toDF("key", "count").orderBy(desc("count"), "key").take(size)
        )
        top_k = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:size]
        checkpoint.write(_LEADERBOARD_DIR, json.dumps(top_k).encode())
        rows = [(rank, *entry) for rank, entry in enumerate(top_k, start=1)]
        ranking_df = create_local_table(
            updates_df.sparkSession, rows, "place bigint, key string, count bigint"
        )
        return ranking_df.coalesce(1)

    return update_leaderboard
