"""Incremental loads. The service cannot update, deduplicate or return rows, so state is persisted
in tables between loads. Only one job at a time may use a state table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bipush.functions.columns import all_quoted
from bipush.operators.ordering import last_per_key
from bipush.operators.publish import Receipt, push
from bipush.service.config import Service
from bipush.storage import Folder, ScratchFolder, materialize, get_shared_folder

_COMPLETE = "_COMPLETE"


def push_new(
    df: DataFrame,
    key: Sequence[str],
    ledger_path: str,
    dataset: str,
    table: str,
    *,
    group: str | None = None,
    service: Service | None = None,
) -> Receipt:
    """Append only the rows whose key was not delivered by an earlier load.

    ``ledger_path`` points to a Parquet table of delivered keys. Keys are recorded only after a
    successful delivery, so the next load retries the rows of a failed one. Unlike a high-water
    mark, this never skips late-arriving rows.
    """
    spark, key = df.sparkSession, all_quoted(key)
    ledger_uri = Folder.at(spark, ledger_path).create().uri
    delivered_keys_df = spark.read.schema(df.select(*key).schema).parquet(ledger_uri)
    join_condition = [df[name].eqNullSafe(delivered_keys_df[name]) for name in key]
    with ScratchFolder(get_shared_folder(spark), "new-rows") as scratch:
        # Materialize so that the recorded keys exactly match the rows sent.
        new_rows_df = materialize(
            df.join(delivered_keys_df, join_condition, "left_anti"), scratch / "rows"
        )
        receipt = push(
            new_rows_df, dataset, table, "append", group=group, service=service
        )
        if receipt.n_rows:
            new_rows_df.select(*key).write.mode("append").parquet(ledger_uri)
    return receipt


def merge_latest(
    updates_df: DataFrame, key: Sequence[str], order_by: Sequence[str], table_path: str
) -> DataFrame:
    """Upsert ``updates_df`` into the table at ``table_path`` and return the merged table.

    Keeps the latest row per key according to ``order_by``, so loads may be replayed or arrive out
    of order. Each merge writes a new numbered version and marks it complete; incomplete versions
    are ignored. The folder's owner is responsible for expiring old versions.
    """
    spark = updates_df.sparkSession
    folder = Folder.at(spark, table_path)
    versions = [
        int(entry.base_name)
        for entry in folder.entries()
        if entry.base_name.isdecimal()
    ]
    newest_first = (folder / version for version in sorted(versions, reverse=True))
    current_version = next(
        (version for version in newest_first if version.has(_COMPLETE)), None
    )
    combined_df = (
        updates_df
        if current_version is None
        else updates_df.unionByName(spark.read.parquet(current_version.uri))
    )
    next_version = folder / (max(versions, default=0) + 1)
    merged_df = materialize(last_per_key(combined_df, key, order_by), next_version)
    next_version.write(_COMPLETE)
    return merged_df
