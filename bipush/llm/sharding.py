"""Weighted rendezvous sharding, using only built-in DataFrame functions.

Each key is scored against every shard and assigned to the shard with the highest score. A score
depends only on the key, the shard id and the shard's weight. Adding a shard therefore moves rows
only into that shard, and removing one by setting its weight to 0 moves only the rows it held.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from bipush.functions.columns import all_quoted, quote_column_name
from bipush.functions.evaluation import evaluate_once
from bipush.llm.frames import pack_row, unpack_row

# Total number of hash buckets used for row numbering. Bounds the size of the offsets table.
PIECES = 1 << 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard id. Expected shard sizes are proportional to the weights.

    Keys are hashed as strings, so 7 maps to the same shard as an int, a bigint or a string.
    Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((weight / -log(uniform)).alias("lot"), shard.alias("shard"))

        return array_max(
            transform(lit([float(weight) for weight in weights]), score_shard)
        )["shard"]

    return evaluate_once(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    *,
    salt: Sequence[str] = (),
    pieces: int = PIECES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, which shuffles each shard deterministically. To avoid
    numbering a whole shard in one task, it is split into buckets (``pieces``) by that hash. Buckets
    are numbered independently, and their offsets come from a count that reads only the keys.

    Rows with equal keys, including null, share a shard but get distinct slots. For skewed keys,
    pass the columns that distinguish such rows as ``salt`` to spread them across all buckets.
    Existing ``shard`` or ``slot`` columns are overwritten and all other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    key_col = col(quote_column_name(key))
    sort_hash = xxhash64(key_col.cast("string"), *all_quoted(salt))
    bucketed_df = df.select(
        pack_row(df.columns),
        rendezvous_shard(key_col, weights).alias("shard"),
        pmod(sort_hash, lit(max(pieces // len(weights), 1))).alias("piece"),
        sort_hash.alias("rank"),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", "piece")
        .count()
        .withColumn("offset", bucket_offset)
    )
    row_index = (
        row_number().over(Window.partitionBy("shard", "piece").orderBy("rank")) - 1
    )
    indexed_df = bucketed_df.withColumn("place", row_index).join(
        broadcast(offsets_df), ["shard", "piece"]
    )
    return unpack_row(
        indexed_df.withColumn("slot", col("offset") + col("place")), "shard", "slot"
    )


def write_shards(
    df: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new Parquet directory, partitioned by shard.

    Spark splits large shards across multiple tasks and files as needed.
    """
    sharded_df = df.withColumn(
        "shard", rendezvous_shard(col(quote_column_name(key)), weights)
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
