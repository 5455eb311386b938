"""Find rows whose key occurs in multiple documents, along with each key's first occurrence.

Within a batch, the first row for a key is its *leader* and the rest are *followers*. Only leaders
are shuffled by key, which limits skew: a key present in every text sends just one row per batch to
its task. Leaders are then regrouped by their original batch, and their results are propagated to
the followers. Rows are small and numerous, so those with the same batch and destination are packed
into arrays for the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from bipush.llm.arrays import mark_run_starts
from bipush.llm.frames import (
    BATCH_BYTES,
    Columns,
    to_record_batch,
    build_schema,
    split_batch,
)
from bipush.shipping import ship_package

_BATCH_ROWS = 1 << 18
# Role bit flags: the row is a leader; its key occurs in another document in the batch; its key
# occurs in an open row in the batch.
_LEADS, _SHARED, _OPEN = 1, 2, 4


def map_shared_rows(
    source_df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Columns],
    extracted_ddl: str,
    finalize_fn: Callable[[pa.RecordBatch], Columns],
    output_schema: StructType,
    *,
    sized_by: str,
    n_buckets: int,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Extract rows with ``extract_fn`` and apply ``finalize_fn`` to those with a shared key.

    Args:
        source_df: Must contain ``doc_id`` and ``version`` and be sorted by them within partitions.
            The sort must be a total order, so that a retried task produces the same batches.
        extract_fn: Returns ``doc_id``, ``version`` and the columns in ``extracted_ddl``. The first
            column in ``extracted_ddl`` is the key, a 64-bit hash. If there is an ``is_open``
            column, a key also needs at least one row where it is true.
        finalize_fn: Returns the columns of ``output_schema``. All rows derived from one source row
            are passed in the same call.
        sized_by: The column of ``source_df`` whose byte size limits each ``extract_fn`` batch.
        n_buckets: The number of hash buckets for the keys. Each bucket must fit in memory.
        origin: Columns to copy from each key's first row, ordered by these columns, as
            ``source_<name>``. If set, ``extract_fn`` must return its rows in that order.
    """
    row_schema = build_schema(
        extracted_ddl, source_df.schema["doc_id"], source_df.schema["version"]
    )
    arrow_schema = to_arrow_schema(row_schema)
    key = row_schema.names[0]
    shuffle_schema = build_schema(*row_schema, "role tinyint")
    origin_fields = [
        StructField(f"source_{name}", row_schema[name].dataType) for name in origin
    ]
    output_arrow_schema = to_arrow_schema(output_schema)

    def extract_and_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch(batch, sized_by, BATCH_BYTES)
        )
        coalesced = _coalesce_batches(
            to_record_batch(extract_fn(chunk), arrow_schema) for chunk in chunks
        )
        partition_id = TaskContext.get().partitionId()
        for batch_idx, batch in enumerate(coalesced):
            roles = _assign_roles(batch, key)
            buckets = (
                np.where(roles, batch[key].to_numpy(), batch[key][0].as_py())
                % n_buckets
            )
            bundles = _pack_by_destination(
                _with_columns(batch, {"role": roles}), "bucket", buckets
            )
            yield _with_columns(
                bundles,
                {"batch": np.full(len(bundles), partition_id << 32 | batch_idx)},
            )

    def match_bucket(bundles: pa.Table) -> pa.Table:
        batch_ids = np.repeat(
            bundles["batch"].to_numpy(), pc.list_value_length(bundles[key]).to_numpy()
        )
        kept_idx, matched_rows = _match_shared_keys(
            _unpack_bundles(bundles), key, origin
        )
        return pa.Table.from_batches(
            [_pack_by_destination(matched_rows, "batch", batch_ids[kept_idx])]
        )

    def finalize_batch(bundles: pa.Table) -> pa.Table:
        shared_rows = _propagate_leader_values(
            _unpack_bundles(bundles), key, [field.name for field in origin_fields]
        )
        return pa.Table.from_batches(
            [to_record_batch(finalize_fn(shared_rows), output_arrow_schema)]
        )

    ship_package(source_df.sparkSession)
    return (
        source_df.mapInArrow(
            extract_and_bucket,
            build_schema(
                "bucket bigint", *_to_array_fields(shuffle_schema), "batch bigint"
            ),
        )
        .groupBy("bucket")
        .applyInArrow(
            match_bucket,
            build_schema(
                "batch bigint", *_to_array_fields([*shuffle_schema, *origin_fields])
            ),
        )
        .groupBy("batch")
        .applyInArrow(finalize_batch, output_schema)
    )


def _assign_roles(rows: pa.RecordBatch, key: str) -> np.ndarray:
    """Return each row's role: 0 for a follower, or the key's batch-level flags for a leader."""
    is_open = np.asarray(rows["is_open"]) if "is_open" in rows.schema.names else True
    row_flags = np.full(len(rows), _LEADS | is_open * _OPEN, np.int8)
    order, run_starts, key_flags = _combine_by_key(rows, key, row_flags)
    roles = np.zeros(len(rows), np.int8)
    roles[np.minimum.reduceat(order, run_starts)] = key_flags
    return roles


def _match_shared_keys(
    rows: pa.RecordBatch, key: str, origin: Sequence[str]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Select the leaders of shared, open keys and all followers; return their indices and rows."""
    roles = rows["role"].to_numpy()
    order, run_starts, key_flags = _combine_by_key(rows, key, roles)
    is_match = np.repeat(
        key_flags == _LEADS | _SHARED | _OPEN, np.diff(run_starts, append=len(order))
    )
    leaders = order[is_match & (roles[order] > 0)]
    followers = np.flatnonzero(roles == 0)
    if origin:
        sort_keys = [(name, "ascending") for name in (key, *origin)]
        leader_rows = rows.select([key, *origin]).take(leaders)
        leaders = leaders[
            pc.sort_indices(
                leader_rows, sort_keys, null_placement="at_start"
            ).to_numpy()
        ]
    is_first = mark_run_starts(rows[key].to_numpy()[leaders])
    origin_idx = np.append(
        leaders[is_first][np.cumsum(is_first) - 1], np.zeros_like(followers)
    )
    origin_columns = {f"source_{name}": rows[name].take(origin_idx) for name in origin}
    kept_idx = np.append(leaders, followers)
    return kept_idx, _with_columns(rows.take(kept_idx), origin_columns)


def _propagate_leader_values(
    rows: pa.RecordBatch, key: str, leader_columns: Sequence[str]
) -> pa.RecordBatch:
    """Keep the rows whose leader is present, copying ``leader_columns`` from that leader."""
    key_ids = np.unique(rows[key].to_numpy(), return_inverse=True)[1]
    leaders = np.flatnonzero(rows["role"].to_numpy())
    leader_by_key = np.full(len(rows), -1)
    leader_by_key[key_ids[leaders]] = leaders
    kept_idx = np.flatnonzero(leader_by_key[key_ids] >= 0)
    leader_idx = leader_by_key[key_ids[kept_idx]]
    names = rows.schema.names
    return pa.record_batch(
        [rows[n].take(leader_idx if n in leader_columns else kept_idx) for n in names],
        names,
    )


def _combine_by_key(
    rows: pa.RecordBatch, key: str, roles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices that sort rows by key, and each key's start offset and combined flags."""
    keys = rows[key].to_numpy()
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    run_starts = np.flatnonzero(is_run_start)
    duplicate_idx = np.flatnonzero(~is_run_start)
    roles = roles[order]
    for name in ("doc_id", "version"):
        current = rows[name].take(order[duplicate_idx])
        previous = rows[name].take(order[duplicate_idx - 1])
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        roles[duplicate_idx[np.asarray(differs)]] |= _SHARED
    return order, run_starts, np.bitwise_or.reduceat(roles, run_starts)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _pack_by_destination(
    rows: pa.RecordBatch, destination_col: str, destinations: np.ndarray
) -> pa.RecordBatch:
    """Pack rows into one row per destination, with an array for each column."""
    unique_destinations, group_ids = np.unique(destinations, return_inverse=True)
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(len(unique_destinations))), kind="stable"
    )
    offsets = np.searchsorted(
        group_ids[order], np.arange(len(unique_destinations) + 1)
    ).astype(np.int32)
    arrays = [
        pa.ListArray.from_arrays(offsets, column) for column in rows.take(order).columns
    ]
    return pa.record_batch(
        [unique_destinations, *arrays], [destination_col, *rows.schema.names]
    )


def _unpack_bundles(bundles: pa.Table) -> pa.RecordBatch:
    names = [field.name for field in bundles.schema if pa.types.is_list(field.type)]
    return pa.record_batch(
        [pc.list_flatten(bundles[n]).combine_chunks() for n in names], names
    )


def _to_array_fields(fields: Sequence[StructField]) -> list[StructField]:
    return [StructField(field.name, ArrayType(field.dataType)) for field in fields]


def _with_columns(rows: pa.RecordBatch, new_columns: Columns) -> pa.RecordBatch:
    return pa.record_batch(
        [*rows.columns, *new_columns.values()], [*rows.schema.names, *new_columns]
    )
