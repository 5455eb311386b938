"""Vectorized helpers for processing batches of texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so that a query can reproduce a shingle's hash.
_SEED = 42


def hash_shingles(words: list[bytes], length: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``length`` words, joined by spaces."""
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(length))))
    count = max(len(words) - length + 1, 0)
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, count)


def split_ascii_words(text: str) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words, lowercasing only A-Z."""
    return text.encode().lower().split()


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded pseudorandom bijection (SplitMix64) to each 64-bit value."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal ranges covered by at least ``min_depth`` half-open ranges."""
    # The lowest bit flags an end event, so starts sort first and adjacent ranges are merged.
    events = np.sort(np.concatenate([starts * 2, ends * 2 + 1]))
    is_covered = np.cumsum(1 - 2 * (events & 1)) >= min_depth
    boundaries = events[np.diff(is_covered, prepend=False)] >> 1
    run_starts = boundaries[::2]
    run_ends = boundaries[1::2]
    return run_starts[run_ends > run_starts], run_ends[run_ends > run_starts]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned 32-bit values and return them with their original indices."""
    keys = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    return keys >> 32, (keys & 0xFFFFFFFF).view(np.int64)


def compute_repeat_gaps(
    sorted_values: np.ndarray, indices: np.ndarray, max_gap: int
) -> np.ndarray:
    """Return each element's distance to its previous occurrence, capped at ``max_gap``.

    Takes the output of ``sort_with_indices``. First occurrences get ``max_gap``.
    """
    gaps = np.full(len(indices), max_gap)
    repeats = np.flatnonzero(~mark_run_starts(sorted_values))
    gaps[indices[repeats]] = np.minimum(
        indices[repeats] - indices[repeats - 1], max_gap
    )
    return gaps


def count_distinct_per_window(
    gaps: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Count the distinct values in the sliding window that starts at each position.

    ``gaps`` comes from ``compute_repeat_gaps``, whose ``max_gap`` sets the window size.
    """
    ends = (np.arange(len(gaps)) if mask is None else np.flatnonzero(mask)) + 1
    deltas = np.bincount(np.maximum(ends - gaps[ends - 1], 0), minlength=len(gaps) + 1)
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1])


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the records between consecutive offsets into blobs that are opaque to Spark."""
    return pa.array(
        [records[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def unpack_records(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``pack_records`` output into parallel arrays of row indices and records."""
    blobs = packed.to_pylist()
    sizes = np.fromiter(map(len, blobs), np.int64) // dtype.itemsize
    return np.repeat(np.arange(len(blobs)), sizes), np.frombuffer(
        b"".join(blobs), dtype
    )


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds ``limit`` by at most the last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(pairwise([*starts, len(sizes)]))


def chunk_by_chars(items: Iterable[Any], max_chars: int) -> Iterator[list]:
    """Yield chunks of items with up to ``max_chars`` characters of ``text`` in total.

    An oversized item gets its own chunk. Empty input yields one empty chunk.
    """
    chunk, n_chars = [], 0
    for item in items:
        if chunk and n_chars + len(item.text) > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(item)
        n_chars += len(item.text) + 1
    yield chunk
