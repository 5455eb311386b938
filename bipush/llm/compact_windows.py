"""Compact windows: a compressed representation of the min-hashes of every passage in a text.

Rank a text's shingles by hash and build the Cartesian tree: the minimum shingle is the root, and
the shingles on either side form its subtrees. Every passage that contains a node and stays within
its subtree has that node as its min-hash. Subtrees shorter than a passage are pruned, which leaves
about two nodes per passage length (Peng, Wang and Deng, 2023).

These functions are the per-batch steps of ``passages``. A passage is identified by the position
of its first word, its *start*, and all ranges are half-open.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from bipush.llm.arrays import (
    split_ascii_words,
    mark_run_starts,
    find_covered_ranges,
    expand_ranges,
    sizes_to_offsets,
    pack_records,
    splitmix64,
    unpack_records,
)
from bipush.llm.frames import Columns

# Candidate passages are shuffled in blocks of this many starts, as 32-bit shingle hashes.
BLOCK_STARTS = 128
SHINGLE_BYTES = 4
# ``is_later`` marks a window that originates in another document: ``source`` indexes the text's
# sources and ``shift`` is the relative word offset. Starts within a block are block-relative.
_WINDOW_FIELDS = [("signature", "<i8"), ("is_later", "?")]
SHARED_WINDOW_DTYPE = np.dtype(
    _WINDOW_FIELDS + [(name, "<i4") for name in ("first", "end", "source", "shift")]
)
BLOCK_WINDOW_DTYPE = np.dtype(_WINDOW_FIELDS + [("first", "u1"), ("end", "u1")])
# Maximum number of starts per tree, which bounds the tree depth for any input.
_TREE_STARTS = 1024
# Offsets each group's ranges so that groups never overlap and a single sweep handles them all.
_GROUP_STRIDE = 1 << 32
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Configuration for near-duplicate passage detection.

    Attributes:
        passage_words: Length of the compared passages; longer duplicates span several passages.
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity between two passages' shingles.
        hashes: Number of min-hashes.
        min_shared: Number of min-hashes that must match. The default gives 97% recall for
            passages right at the threshold; longer duplicates have many chances to match.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    min_shared: int = 2

    @property
    def passage_shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1


def find_cartesian_nodes(
    ranks: np.ndarray, left: np.ndarray, right: np.ndarray, min_size: int
) -> np.ndarray:
    """Find each range's Cartesian tree nodes with a subtree size of at least ``min_size``.

    Returns three rows: the subtree's left bound, the node, and the right bound. All trees are
    built together, one level at a time. Tied ranks form a chain that descends from the leftmost,
    and the whole chain is resolved in one step.
    """
    keys = np.append(
        ranks >> 32 << 32 | np.arange(len(ranks), dtype=np.uint64), np.uint64(0)
    )
    sorted_keys = np.sort(keys[:-1][_may_be_node(keys >> 32, min_size)[:-1]])
    bounds = np.stack([left, right], 1)
    levels = [np.empty((3, 0), np.int64)]
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= min_size]):
        min_keys = np.minimum.reduceat(keys, bounds.ravel())[::2]
        end_keys = min_keys >> 32 << 32 | bounds[:, 1].astype(np.uint64)
        tree, ties = expand_ranges(*np.searchsorted(sorted_keys, [min_keys, end_keys]))
        node, (left, right) = (sorted_keys[ties] % _GROUP_STRIDE).astype(
            np.int64
        ), bounds[tree].T
        is_first = np.diff(tree, prepend=-1) > 0
        left = np.where(is_first, left, np.roll(node, 1) + 1)
        levels.append(np.stack([left, node, right])[:, right - left >= min_size])
        right_subtree_end = np.where(np.roll(is_first, -1), right, node + 1)
        bounds = np.stack([left, node, node + 1, right_subtree_end], 1).reshape(-1, 2)
    return np.hstack(levels)


def find_windows(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Return each window's ``row``, ``signature``, ``centre`` and starts [``first``, ``end``)."""
    shingles, offsets = _shingles(similarity, batch)
    length = similarity.passage_shingles
    n_trees = -((length - 1 - np.diff(offsets)) // _TREE_STARTS)
    row, tree = expand_ranges(np.zeros_like(n_trees), n_trees)
    tree_left = offsets[row] + tree * _TREE_STARTS
    tree_right = np.minimum(tree_left + _TREE_STARTS + length - 1, offsets[row + 1])
    nodes, signatures = [], []
    for seed in range(similarity.hashes):
        ranks = splitmix64(shingles, seed)
        nodes.append(find_cartesian_nodes(ranks, tree_left, tree_right, length))
        signatures.append(ranks[nodes[-1][1]])
    order = np.argsort(np.hstack(nodes)[1])
    left, centre, right = np.hstack(nodes)[:, order]
    row = np.searchsorted(offsets, centre, "right") - 1
    return {
        "row": row,
        "doc_id": batch["doc_id"].take(row),
        "version": batch["version"].take(row),
        "signature": np.concatenate(signatures).view(np.int64)[order],
        "centre": centre - offsets[row],
        "first": np.maximum(left, centre - length + 1) - offsets[row],
        "end": np.minimum(centre, right - length) + 1 - offsets[row],
    }


def numbered_windows(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Return the output of ``find_windows`` with each window's ``text_no`` added."""
    windows = find_windows(similarity, batch)
    return {**windows, "text_no": batch["text_no"].take(windows["row"])}


def gather_windows(similarity: Similarity, shared: pa.RecordBatch) -> Columns:
    """Group shared ``windows`` and their ``sources`` by text; drop texts with too few windows."""

    def take_document_keys(prefix: str, rows: np.ndarray) -> pa.StructArray:
        names = ["doc_id", "version"]
        return pa.StructArray.from_arrays(
            [shared[prefix + n].take(rows) for n in names], names
        )

    def encode_column(name: str) -> np.ndarray:
        combined = pa.concat_arrays([shared[name], shared[f"source_{name}"]])
        return combined.dictionary_encode("encode").indices.to_numpy().astype(np.int64)

    doc_key, source_key = np.split(
        encode_column("doc_id") * _GROUP_STRIDE + encode_column("version"), 2
    )
    order = np.lexsort((source_key, shared["text_no"].to_numpy()))
    is_new_text = mark_run_starts(shared["text_no"].to_numpy()[order])
    is_new_source = is_new_text | mark_run_starts(source_key[order])
    offsets = np.append(np.flatnonzero(is_new_text), len(order))
    source_offsets = sizes_to_offsets(is_new_source)

    windows = np.empty(len(order), SHARED_WINDOW_DTYPE)
    for name in ("signature", "first", "end"):
        windows[name] = shared[name].to_numpy()[order]
    windows["is_later"] = (doc_key != source_key)[order]
    windows["source"] = source_offsets[1:] - np.repeat(
        source_offsets[1:][is_new_text], np.diff(offsets)
    )
    windows["shift"] = (
        shared["source_centre"].to_numpy() - shared["centre"].to_numpy()
    )[order]
    sources = take_document_keys("source_", order[is_new_source])
    columns = {
        "document": take_document_keys("", order[is_new_text]),
        "windows": pack_records(windows, offsets),
        "sources": pa.ListArray.from_arrays(
            source_offsets[offsets].astype(np.int32), sources
        ),
    }
    return pa.record_batch(columns).filter(np.diff(offsets) >= similarity.min_shared)


def join_windows(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Intersect each text's shared ``windows`` across hashes to produce candidate blocks.

    Each block contains its ``shingles``, the ``candidates`` that share enough min-hashes with one
    earlier document, its clipped ``windows``, and the ``saturated`` starts, whose signatures all
    occur elsewhere too.
    """
    row, windows = unpack_records(batch["windows"], SHARED_WINDOW_DTYPE)
    first, end = (row * _GROUP_STRIDE + windows[name] for name in ("first", "end"))
    low, high = find_covered_ranges(first, end, similarity.min_shared)
    blocks = np.unique(
        expand_ranges(low // BLOCK_STARTS, (high - 1) // BLOCK_STARTS + 1)[1]
    )
    block_row, block_first = np.divmod(blocks * BLOCK_STARTS, _GROUP_STRIDE)

    def group_by_block(starts: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
        order = np.argsort(starts, kind="stable")
        block_offsets = np.append(
            np.searchsorted(starts[order], blocks * BLOCK_STARTS), len(starts)
        )
        if isinstance(values, np.ndarray):
            return pack_records(values.take(order), block_offsets)
        return pa.ListArray.from_arrays(
            block_offsets.astype(np.int32), values.take(order)
        )

    rows, text_no = np.unique(block_row, return_inverse=True)
    shingles, offsets = _shingles(similarity, batch.select(["text"]).take(rows))
    truncated_hashes = shingles.astype(np.uint32)
    shingles_per_block = BLOCK_STARTS + similarity.passage_shingles - 1
    lows = offsets[text_no] + block_first
    highs = np.minimum(lows + shingles_per_block, offsets[text_no + 1])
    saturated = expand_ranges(*find_covered_ranges(first, end, similarity.hashes))[1]
    return {
        "document": batch["document"].take(block_row),
        "block": block_first // BLOCK_STARTS,
        "shingles": [
            truncated_hashes[low:high].tobytes() for low, high in zip(lows, highs)
        ],
        "candidates": group_by_block(
            *_find_candidate_ranges(
                windows, row, batch["sources"], similarity.min_shared
            )
        ),
        "windows": group_by_block(
            *_clip_windows_to_blocks(blocks, windows, first, end)
        ),
        "saturated": group_by_block(
            saturated, pa.array(saturated % BLOCK_STARTS, pa.int32())
        ),
    }


def verify_candidates(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Compare passages at the same offset in ``own`` and ``other`` by exact Jaccard similarity.

    Returns one row per run of similar passages: its starts [``first``, ``end``) and its words
    [``first_word``, ``end_word``), trimmed of leading and trailing words missing from the source.
    """
    length = similarity.passage_shingles
    sides = [batch[name].to_pylist() for name in ("own", "other")]
    own, other = (
        sliding_window_view(np.frombuffer(b"".join(side), np.uint32), length)
        for side in sides
    )
    offsets = sizes_to_offsets(
        [len(shingles) // SHINGLE_BYTES for shingles in sides[0]]
    )
    starts = expand_ranges(offsets[:-1], offsets[1:] - length + 1)[1]
    left, right = own[starts], other[starts]
    is_similar = (left == right).all(axis=1)
    is_similar[~is_similar] = (
        jaccard(left[~is_similar], right[~is_similar]) >= similarity.threshold
    )

    def is_shared(starts: np.ndarray) -> np.ndarray:
        return (own[starts][:, :, None] == other[starts][:, None, :]).any(axis=2)

    first, end = find_covered_ranges(starts[is_similar], starts[is_similar] + 1)
    row = np.searchsorted(offsets, first, "right") - 1
    shift = batch["first"].to_numpy()[row] - offsets[row]
    last_end = end - 1 + shift + similarity.passage_words
    return {
        **{name: batch[name].take(row) for name in ("document", "block", "source")},
        "first": first + shift,
        "end": end + shift,
        "first_word": first + shift + is_shared(first).argmax(axis=1),
        "end_word": last_end - is_shared(end - 1)[:, ::-1].argmax(axis=1),
    }


def jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of ``left`` and ``right``."""
    union_size = _count_distinct(np.hstack([left, right]))
    return (_count_distinct(left) + _count_distinct(right) - union_size) / union_size


def _may_be_node(ranks: np.ndarray, min_size: int) -> np.ndarray:
    """Prefilter nodes: a subtree must cover its own or an adjacent chunk of half ``min_size``."""
    chunk_size = (min_size + 1) // 2
    chunk_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), chunk_size)), 1
    )
    max_rank = np.maximum.reduce([chunk_mins[:-2], chunk_mins[1:-1], chunk_mins[2:]])
    return ranks <= np.repeat(max_rank, chunk_size)[: len(ranks)]


def _shingles(
    similarity: Similarity, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts' shingle hashes (a rolling hash over words) and each text's offset."""
    words = [split_ascii_words(text) for text in batch["text"].to_pylist()]
    offsets = sizes_to_offsets(list(map(len, words)))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain(*words)), np.uint64, offsets[-1]
    )
    shingle_hashes = word_hashes.copy()
    for shift in range(1, similarity.shingle_words):
        shingle_hashes[:-shift] = (
            shingle_hashes[:-shift] * _ODD_MULTIPLIER + word_hashes[shift:]
        )
    ends = np.maximum(offsets[1:] - similarity.shingle_words + 1, offsets[:-1])
    return shingle_hashes[expand_ranges(offsets[:-1], ends)[1]], sizes_to_offsets(
        ends - offsets[:-1]
    )


def _find_candidate_ranges(
    windows: np.ndarray, row: np.ndarray, sources: pa.ListArray, min_shared: int
) -> tuple[np.ndarray, pa.StructArray]:
    """Find ranges of starts where enough windows share a source, and the matching source starts."""
    later_idx = np.flatnonzero(windows["is_later"])
    first, end, shift = (
        windows[name][later_idx].astype(np.int64) for name in ("first", "end", "shift")
    )
    row = row[later_idx]
    source = (
        sizes_to_offsets(sources.value_lengths().to_numpy())[row]
        + windows["source"][later_idx]
    )

    pair_offset = source * _GROUP_STRIDE
    low, high = find_covered_ranges(pair_offset + first, pair_offset + end, min_shared)
    overlapping = np.searchsorted(high, pair_offset + first, "right"), np.searchsorted(
        low, pair_offset + end
    )
    window_idx, range_idx = expand_ranges(*overlapping)
    first = np.maximum(first[window_idx], low[range_idx] % _GROUP_STRIDE)
    end = np.minimum(end[window_idx], high[range_idx] % _GROUP_STRIDE)

    _, unique_idx, alignment = np.unique(
        (pair_offset + shift)[window_idx], return_index=True, return_inverse=True
    )
    first, end = find_covered_ranges(
        alignment * _GROUP_STRIDE + first, alignment * _GROUP_STRIDE + end
    )
    window_idx = window_idx[unique_idx[first // _GROUP_STRIDE]]
    first = first % _GROUP_STRIDE
    end = end % _GROUP_STRIDE
    for delta in (np.zeros_like(shift), shift):
        split_idx, first, end = _split_at_block_boundaries(
            first + delta[window_idx], end + delta[window_idx]
        )
        window_idx = window_idx[split_idx]
        first = first - delta[window_idx]
        end = end - delta[window_idx]

    source_block, source_first = np.divmod(first + shift[window_idx], BLOCK_STARTS)
    int_fields = [first % BLOCK_STARTS, end - first, source_block, source_first]
    fields = [
        sources.flatten().take(source[window_idx]),
        *(pa.array(n, pa.int32()) for n in int_fields),
    ]
    names = ["source", "first", "n_starts", "source_block", "source_first"]
    return row[window_idx] * _GROUP_STRIDE + first, pa.StructArray.from_arrays(
        fields, names
    )


def _clip_windows_to_blocks(
    blocks: np.ndarray, windows: np.ndarray, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip windows to the given blocks and make their ranges block-relative."""
    segments = np.stack(_split_at_block_boundaries(first, end))
    window_idx, first, end = segments[:, np.isin(segments[1] // BLOCK_STARTS, blocks)]
    block_first = first - first % BLOCK_STARTS
    clipped = np.empty(len(window_idx), BLOCK_WINDOW_DTYPE)
    clipped["signature"], clipped["is_later"] = (
        windows["signature"][window_idx],
        windows["is_later"][window_idx],
    )
    clipped["first"], clipped["end"] = first - block_first, end - block_first
    return first, clipped


def _split_at_block_boundaries(
    first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    range_idx, block = expand_ranges(
        first // BLOCK_STARTS, (end - 1) // BLOCK_STARTS + 1
    )
    block_first = block * BLOCK_STARTS
    return (
        range_idx,
        np.maximum(first[range_idx], block_first),
        np.minimum(end[range_idx], block_first + BLOCK_STARTS),
    )


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1), axis=1)
