"""MinHash LSH banding: compare a passage with all earlier ones that share enough min-hashes.

A band is a combination of ``min_shared`` signatures from one passage, so two passages share that
many hashes if and only if they have a band in common. Consecutive passages of a text with the same
band form a *span* (the ``stretches`` column). A span is *open* if its passages have not been
matched to a source yet.

These functions implement the per-batch steps of ``passages``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from bipush.llm.arrays import (
    mark_run_starts,
    find_covered_ranges,
    count_distinct_per_window,
    split_ranges_by_size,
    expand_ranges,
    sizes_to_offsets,
    compute_repeat_gaps,
    sort_with_indices,
    unpack_records,
)
from bipush.llm.compact_windows import BLOCK_WINDOW_DTYPE, Similarity
from bipush.llm.frames import Columns

# Packs a group and a value into one composite key, so that a single sort covers all groups.
_GROUP_STRIDE = 1 << 32
_CHUNK_SIZE = 2048
_BITMAP_BITS = 512
# Groups share an index up to this many spans, so that the index fits in the CPU cache.
_INDEX_SPANS = 1024
# Prevents floating-point rounding from making a filter stricter than the threshold.
_EPSILON = 1e-9


def find_bands(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Return each ``band`` of a block's ``windows`` and its start range, split at ``settled`` bounds."""
    row, window = unpack_records(batch["windows"], BLOCK_WINDOW_DTYPE)
    first, end = (row * _GROUP_STRIDE + window[name] for name in ("first", "end"))
    order = np.argsort(first, kind="stable")
    first, end = first[order], end[order]
    signature = window["signature"][order]
    is_later = window["is_later"][order]

    last_window = np.arange(len(first))
    band = signature
    band_end = end
    all_later = is_later
    for _ in range(similarity.min_shared - 1):
        band_idx, last_window = expand_ranges(
            last_window + 1, np.searchsorted(first, band_end)
        )
        band = band[band_idx] + signature[last_window]
        all_later = all_later[band_idx] & is_later[last_window]
        band_end = np.minimum(band_end[band_idx], end[last_window])

    settled = np.stack(
        find_covered_ranges(*_flatten_ranges(batch["settled"])), 1
    ).ravel()
    segments = (
        np.searchsorted(settled, first[last_window], "right"),
        np.searchsorted(settled, band_end) + 1,
    )
    band_idx, segment = expand_ranges(*segments)
    bounds = np.concatenate([[0], settled, [len(batch) * _GROUP_STRIDE]])
    row, start = np.divmod(
        np.maximum(first[last_window[band_idx]], bounds[segment]), _GROUP_STRIDE
    )
    return {
        **{name: batch[name].take(row) for name in ("doc_id", "version", "block_id")},
        "band": band[band_idx],
        "first": start,
        "end": np.minimum(band_end[band_idx], bounds[segment + 1]) % _GROUP_STRIDE,
        "is_open": all_later[band_idx] & (segment % 2 == 0),
    }


def search_stretches(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    """Match each open passage to a source in its row's ``stretches``, if one exists.

    Spans must be in document order, and open spans have ``block`` and ``first`` set.
    Returns word ranges from ``first_word`` to ``end_word``, trimming any leading and trailing
    words of a passage that are missing from the source.
    """
    spans = batch["stretches"].flatten()
    offsets = sizes_to_offsets(batch["stretches"].value_lengths().to_numpy())
    is_open = spans.field("first").is_valid().to_numpy(zero_copy_only=False)
    match_chunks = [np.empty((4, 0), np.int64)]
    for low, high in split_ranges_by_size(np.diff(offsets), _INDEX_SPANS):
        index = _ShingleIndex(batch["stretches"][low:high], similarity)
        for matches in index.search(
            np.flatnonzero(is_open[offsets[low] : offsets[high]])
        ):
            matches[:2] += offsets[low]
            match_chunks.append(matches)
    query, source, first, end = np.hstack(match_chunks)
    pairs, pair_idx = np.unique(query * _GROUP_STRIDE + source, return_inverse=True)
    first, end = find_covered_ranges(
        pair_idx * _GROUP_STRIDE + first, pair_idx * _GROUP_STRIDE + end
    )
    query, source = np.divmod(pairs[first // _GROUP_STRIDE], _GROUP_STRIDE)
    word_offset = spans.field("first").take(query).to_numpy()
    return {
        **{name: spans.field(name).take(query) for name in ("document", "block")},
        "source": spans.field("document").take(source),
        "first_word": first % _GROUP_STRIDE + word_offset,
        "end_word": end % _GROUP_STRIDE + word_offset,
    }


class _ShingleIndex:
    """Inverted index from each group's shingles to spans, with shingles ranked rarest first.

    Many passages share only a boilerplate sentence, so pairwise comparison is avoided. A similar
    passage must contain one of the query's few rarest shingles, so only those are looked up. This
    prefix filter has no false negatives (Xiao, Wang, Lin and Yu, 2008). Neither does the bitmap
    filter that then prunes most candidates: a bit set only by the query implies a shingle that is
    missing from the candidate.
    """

    def __init__(self, groups: pa.ListArray, similarity: Similarity):
        self._similarity = similarity
        self._length = similarity.passage_shingles
        spans = groups.flatten()
        group = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
        doc_keys = spans.field("holder").to_numpy()
        is_doc_start = (doc_keys != np.roll(doc_keys, 1)) | (group != np.roll(group, 1))
        self._first_of_document = np.maximum.accumulate(
            np.arange(len(group)) * is_doc_start
        )

        self._owner, hashes = unpack_records(
            spans.field("shingles"), np.dtype(np.uint32)
        )
        self._offsets = sizes_to_offsets(np.bincount(self._owner))
        hashes, positions = sort_with_indices(hashes)
        span_ids = self._owner[positions]
        is_new_shingle = mark_run_starts(hashes) | mark_run_starts(group[span_ids])
        shingle_ids = np.cumsum(is_new_shingle) - 1
        counts = np.bincount(shingle_ids)
        self._n_single = np.count_nonzero(counts == 1)
        self._by_rarity = np.argsort(
            counts.astype(np.min_scalar_type(counts.max())), kind="stable"
        )
        frequency_rank = np.empty(len(counts), np.int32)
        frequency_rank[self._by_rarity] = np.arange(len(counts))
        self._shingles = np.empty(len(positions), np.int32)
        self._shingles[positions] = frequency_rank[shingle_ids]
        self._passages = sliding_window_view(self._shingles, self._length)
        self._bitmaps = _bitmaps(self._owner, self._shingles, len(group))

        self._gaps = compute_repeat_gaps(hashes, positions, self._length)
        self._sizes = count_distinct_per_window(self._gaps)
        start_bounds = np.stack(
            [self._offsets[:-1], self._offsets[1:] - self._length + 1], 1
        ).ravel()
        self._least_size = np.minimum.reduceat(np.append(self._sizes, 0), start_bounds)[
            ::2
        ]
        in_earlier_doc = np.empty(len(positions), bool)
        in_earlier_doc[positions] = (
            span_ids[is_new_shingle][shingle_ids] < self._first_of_document[span_ids]
        )
        self._n_known = count_distinct_per_window(self._gaps, in_earlier_doc)

        is_entry = is_new_shingle | mark_run_starts(span_ids)
        shingle_ids = shingle_ids[is_entry]
        span_ids = span_ids[is_entry]
        # Lower bound on the number of distinct shingles in any passage of a span.
        min_distinct = np.maximum(
            self._length - np.diff(self._offsets) + np.bincount(span_ids), 1
        )
        entries = shingle_ids * _GROUP_STRIDE + min_distinct[span_ids]
        order = np.argsort(entries, kind="stable")
        self._entries = entries[order]
        self._entry_owner = span_ids[order]

    def search(self, query_spans: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matches as four-row arrays: query span, source span, first word and end word."""
        length, offsets = self._length, self._offsets
        starts = expand_ranges(
            offsets[query_spans], offsets[query_spans + 1] - length + 1
        )[1]
        min_overlap = self._similarity.threshold * self._sizes[starts] - _EPSILON
        starts = starts[self._n_known[starts] >= min_overlap]
        for i in range(0, len(starts), _CHUNK_SIZE):
            for query, source in self._sources(starts[i : i + _CHUNK_SIZE]):
                is_shared = (
                    self._passages[query, :, None] == self._passages[source, None]
                ).any(2)
                start = query - offsets[self._owner[query]]
                first = start + is_shared.argmax(axis=1)
                end = (
                    start
                    + self._similarity.passage_words
                    - is_shared[:, ::-1].argmax(axis=1)
                )
                yield np.stack([self._owner[query], self._owner[source], first, end])

    def _sources(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe each passage's candidates in growing batches until one matches or none remain."""
        threshold = self._similarity.threshold
        shingles = np.sort(self._passages[starts], axis=1)
        is_distinct = np.diff(shingles, axis=1, prepend=-1) > 0
        size = is_distinct.sum(axis=1, keepdims=True)
        # Upper bound on the overlap with a candidate that has none of the passage's rarer shingles.
        max_overlap = size - is_distinct.cumsum(axis=1) + 1
        is_prefix = is_distinct & (
            max_overlap >= np.ceil(threshold * size - _EPSILON).astype(np.int64)
        )
        passage, column = np.nonzero(is_prefix & (shingles >= self._n_single))
        max_overlap = max_overlap[passage, column]
        max_size = (
            max_overlap / threshold + max_overlap - size[passage, 0] + _EPSILON
        ).astype(np.int64)
        key = self._by_rarity[shingles[passage, column]] * _GROUP_STRIDE
        low, high = np.searchsorted(self._entries, [key, key + max_size + 1])
        query_keys = (
            np.arange(len(starts))[:, None] * _GROUP_STRIDE + shingles
        ).ravel()
        bitmaps = _bitmaps(np.arange(len(starts))[:, None], shingles, len(starts))
        is_matched = np.zeros(len(starts), bool)
        probe_width = 1
        while len(passage):
            probe, entry = expand_ranges(low, np.minimum(low + probe_width, high))
            query = passage[probe]
            candidate = self._entry_owner[entry]
            is_earlier = candidate < self._first_of_document[self._owner[starts[query]]]
            pairs = np.sort((query * _GROUP_STRIDE + candidate)[is_earlier])
            pairs = self._plausible(pairs[mark_run_starts(pairs)], bitmaps, size[:, 0])
            for i in range(0, len(pairs), _CHUNK_SIZE):
                query, source, score = self._similar(
                    pairs[i : i + _CHUNK_SIZE], query_keys, size[:, 0]
                )
                best = np.lexsort((-score, self._owner[source], query))
                best = best[~is_matched[query[best]]]
                best = best[np.diff(query[best], prepend=-1) > 0]
                is_matched[query[best]] = True
                yield starts[query[best]], source[best]
            is_pending = ~is_matched[passage] & (low + probe_width < high)
            passage = passage[is_pending]
            low = low[is_pending] + probe_width
            high = high[is_pending]
            probe_width = min(2 * probe_width, 64)

    def _plausible(
        self, pairs: np.ndarray, bitmaps: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        """Keep the (passage, span) pairs whose bitmaps allow enough overlap to reach the threshold."""
        query, candidate = np.divmod(pairs, _GROUP_STRIDE)
        n_missing = np.bitwise_count(bitmaps[query] & ~self._bitmaps[candidate]).sum(
            1, dtype=np.int64
        )
        min_union = np.maximum(size[query], self._least_size[candidate] + n_missing)
        return pairs[
            size[query] - n_missing + _EPSILON >= self._similarity.threshold * min_union
        ]

    def _similar(
        self, pairs: np.ndarray, query_keys: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify (passage, span) pairs and return each match's query, start and exact Jaccard score."""
        query, candidate = np.divmod(pairs, _GROUP_STRIDE)
        pair_idx, positions = expand_ranges(
            self._offsets[candidate], self._offsets[candidate + 1]
        )
        lookup_keys = query[pair_idx] * _GROUP_STRIDE + self._shingles[positions]
        is_hit = (
            query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
        start_idx = np.flatnonzero(
            positions + self._length <= self._offsets[candidate + 1][pair_idx]
        )
        n_common = count_distinct_per_window(self._gaps[positions], is_hit)[start_idx]
        query = query[pair_idx[start_idx]]
        candidate_start = positions[start_idx]
        score = n_common / (size[query] + self._sizes[candidate_start] - n_common)
        is_similar = score >= self._similarity.threshold
        return query[is_similar], candidate_start[is_similar], score[is_similar]


def _bitmaps(row: np.ndarray, shingles: np.ndarray, n_rows: int) -> np.ndarray:
    bits = np.zeros((n_rows, _BITMAP_BITS), bool)
    bits[row, shingles % _BITMAP_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _flatten_ranges(range_lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    row = range_lists.value_parent_indices().to_numpy().astype(np.int64)
    return tuple(
        row * _GROUP_STRIDE + range_lists.flatten().field(name).to_numpy()
        for name in ("first", "end")
    )
