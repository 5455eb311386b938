"""Approximate passage matching within an edit budget, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, on at most k + 1 adjacent diagonals. Counting the
shared q-grams in overlapping bands of diagonals therefore has no false negatives, and only the
few bands that reach the threshold have to be aligned (Rasmussen, Stoye and Myers, 2006).

An item's passages overlap, but its q-grams are indexed once. Hits per band are counted for the
whole item first, then for each run of consecutive passages only where that count is high enough.
A run's passages are aligned only if the substring common to all of them is within the budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from bipush.llm.arrays import (
    find_covered_ranges,
    split_ranges_by_size,
    expand_ranges,
    sizes_to_offsets,
)

_SPACE = ord(" ")
_TEXT_SEPARATOR = 0
_HITS_AT_ONCE = 1 << 18
_BAND_BATCH_SIZE = 4096
_ROW_BATCH_SIZE = 8


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for matching a benchmark item in a text.

    Attributes:
        error_rate: The edits allowed per character of a passage.
        passage_chars: The length at which a quote from anywhere in an item counts as a leak.
            Every substring of this length is a passage with its full edit budget available. Items
            are also split evenly into passages shorter than twice this length: if a whole item
            matches within the error rate, at least one of those passages does too.
        min_chars: The minimum item length. Shorter items, such as "Yes", are not evidence of a
            leak and are skipped.
        q: The length of the q-grams.
    """

    error_rate: float = 0.1
    passage_chars: int = 100
    min_chars: int = 32
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(
            min(self.min_chars, self.passage_chars), 2 * self.passage_chars
        )
        if self.shared_qgrams(lengths).min() < 1:
            raise ValueError("a match need not share any q-gram; lower q or error_rate")

    def edits(self, length: np.ndarray) -> np.ndarray:
        return (length * self.error_rate + 1e-9).astype(np.int64)

    def shared_qgrams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edits(length) + 1)


class Match(NamedTuple):
    """A text span that matches an item. ``edits`` is the edit distance of its closest passage.

    ``start`` and ``end`` are code point offsets into the original text.
    """

    text_no: int
    item_no: int
    start: int
    end: int
    edits: int


class PassageIndex:
    """A q-gram index over items, with passages grouped into runs of consecutive start offsets."""

    def __init__(self, items: Sequence[str], tolerance: Tolerance):
        self._q = tolerance.q
        self._codes, item_starts, item_sizes = _prepare_search_items(items, tolerance)
        runs = _split_passage_runs(item_starts, item_sizes, tolerance)
        self._item, self._first, self._length, self._n_starts = runs
        self._extent = self._length + self._n_starts - 1
        self._budget = tolerance.edits(self._length)
        self._needed = tolerance.shared_qgrams(self._length)
        self._needed_of_item = np.full(len(items), self._needed.max(initial=0))
        np.minimum.at(self._needed_of_item, self._item, self._needed)
        # A band is two adjacent strips of diagonals, so it overlaps the next by one strip.
        self._strip = int(self._budget.max(initial=0)) + 1
        self._reach = int(self._extent.max(initial=0)) + self._strip

        item_idx, positions = expand_ranges(
            item_starts, item_starts + item_sizes - self._q + 1
        )
        self._bits = min(len(positions).bit_length() + 4, 24)
        slots = self._slots(self._codes)[positions]
        order = np.argsort(slots, kind="stable")
        self._entry_item = item_idx[order]
        self._entry_position = positions[order]
        slot_sizes = np.bincount(slots, minlength=1 << self._bits)
        self._slot_entries = sizes_to_offsets(slot_sizes).astype(np.int32)
        self._is_used = slot_sizes > 0

    def search(self, texts: Sequence[str]) -> list[Match]:
        """Find all passage matches, merging overlapping or adjacent matches of the same item."""
        codes, source_positions, offsets = _normalize_texts(texts, gap=self._strip)
        matches = []
        for run, _, edits, start, end in self._occurrences(codes):
            match_positions = source_positions[start:end][
                codes[start:end] != _TEXT_SEPARATOR
            ]
            text_no = int(np.searchsorted(offsets, match_positions[0], "right")) - 1
            first, last = (match_positions[[0, -1]] - offsets[text_no]).tolist()
            matches.append(Match(text_no, int(self._item[run]), first, last + 1, edits))
        return _merge_matches(matches)

    def _occurrences(self, codes: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Return (run, offset, edits, start, end) tuples, keeping a passage's best overlapping match."""
        runs, diagonals = self._filter(codes)
        last_offsets = self._n_starts[runs] - 1
        candidates = self._within_budget(
            codes, runs, diagonals, last_offsets, self._length[runs] - last_offsets
        )[0]
        band_idx, offsets = expand_ranges(
            np.zeros_like(candidates), self._n_starts[runs[candidates]]
        )
        runs = runs[candidates[band_idx]]
        diagonals = diagonals[candidates[band_idx]]
        matched_idx, *alignments = self._within_budget(
            codes, runs, diagonals, offsets, self._length[runs]
        )
        rows = np.stack([runs[matched_idx], offsets[matched_idx], *alignments], 1)
        matches = []
        for run, offset, edits, start, end in rows[
            np.lexsort((rows[:, 1], rows[:, 0]))
        ].tolist():
            if (
                matches
                and matches[-1][:2] == (run, offset)
                and start + self._strip < matches[-1][4]
            ):
                matches[-1] = min(matches[-1], (run, offset, edits, start, end))
            else:
                matches.append((run, offset, edits, start, end))
        return matches

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add hits, so the filter stays lossless."""
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for shift in range(self._q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._bits)

    def _filter(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the run and first diagonal of every band with enough shared q-grams."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used.take(slots))
        entry_starts = self._slot_entries[slots[positions]]
        entry_ends = self._slot_entries[slots[positions] + 1]
        n_strips = (len(codes) + len(self._codes)) // self._strip + 2
        bands = [np.empty(0, np.int64)]
        for low, high in split_ranges_by_size(entry_ends - entry_starts, _HITS_AT_ONCE):
            # Chunks overlap by the maximum match length, so every match fits entirely in one chunk.
            high = np.searchsorted(positions, positions[high - 1] + self._reach)
            hit_idx, entry_idx = expand_ranges(
                entry_starts[low:high], entry_ends[low:high]
            )
            indexed_positions = self._entry_position[entry_idx]
            hit_strips = (
                (positions[low:high] + len(self._codes))[hit_idx] - indexed_positions
            ) // self._strip
            item_strips = self._entry_item[entry_idx] * n_strips + hit_strips
            item_bands = _find_candidate_bands(
                item_strips, self._needed_of_item, n_strips
            )
            kept_idx = np.flatnonzero(_within_bands(item_strips, item_bands))
            qgram_idx, run_idx = self._runs_with(indexed_positions[kept_idx])
            bands.append(
                _find_candidate_bands(
                    run_idx * n_strips + hit_strips[kept_idx[qgram_idx]],
                    self._needed,
                    n_strips,
                )
            )
        runs, strips = np.divmod(np.unique(np.concatenate(bands)), n_strips)
        return runs, strips * self._strip - len(self._codes) + self._first[runs]

    def _runs_with(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each q-gram, by its index in ``positions``, with every run that contains it."""
        run_bounds = np.searchsorted(
            self._first, [positions - self._reach, positions], "right"
        )
        qgram_idx, run_idx = expand_ranges(*run_bounds)
        is_contained = (
            positions[qgram_idx] + self._q
            <= self._first[run_idx] + self._extent[run_idx]
        )
        return qgram_idx[is_contained], run_idx[is_contained]

    def _within_budget(self, codes: np.ndarray, *align_args: np.ndarray) -> np.ndarray:
        """Run ``_align`` over ``align_args`` in batches to bound memory usage."""
        results = [np.empty((4, 0), np.int64)]
        for start in range(0, len(align_args[0]), _BAND_BATCH_SIZE):
            results.append(
                self._align(
                    codes,
                    *(arg[start : start + _BAND_BATCH_SIZE] for arg in align_args),
                )
            )
            results[-1][0] += start
        return np.hstack(results)

    def _align(
        self,
        codes: np.ndarray,
        runs: np.ndarray,
        diagonals: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align a substring of each run within its band, widened by the edit budget on each side.

        Returns the index, edit distance, start and end of each alignment within budget. A cell
        encodes ``edits * width + start_diagonal``, so a single minimum yields both values. Edit
        distance never decreases between rows, so a band is pruned once all its cells exceed the
        budget.
        """
        width = 4 * self._strip
        budget = self._budget[runs]
        pattern_starts = self._first[runs] + offsets
        band_starts = diagonals + offsets - self._strip
        cutoff = (budget + 1) * width
        columns = np.arange(width, dtype=np.int32)
        cells = np.tile(columns, (len(runs), 1))
        gap_costs = columns * width
        final_cells = cells + cutoff[:, None]
        active = np.arange(len(runs))
        for row_start in range(0, lengths.max(), _ROW_BATCH_SIZE):
            text_offsets = row_start + np.arange(_ROW_BATCH_SIZE + width)
            text = codes.take(band_starts[active, None] + text_offsets, mode="clip")
            pattern_positions = pattern_starts[active] + row_start
            remaining_rows = lengths[active] - row_start
            for row in range(min(_ROW_BATCH_SIZE, remaining_rows.max(initial=0))):
                pattern_chars = self._codes.take(pattern_positions + row, mode="clip")[
                    :, None
                ]
                next_cells = cells + (
                    text[:, row : row + width] != pattern_chars
                ) * np.int32(width)
                np.minimum(
                    next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1]
                )
                cells = (
                    np.minimum.accumulate(next_cells - gap_costs, axis=1) + gap_costs
                )
                is_done = remaining_rows == row + 1
                final_cells[active[is_done]] = cells[is_done]
            still_active = (remaining_rows > _ROW_BATCH_SIZE) & (
                cells.min(axis=1) < cutoff[active]
            )
            active = active[still_active]
            cells = cells[still_active]
        edits, start_diagonal = np.divmod(final_cells.min(axis=1), width)
        start = np.maximum(band_starts + start_diagonal, 0)
        end = band_starts + lengths + final_cells.argmin(axis=1)
        return np.stack([np.arange(len(runs)), edits, start, end])[:, edits <= budget]


def _find_candidate_bands(
    hits: np.ndarray, min_hits: np.ndarray, n_strips: int
) -> np.ndarray:
    """Return the first strip of each band reaching ``min_hits``, given ``n_strips`` per item or run."""
    strips, counts = np.unique(hits, return_counts=True)
    counts[:-1] += np.where(np.diff(strips) == 1, counts[1:], 0)
    return strips[counts >= min_hits[strips // n_strips]]


def _within_bands(strips: np.ndarray, bands: np.ndarray) -> np.ndarray:
    boundaries = np.stack(find_covered_ranges(bands, bands + 2), 1).ravel()
    return np.searchsorted(boundaries, strips, "right") % 2 == 1


def _merge_matches(matches: list[Match]) -> list[Match]:
    merged = []
    for match in sorted(matches):
        if merged and merged[-1][:2] == match[:2] and match.start <= merged[-1].end:
            last = merged.pop()
            match = last._replace(
                end=max(last.end, match.end), edits=min(last.edits, match.edits)
            )
        merged.append(match)
    return merged


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and maps non-alphanumerics to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    chars = map(chr, range(0x20000))
    table[:0x20000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE for char in chars
    ]
    return table


def _normalize_texts(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts into one array of case-folded code points, collapsing repeated spaces.

    Each text is surrounded by ``gap`` separators. Also returns each code point's source position
    and each text's start offset, both relative to the concatenation before spaces are collapsed.
    """
    joined = (" " * gap).join(["", *texts, ""])
    codes = _build_folding_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    gap_starts = sizes_to_offsets([len(text) + gap for text in texts])
    codes[expand_ranges(gap_starts, gap_starts + gap)[1]] = _TEXT_SEPARATOR
    is_space = codes == _SPACE
    source_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    return codes[source_positions], source_positions, gap_starts + gap


def _prepare_search_items(
    items: Sequence[str], tolerance: Tolerance
) -> tuple[np.ndarray, ...]:
    """Return the normalized code points and each item's start and size (0 if it is too short)."""
    codes, source_positions, offsets = _normalize_texts(items, gap=1)
    boundaries = np.searchsorted(source_positions, offsets)
    starts, ends = boundaries[:-1], boundaries[1:] - 1
    starts = starts + (codes[starts] == _SPACE)
    ends = ends - (codes[ends - 1] == _SPACE)
    return (
        codes,
        starts,
        np.where(ends - starts >= tolerance.min_chars, ends - starts, 0),
    )


def _split_passage_runs(
    first: np.ndarray, size: np.ndarray, tolerance: Tolerance
) -> np.ndarray:
    """Return the sorted runs as four rows: item, first start, passage length and number of starts."""
    passage_chars = tolerance.passage_chars
    n_runs = np.maximum(size // passage_chars, 1) * (size > 0)
    item_idx, run_idx = expand_ranges(np.zeros_like(n_runs), n_runs)
    start, stop = (
        size[item_idx] * boundary // n_runs[item_idx]
        for boundary in (run_idx, run_idx + 1)
    )
    disjoint_runs = np.stack(
        [item_idx, first[item_idx] + start, stop - start, np.ones_like(item_idx)]
    )

    step = passage_chars // 3 + 1
    n_runs = ((size - passage_chars) // step + 1) * (size > passage_chars)
    item_idx, run_idx = expand_ranges(np.zeros_like(n_runs), n_runs)
    start = run_idx * step
    n_starts = np.minimum(step, size[item_idx] - passage_chars + 1 - start)
    sliding_runs = np.stack(
        [
            item_idx,
            first[item_idx] + start,
            np.full_like(item_idx, passage_chars),
            n_starts,
        ]
    )
    return np.ascontiguousarray(
        np.unique(np.hstack([disjoint_runs, sliding_runs]), axis=1)
    )
