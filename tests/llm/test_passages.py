import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bipush.llm import Similarity, frames, remove_repeated_passages
from bipush.llm.arrays import (
    count_distinct_per_window,
    compute_repeat_gaps,
    sort_with_indices,
)
from bipush.llm.compact_windows import find_cartesian_nodes, find_windows
from bipush.storage import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
)

PASSAGE = random_text(70, "passage")


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 6))
def test_each_long_enough_range_maps_to_one_window_at_its_minimum(ranks, min_length):
    shifted_ranks = np.array(ranks, np.uint64) << 32
    bounds = np.array([[0], [len(ranks)]])
    windows = find_cartesian_nodes(shifted_ranks, *bounds, min_length).T.tolist()
    for start in range(len(ranks)):
        for end in range(start + min_length, len(ranks) + 1):
            nodes = [
                node
                for left, node, right in windows
                if left <= start <= node < end <= right
            ]
            assert nodes == [min(range(start, end), key=ranks.__getitem__)]


def test_removes_only_the_duplicate_passage_from_later_documents(spark):
    min_length_passage = random_text(50, "fifty")
    short_passage = random_text(44, "too short")
    long_passage = random_text(3000, "long")
    with_insertion = replace_words(PASSAGE, 30).replace(
        PASSAGE.split()[31], "an extra " + PASSAGE.split()[31]
    )
    cases = [
        (f"{PASSAGE} x {min_length_passage} y {short_passage} z {long_passage}", False),
        (PASSAGE.upper().replace(" ", " \n"), True),
        (min_length_passage, True),
        (short_passage, False),
        (replace_words(PASSAGE, 35), True),
        (replace_words(long_passage, *range(60, 2950, 70)), True),
        (
            " ".join(
                word
                for pos, word in enumerate(long_passage.split())
                if pos % 200 != 100
            ),
            True,
        ),
        (replace_words(with_insertion, *range(5, 70, 10)), False),
        (" ".join([random_text(60, "twice")] * 2), False),
    ]
    contexts = [
        (f"é😀 {random_text(9 + 40 * n, n)}", random_text(20, -n - 1))
        for n in range(len(cases))
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), (passage, _) in zip(contexts, cases)
    ]
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    for row, text, (prefix, suffix), (passage, is_removed) in zip(
        rows, texts, contexts, cases
    ):
        assert row.text == (f"{prefix} {suffix}" if is_removed else text)
        assert [text[span.start : span.end] for span in row.spans] == [
            passage
        ] * is_removed
        assert (row.n_removed_words, row.source_ids) == (
            len(passage.split()) * is_removed,
            [0] * is_removed,
        )


def test_removes_all_exact_duplicates_and_no_dissimilar_passages(spark):
    rng = random.Random(1)
    similarity = Similarity(passage_words=16, shingle_words=2)
    phrases = [random_text(rng.randint(3, 9), n) for n in range(14)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 30))) for _ in range(30)]
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), similarity).collect()
    )

    seen, n_exact_words = {}, 0
    for text, row in zip(texts, rows):
        words, exact_positions, similar_positions = text.split(), set(), set()
        passages = [
            tuple(words[start : start + 16]) for start in range(len(words) - 15)
        ]
        shingles_by_passage = {
            passage: set(zip(passage, passage[1:])) for passage in passages
        }
        for start, passage in enumerate(passages):
            shingles = shingles_by_passage[passage]
            if passage in seen:
                exact_positions.update(range(start, start + 16))
            if any(
                len(shingles & other) >= 0.8 * len(shingles | other)
                for other in seen.values()
            ):
                similar_positions.update(range(start - 1, start + 17))
        word_spans = (
            (text[:start].count(" "), text[:end].count(" ")) for start, end in row.spans
        )
        removed_positions = {
            pos for first, last in word_spans for pos in range(first, last + 1)
        }
        assert exact_positions <= removed_positions <= similar_positions
        seen |= shingles_by_passage
        n_exact_words += len(exact_positions)
    assert n_exact_words > 200


def compute_fingerprints(
    text: str, similarity: Similarity
) -> list[tuple[list, set, set]]:
    """Return the ordered shingles, shingle set and MinHash values of each passage."""
    words = text.split()
    n_shingles = similarity.passage_shingles
    shingles = list(
        zip(*(words[offset:] for offset in range(similarity.shingle_words)))
    )
    sequences = (
        shingles[start : start + n_shingles]
        for start in range(len(shingles) - n_shingles + 1)
    )
    fingerprints = [(sequence, set(sequence), set()) for sequence in sequences]
    batch = pa.record_batch({"doc_id": [0], "version": [0], "text": [text]})
    windows = find_windows(similarity, batch)
    for signature, first, end in zip(
        windows["signature"], windows["first"], windows["end"]
    ):
        for _, _, signatures in fingerprints[first:end]:
            signatures.add(signature)
    return fingerprints


def test_removes_chained_near_duplicates_that_share_minhashes_with_the_original(spark):
    originals = [random_text(50, (n, "chain")) for n in range(40)]
    chains = [
        (text, replace_words(text, 15), replace_words(text, 15, 35))
        for text in originals
    ]

    def count_shared_minhashes(*texts: str) -> int:
        return len(
            set.intersection(
                *(compute_fingerprints(text, Similarity())[0][2] for text in texts)
            )
        )

    texts = [
        text
        for chain in chains
        if count_shared_minhashes(*chain) >= 3
        for text in chain
    ]
    source_ids = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "source_ids"
    )
    assert source_ids == [[n - 1] if n % 3 else [] for n in range(len(texts))]
    assert len(texts) > 30


@pytest.mark.parametrize(("min_shared", "tile"), [(2, 2048), (2, 3), (3, 2048)])
def test_removes_all_near_duplicates_with_enough_shared_minhashes(
    spark, monkeypatch, min_shared, tile
):
    monkeypatch.setattr("bipush.llm.passages._TILE_STRETCHES", tile, raising=False)
    rng = random.Random(2)
    similarity = Similarity(16, 2, min_shared=min_shared)
    phrases = [random_text(rng.randint(1, 9), n) for n in range(10)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(16, 40))) for _ in range(20)]
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), similarity).collect()
    )

    seen = []
    for text, row in zip(texts, rows):
        word_spans = (
            (text[:start].count(" "), text[:end].count(" ")) for start, end in row.spans
        )
        removed_positions = {
            pos for first, last in word_spans for pos in range(first, last + 1)
        }
        fingerprints = compute_fingerprints(text, similarity)
        removable_positions = set()
        for start, (sequence, shingles, hashes) in enumerate(fingerprints):
            near_duplicates = [
                prev
                for prev in seen
                if len(shingles & prev[1]) / len(shingles | prev[1]) >= 0.8
            ]
            sources = [
                prev_shingles
                for _, prev_shingles, prev_hashes in near_duplicates
                if len(hashes & prev_hashes) >= min_shared
            ]
            overlaps = [
                [
                    pos
                    for pos, shingle in enumerate(sequence, start)
                    if shingle in source
                ]
                for source in sources
            ]
            assert not overlaps or any(
                removed_positions.issuperset(range(overlap[0], overlap[-1] + 2))
                for overlap in overlaps
            )
            removable_positions.update(
                range(start - 1, start + 17) if near_duplicates else ()
            )
        assert removed_positions <= removable_positions
        seen += fingerprints


def test_overlapping_spans_are_materialized_without_shingles(spark, monkeypatch):
    materialized_sizes = []

    def materialize_and_record_size(frame, folder):
        table = materialize(frame, folder)
        files = [Path(uri.removeprefix("file:")) for uri in table.inputFiles()]
        materialized_sizes.append(sum(file.stat().st_size for file in files))
        return table

    monkeypatch.setattr(frames, "materialize", materialize_and_record_size)
    # With every 25th word replaced, passages share many MinHashes but stay below the similarity threshold.
    originals = [random_text(2000, (n, "original")) for n in range(60)]
    texts = originals + [replace_words(text, *range(0, 2000, 25)) for text in originals]
    deduplicated_df = remove_repeated_passages(
        documents(spark, texts), Similarity(threshold=0.9, hashes=6)
    )
    assert collect_by_doc_id(deduplicated_df, "text") == texts
    assert max(materialized_sizes) < 1.5 * sum(map(len, texts))


def test_multi_pass_search_matches_single_pass(spark, monkeypatch):
    originals = [random_text(50, (n, "chain")) for n in range(40)]
    texts = [
        replace_words(text, *positions)
        for text in originals
        for positions in ((), (15,), (15, 35))
    ]
    single_pass_rows = sorted(
        remove_repeated_passages(documents(spark, texts)).collect()
    )
    monkeypatch.setattr("bipush.llm.passages._PASS_STRETCHES", 1)
    monkeypatch.setattr("bipush.llm.passages._PASS_STRETCHES_PER_BLOCK", 1)
    assert (
        sorted(remove_repeated_passages(documents(spark, texts)).collect())
        == single_pass_rows
    )
    assert (
        sum(row.source_ids == [row.doc_id - 1] for row in single_pass_rows[2::3]) > 30
    )


def test_result_is_independent_of_partitioning_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [f"{random_text(5, n)} {PASSAGE}" for n in range(9)]
        + [random_text(90, "alone")],
    )
    repartitioned_df = (
        docs.union(docs).repartition(5).sortWithinPartitions("doc_id", ascending=False)
    )
    rows = sorted(remove_repeated_passages(repartitioned_df).collect())
    assert rows[::2] == rows[1::2]
    actual = [(row.n_removed_words, row.source_ids) for row in rows[::2]]
    assert actual == [(0, []), *[(70, [0])] * 8, (0, [])]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=30), st.integers(1, 6))
def test_distinct_count_is_exact_for_every_sliding_window(values, window_size):
    array = np.array(values, np.uint32)
    gaps = compute_repeat_gaps(*sort_with_indices(array), window_size)
    windows = [set(values[start : start + window_size]) for start in range(len(values))]
    assert count_distinct_per_window(gaps).tolist() == [
        len(window) for window in windows
    ]
    assert count_distinct_per_window(gaps, array < 3).tolist() == [
        len(window & {0, 1, 2}) for window in windows
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    texts = [f"{random_text(5, n)} {PASSAGE}" for n in range(300)] + [
        "la " * 5000,
        "la " * 3000,
    ]
    deduplicated_texts = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "text"
    )
    assert deduplicated_texts == [
        texts[0],
        *(random_text(5, n) for n in range(1, 300)),
        texts[300],
        "",
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_passage_deduplication_returns_all_edge_case_rows(spark, id_type):
    docs = make_edge_case_documents(spark, PASSAGE)
    deduplicated_df = remove_repeated_passages(
        docs.withColumn("doc_id", docs.doc_id.cast(id_type))
    )
    assert deduplicated_df.columns == [
        *docs.columns,
        "spans",
        "n_removed_words",
        "source_ids",
    ]
    unique_texts = [random_text(60, "same id"), random_text(30_000, "long")]
    assert collect_by_doc_id(deduplicated_df, "text") == [
        PASSAGE,
        None,
        "",
        " \n\t",
        "",
        "",
        *unique_texts,
    ]
