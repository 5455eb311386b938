import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bipush.llm import SimHash, drop_near_duplicates, find_near_duplicates, golay
from bipush.llm.components import connected_components
from bipush.llm.frames import store
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
)


def reference_fingerprint(words: list[str]) -> int:
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(labels)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("text", "words"),
    [
        (" \t\n", []),
        ("One", ["one"]),
        ("ÄB\x0bC", ["Äb", "c"]),
        ("a\xa0b \x1c c\r\nd a a a a", ["a\xa0b", "\x1c", "c", "d", *"aaaa"]),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, words):
    assert SimHash().fingerprint(text) % 2**64 == reference_fingerprint(words)


def test_bit_counts_do_not_overflow_on_long_text():
    assert SimHash().fingerprint("a " * 200_000) == SimHash().fingerprint("a a a")


def test_words_one_bit_apart_share_a_codeword():
    words = np.random.default_rng(0).integers(0, 1 << golay.WORD_BITS, 20_000)
    nearest = golay.find_nearby_codewords(words)[:, :1]
    for bit in range(golay.WORD_BITS):
        assert (
            (golay.find_nearby_codewords(words ^ 1 << bit) == nearest).any(axis=1).all()
        )


@pytest.mark.parametrize(
    "simhash", [SimHash(), SimHash(exact_blocks=2), SimHash(max_distance=5)]
)
def test_fingerprints_within_max_distance_share_a_bucket_key(simhash):
    rng = random.Random(0)
    base_fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), simhash.max_distance))
        for _ in base_fingerprints
    ]
    pairs = np.array(
        [(base, base ^ mask) for base, mask in zip(base_fingerprints, flip_masks)],
        np.uint64,
    )
    nearest_keys = defaultdict(set)
    nearby_keys = defaultdict(set)
    columns = simhash.keys(pairs.ravel().view(np.int64)).values()
    for key, fingerprint, is_nearest in zip(*(column.tolist() for column in columns)):
        nearby_keys[fingerprint].add(key)
        nearest_keys[fingerprint] |= {key} if is_nearest else set()
    assert all(
        nearest_keys[left] & nearby_keys[right]
        for left, right in pairs.view(np.int64).tolist()
    )


@pytest.mark.parametrize("tile_size", [4096, 5])
def test_components_match_brute_force_comparison(spark, tile_size):
    rng = random.Random(0)
    texts = [random_text(150, n) for n in range(5)]
    for _ in range(150):
        texts.append(
            replace_words(rng.choice(texts), *rng.sample(range(150), rng.randint(0, 2)))
        )
    fingerprints = [reference_fingerprint(text.split()) for text in texts]
    components = reference_components(fingerprints, 3)
    result_df = find_near_duplicates(
        documents(spark, texts), SimHash(tile_size=tile_size)
    )
    hex_fingerprints = (f"{fingerprint:016x}" for fingerprint in fingerprints)
    assert sorted(collect_tuples(result_df)) == list(
        zip(range(len(texts)), hex_fingerprints, components)
    )
    assert 10 < len(set(components)) < len(set(fingerprints)) - 20


def test_long_chains_across_partitions_each_form_one_component(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges_df = (
        spark.range(200)
        .selectExpr("hash(id)::bigint", "hash(id + 2)::bigint")
        .repartition(8)
    )
    nodes = [
        node for (node,) in collect_tuples(spark.range(202).selectExpr("hash(id)"))
    ]
    expected = {
        (node, min(chain)) for chain in (nodes[::2], nodes[1::2]) for node in chain
    }
    roots_df = connected_components(edges_df, store, edges_per_task=20)
    assert sorted(collect_tuples(roots_df)) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, random_text(30, 0))
    assert collect_by_doc_id(find_near_duplicates(docs_df), "component_id") == [
        4,
        1,
        1,
        1,
        4,
        4,
        4,
        5,
    ]
    deduplicated_df = drop_near_duplicates(docs_df.filter("doc_id IS NOT NULL"))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 4, 5]
