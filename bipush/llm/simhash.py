"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

The pigeonhole principle is used twice. If two fingerprints differ in at most 3 bits, one of their
four 16-bit blocks is equal. The other 48 bits hold two 23-bit segments, and one of these differs
in at most one bit, so it decodes to a common Golay codeword. A join key combines an exact-match
block with a nearby codeword's index. Candidates that share a key are verified by Hamming
distance, and no pair within the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bipush.llm import golay
from bipush.llm.arrays import split_ascii_words, splitmix64, hash_shingles
from bipush.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from bipush.llm.frames import (
    Columns,
    Store,
    document_key,
    map_batches,
    map_texts,
    pack_row,
    build_schema,
    store,
    unpack_row,
    workspace,
)
from bipush.operators.lookups import as_lookup

_ROW_BATCH_SIZE = 128
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        exact_blocks: Number of exact-match blocks per key. The default gives about 42 keys of 28
            bits per fingerprint. Use 2 above a billion documents: about twice as many keys, of
            37 bits, with far fewer random collisions. The result is the same.
        tile_size: Keys with more fingerprints than this are split into tiles that can be
            processed in parallel.
    """

    shingle_words: int = 3
    max_distance: int = 3
    exact_blocks: int = 1
    tile_size: int = 4096

    def fingerprint(self, text: str) -> int:
        """Return the bitwise strict majority of the shingle hashes as a signed 64-bit integer.

        A text shorter than a shingle counts as one shingle. A text with no words returns 0.
        """
        words = split_ascii_words(text)
        hashes = hash_shingles(words, max(min(self.shingle_words, len(words)), 1))
        bit_counts = np.zeros(64, np.int64)
        for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    def keys(self, fingerprints: np.ndarray) -> Columns:
        """Return a row per ``fingerprint`` and join ``key``, flagging the ``nearest`` codewords."""
        keys, row_indices, ranks = [], [], []
        for table_id, (exact_bits, segment) in enumerate(
            self._segments(fingerprints.view(np.uint64))
        ):
            codewords = golay.find_nearby_codewords(segment.view(np.int64))
            row_idx, rank = np.nonzero(codewords != golay.NO_CODEWORD)
            keys.append(
                splitmix64(exact_bits, table_id).view(np.int64)[row_idx]
                ^ codewords[row_idx, rank]
            )
            row_indices.append(row_idx)
            ranks.append(rank)
        return {
            "key": np.concatenate(keys),
            "fingerprint": fingerprints[np.concatenate(row_indices)],
            "nearest": np.concatenate(ranks) == 0,
        }

    def _segments(self, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each combination of exact-match blocks with each segment of the remaining bits."""
        n_blocks = self.max_distance + self.exact_blocks
        n_segments = self.max_distance // 2 + 1
        blocks = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))
        for selected in combinations(blocks, self.exact_blocks):
            remaining = [block for block in blocks if block not in selected]
            width = min(
                sum(end - start for start, end in remaining) // n_segments,
                golay.WORD_BITS,
            )
            exact_bits = _extract_bit_fields(bits, selected)
            remaining_bits = _extract_bit_fields(bits, remaining)
            for segment in range(n_segments):
                yield exact_bits, _extract_bit_fields(
                    remaining_bits, [(segment * width, (segment + 1) * width)]
                )


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Cluster documents whose fingerprints match, directly or transitively.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits, and
    ``component_id``, the smallest id in the cluster (null only if all its ids are null). Null and
    empty texts have fingerprint 0 and are matched normally. Fingerprints are deduplicated before
    the join, so exact duplicates add no comparisons. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    clustered_df = _cluster_documents(docs, simhash)
    component_ids_df = as_lookup(
        clustered_df.groupBy("group").agg(
            F.min("document.doc_id").alias("component_id")
        )
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clustered_df.join(component_ids_df, "group").select(
        "document.doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, with all columns unchanged.

    Keeps the row with the smallest id (nulls first), once even if that row is duplicated.
    """
    canonical_df = (
        _cluster_documents(docs, simhash)
        .groupBy("group")
        .agg(F.min("document").alias("document"))
    )
    packed_df = docs.select(pack_row(docs.columns), document_key().alias("document"))
    return unpack_row(
        packed_df.join(canonical_df, "document", "left_semi").dropDuplicates(
            ["document"]
        )
    )


def _cluster_documents(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``document``, ``fingerprint`` and ``group``, the cluster's smallest fingerprint."""

    def compute_fingerprints(texts: list[str]) -> Columns:
        return {"fingerprint": list(map(simhash.fingerprint, texts))}

    texts_df = docs.select(document_key().alias("document"), "text")
    with workspace(docs.sparkSession, "simhash") as materialize:
        hashed_df = materialize(
            map_texts(
                texts_df, compute_fingerprints, "fingerprint bigint", ["document"]
            )
        )
        edges_df = _build_similarity_edges(
            hashed_df.select("fingerprint").distinct(), simhash, materialize
        )
        roots_df = connected_components(edges_df, materialize).toDF(
            "fingerprint", "root"
        )
        cluster_id = coalesce("root", "fingerprint").alias("group")
        joined_df = hashed_df.join(roots_df, "fingerprint", "left")
        return store(joined_df.select("document", "fingerprint", cluster_id))


def _build_similarity_edges(
    fingerprints_df: DataFrame, simhash: SimHash, materialize: Store
) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance``."""

    def generate_keys(batch: pa.RecordBatch) -> Columns:
        return simhash.keys(batch["fingerprint"].to_numpy())

    # Each fingerprint expands to dozens of rows, which Spark can't know when coalescing partitions.
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    schema = build_schema("key bigint, fingerprint bigint, nearest boolean")
    repartitioned_df = fingerprints_df.repartition(
        n_partitions, xxhash64("fingerprint")
    )
    keys_df = materialize(map_batches(repartitioned_df, generate_keys, schema))
    candidate_keys_df = (
        keys_df.groupBy("key")
        .agg(count("*").alias("size"), F.max("nearest").alias("has_nearest"))
        .filter((col("size") > 1) & col("has_nearest"))
        .select("key", ceil(col("size") / simhash.tile_size).alias("n_parts"))
    )
    # A tile pairs two hash buckets of a key's fingerprints, so every pair appears in some tile.
    bucket = pmod(xxhash64("fingerprint"), "n_parts")
    tiles_df = (
        keys_df.join(as_lookup(candidate_keys_df), "key")
        .withColumn("partner", explode(sequence(lit(0), col("n_parts") - 1)))
        .groupBy("key", least(bucket, "partner"), greatest(bucket, "partner"))
        .agg(
            collect_list(when(col("nearest"), col("fingerprint"))).alias("nearest"),
            collect_list("fingerprint").alias("nearby"),
        )
    )
    verify_candidates = partial(_find_spanning_edges, simhash.max_distance)
    return tiles_df.select("nearest", "nearby").mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _find_spanning_edges(
    max_distance: int, tile_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matching_pairs() -> Iterator[np.ndarray]:
        for batch in tile_batches:
            for tile in zip(batch["nearest"], batch["nearby"]):
                nearest, nearby = (side.values.to_numpy() for side in tile)
                for offset in range(0, len(nearest), _ROW_BATCH_SIZE):
                    diff_bits = (
                        nearest[offset : offset + _ROW_BATCH_SIZE, None] ^ nearby
                    )
                    left, right = np.nonzero(
                        np.bitwise_count(diff_bits.view("u8")) <= max_distance
                    )
                    yield np.array([nearest[offset + left], nearby[right]])

    return contract_edges(iter_matching_pairs())


def _extract_bit_fields(
    bits: np.ndarray, bit_ranges: list[tuple[int, int]]
) -> np.ndarray:
    """Extract and concatenate the given half-open bit ranges."""
    packed = np.zeros_like(bits)
    for start, end in bit_ranges:
        packed = packed << (end - start) | (bits >> start) & ((1 << (end - start)) - 1)
    return packed
