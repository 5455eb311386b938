"""Substring deduplication: remove passages that already occur in an earlier document.

1. Convert each text to compact windows for several min-hashes. Drop windows whose signature occurs
   in no other document, and link the rest to the first document with that signature.
2. Run an interval join across the hashes to find passages where enough windows link to the same
   source. A passage shared by a million documents yields a million candidates, not all pairs.
3. Verify each candidate against its source by exact Jaccard similarity.
4. An exact duplicate can get past those steps if each of its signatures first occurs in some other
   text. Compare the unresolved passages by content, so that no exact duplicate is missed.
5. A near-duplicate can get past them too. Compare the remaining passages, now one per set of
   identical passages, with all distinct earlier passages that share enough signatures. Large
   groups are split into tiles.

Only hashes are passed between these steps. Frequent signatures are pre-aggregated before each
shuffle. The spans in step 5 overlap heavily, so they are stored as positions and joined to their
shingles only for the shuffle that feeds the search.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField

from bipush.llm.arrays import find_covered_ranges
from bipush.llm.bands import find_bands, search_stretches
from bipush.llm.compact_windows import (
    BLOCK_STARTS,
    SHINGLE_BYTES,
    Similarity,
    gather_windows,
    join_windows,
    numbered_windows,
    verify_candidates,
)
from bipush.llm.frames import (
    Columns,
    Store,
    document_key,
    map_batches,
    pack_row_without_text,
    build_schema,
    store,
    unpack_row,
    sanitize_text,
    workspace,
)
from bipush.llm.origins import map_shared_rows
from bipush.operators.lookups import as_lookup

_KEY = ("doc_id", "version")
# Each bucket compares the hashes of this many bytes of text.
_BUCKET_BYTES = 1 << 23
_VERIFY_BYTES = 1 << 17
_TILE_STRETCHES = 2048
# Spans shuffled per search pass: the per-block budget or the fixed budget, whichever is larger.
_PASS_STRETCHES_PER_BLOCK = 12
_PASS_STRETCHES = 1 << 20


def remove_repeated_passages(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared with A to Z lowercased. The earliest document
    keeps its passage, and duplicates within a single document are not removed.

    Returns every input row with its cleaned ``text``, the removed ``spans`` (``start`` and
    ``end`` as code point offsets into the original text), ``n_removed_words``, and the
    ``source_ids`` of the documents those passages came from. These overwrite existing columns of
    the same name. Null, empty and short texts are unchanged. A null id sorts first, duplicate rows
    are treated as one document and get the same result, and empty input produces empty output.
    """
    with workspace(docs.sparkSession, "passages") as materialize:
        duplicates = store(_find_duplicates_by_document(docs, similarity, materialize))
    joined = docs.select(
        pack_row_without_text(docs),
        make_valid_utf8("text").alias("text"),
        document_key().alias("document"),
    ).join(duplicates, "document", "left")
    joined = joined.withColumn("source_ids", coalesce("source_ids", array())).drop(
        "document"
    )
    schema = build_schema(
        joined.schema["row"],
        "text string, spans array<struct<start bigint, end bigint>>, n_removed_words bigint",
        joined.schema["source_ids"],
    )
    remove_ranges = partial(_remove_word_ranges_batch, similarity.shingle_words - 1)
    return unpack_row(
        map_batches(joined, remove_ranges, schema, "text"), *schema.names[1:]
    )


def _find_duplicates_by_document(
    docs: DataFrame, similarity: Similarity, materialize: Store
) -> DataFrame:
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    n_buckets = _estimate_bucket_count(docs)
    with workspace(docs.sparkSession, "shared") as materialize_temp:
        windows = materialize_temp(_find_shared_windows(texts, similarity, n_buckets))
        blocks = materialize(_build_blocks(texts, windows, similarity))
    similar_matches = materialize(_find_similar_passages(blocks, similarity))
    exact_matches = materialize(
        _find_exact_duplicate_passages(blocks, similar_matches, similarity, n_buckets)
    )
    resolved = similar_matches.select("document", "block", "first", "end").union(
        exact_matches.select("document", "block", "first_word", col("first_word") + 1)
    )
    with workspace(docs.sparkSession, "bands") as materialize_temp:
        candidate_spans = materialize_temp(
            _find_candidate_spans(blocks, resolved, similarity, n_buckets)
        )
        spans = materialize(_deduplicate_spans(blocks, candidate_spans, similarity))
    modified_matches = _find_modified_passages(blocks, spans, similarity, materialize)
    offset = col("block") * BLOCK_STARTS
    word_range = array(offset + col("first_word"), offset + col("end_word"))
    return (
        similar_matches.select(exact_matches.columns)
        .union(exact_matches)
        .union(modified_matches)
        .groupBy("document")
        .agg(
            collect_set(word_range).alias("words"),
            sort_array(collect_set("source.doc_id")).alias("source_ids"),
        )
    )


def _estimate_bucket_count(docs: DataFrame) -> int:
    """Choose enough hash buckets that each fits in memory and every partition receives some."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_bytes // _BUCKET_BYTES, 4 * n_partitions)


def _find_shared_windows(
    texts: DataFrame, similarity: Similarity, n_buckets: int
) -> DataFrame:
    """Return, per ``document``, the ``windows`` whose signature also occurs in another document.

    Duplicate input rows may produce multiple output rows, all with the same windows.
    """
    document_field = texts.schema["document"]
    sources_field = StructField("sources", ArrayType(document_field.dataType))
    sorted_texts = texts.select("document.*", "text").sortWithinPartitions(*_KEY)
    return map_shared_rows(
        sorted_texts.withColumn("text_no", monotonically_increasing_id()),
        partial(numbered_windows, similarity),
        "signature bigint, text_no bigint, centre int, first int, end int",
        partial(gather_windows, similarity),
        build_schema(document_field, "windows binary", sources_field),
        sized_by="text",
        n_buckets=n_buckets,
        origin=[*_KEY, "centre"],
    )


def _build_blocks(
    texts: DataFrame, windows: DataFrame, similarity: Similarity
) -> DataFrame:
    key_type = texts.schema["document"].dataType.simpleString()
    candidate_ddl = f"source {key_type}, first int, n_starts int, source_block int, source_first int"
    schema = build_schema(
        f"document {key_type}, block int, shingles binary",
        f"candidates array<struct<{candidate_ddl}>>, saturated array<int>, windows binary",
    )
    joined = texts.join(windows.dropDuplicates(["document"]), "document")
    deduplicated = joined.dropDuplicates(["document"])
    blocks = map_batches(
        deduplicated, partial(join_windows, similarity), schema, "text"
    )
    return blocks.withColumn("block_id", monotonically_increasing_id())


def _slice_shingles(start: Column, n_starts: Column, similarity: Similarity) -> Column:
    """Slice a block's shingles to cover ``n_starts`` consecutive passages from ``start``."""
    n_bytes = (n_starts + similarity.passage_shingles - 1) * SHINGLE_BYTES
    return col("shingles").substr(start * SHINGLE_BYTES + 1, n_bytes)


def _find_similar_passages(blocks: DataFrame, similarity: Similarity) -> DataFrame:
    candidate_shingles = _slice_shingles(col("first"), col("n_starts"), similarity)
    source_shingles = _slice_shingles(col("source_first"), col("n_starts"), similarity)
    sources = blocks.select("document", "block", "shingles")
    # If the source is shorter, compare only the passages that have a counterpart in it.
    truncated_shingles = col("own").substr(lit(1), length("other")).alias("own")
    pairs = (
        blocks.select("document", "block", "shingles", inline("candidates"))
        .withColumn("own", candidate_shingles)
        .drop("shingles")
        .join(
            sources.toDF("source", "source_block", "shingles"),
            ["source", "source_block"],
        )
        .withColumn("other", source_shingles)
        .filter(length("other") >= similarity.passage_shingles * SHINGLE_BYTES)
        .select("document", "block", "source", "first", truncated_shingles, "other")
    )
    schema = build_schema(
        *pairs.schema[:3], "first int, end int, first_word int, end_word int"
    )
    return map_batches(
        pairs, partial(verify_candidates, similarity), schema, "own", _VERIFY_BYTES
    )


def _find_exact_duplicate_passages(
    blocks: DataFrame,
    similar_matches: DataFrame,
    similarity: Similarity,
    n_buckets: int,
) -> DataFrame:
    """Find exact duplicates among passages with only shared signatures but no similar source.

    Identical passages have the same signatures and sources, so either all of them were already
    verified or all of them are checked here.
    """
    verified_starts = flatten(collect_set(sequence("first", col("end") - 1)))
    verified = similar_matches.groupBy("document", "block").agg(
        verified_starts.alias("verified")
    )
    unverified_starts = array_except("saturated", coalesce("verified", array()))
    content_hashes = transform(
        "starts", lambda start: xxhash64(_slice_shingles(start, lit(1), similarity))
    )
    unresolved = (
        blocks.filter(size("saturated") > 0)
        .join(verified, ["document", "block"], "left")
        .select("document.*", "block", "shingles", unverified_starts.alias("starts"))
        .sortWithinPartitions(*_KEY, "block")
        .withColumn("contents", content_hashes)
    )
    source_fields = (
        StructField(f"source_{field.name}", field.dataType)
        for field in unresolved.schema[:2]
    )
    passages = map_shared_rows(
        unresolved,
        _explode_passages,
        "content bigint, block int, first_word int",
        lambda batch: batch,
        build_schema(*unresolved.schema[:3], "first_word int", *source_fields),
        sized_by="shingles",
        n_buckets=n_buckets,
        origin=_KEY,
    )
    return passages.select(
        struct(*_KEY).alias("document"),
        "block",
        struct(*(col(f"source_{name}").alias(name) for name in _KEY)).alias("source"),
        "first_word",
        (col("first_word") + similarity.passage_words).alias("end_word"),
    ).filter(col("source") != col("document"))


def _explode_passages(blocks: pa.RecordBatch) -> Columns:
    row_idx = np.repeat(
        np.arange(len(blocks)), blocks["starts"].value_lengths().to_numpy()
    )
    return {
        **{name: blocks[name].take(row_idx) for name in (*_KEY, "block")},
        "first_word": blocks["starts"].flatten(),
        "content": blocks["contents"].flatten(),
    }


def _find_candidate_spans(
    blocks: DataFrame, resolved: DataFrame, similarity: Similarity, n_buckets: int
) -> DataFrame:
    """Locate the spans of bands that occur in multiple documents and have an open (unresolved) span."""
    join_keys = ["document", "block"]
    resolved_ranges = resolved.groupBy(join_keys).agg(
        collect_list(struct("first", "end")).alias("settled")
    )
    windows = (
        blocks.join(resolved_ranges, join_keys, "left")
        .select("document.*", "block_id", "windows", "settled")
        .sortWithinPartitions(*_KEY, "block_id")
    )
    span_ddl = (
        "band bigint, block_id bigint, first smallint, end smallint, is_open boolean"
    )
    return map_shared_rows(
        windows,
        partial(find_bands, similarity),
        span_ddl,
        lambda batch: batch,
        build_schema(span_ddl),
        sized_by="windows",
        n_buckets=n_buckets,
    )


def _deduplicate_spans(
    blocks: DataFrame, spans: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep all open spans, and deduplicate the rest by band and shingles, keeping the earliest."""
    closed_spans = (
        _with_shingles(spans.filter(~col("is_open")), blocks, similarity)
        .groupBy("band", xxhash64("shingles"))
        .agg(F.min(struct("document", "block_id", "first", "end")).alias("earliest"))
        .select("band", "earliest.*", lit(False).alias("is_open"))
    )
    return spans.filter("is_open").union(closed_spans.select(spans.columns))


def _with_shingles(
    spans: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join each span to its block to add ``document``, ``block`` and the span's ``shingles``."""
    shingles = _slice_shingles(col("first"), col("end") - col("first"), similarity)
    block_shingles = blocks.select("block_id", "document", "block", "shingles")
    return spans.join(block_shingles, "block_id").withColumn("shingles", shingles)


def _find_modified_passages(
    blocks: DataFrame, spans: DataFrame, similarity: Similarity, materialize: Store
) -> DataFrame:
    """Search all bands, using enough passes to keep each shuffle proportional to the block count."""
    tile_counts = spans.groupBy("band").agg(
        ceil(count("*") / _TILE_STRETCHES).alias("n_tiles")
    )
    tiled_spans = spans.join(
        materialize(tile_counts.filter(col("n_tiles") > 1)), "band", "left"
    )
    shuffle_count = tiled_spans.agg(
        F.sum(coalesce(col("n_tiles") - 1, lit(1))).alias("n_sent")
    )
    spans_per_pass = max(blocks.count() * _PASS_STRETCHES_PER_BLOCK, _PASS_STRETCHES)
    n_passes = (materialize(shuffle_count).first().n_sent or 0) // spans_per_pass + 1
    spans_with_shingles = _with_shingles(tiled_spans, blocks, similarity)
    pass_id = pmod(xxhash64("band", "tile", "partner"), lit(n_passes))
    pass_results = [
        materialize(_search_tiles(spans_with_shingles, pass_id == n, similarity))
        for n in range(n_passes)
    ]
    return reduce(DataFrame.union, pass_results)


def _search_tiles(
    spans: DataFrame, pass_filter: Column, similarity: Similarity
) -> DataFrame:
    """Search the groups matching ``pass_filter``, splitting large bands into tiles compared pairwise."""
    n_tiles = coalesce("n_tiles", lit(1))
    tile = col("tile")
    partner = col("partner")
    open_position_cols = (
        when(col("is_open"), col(name)).alias(name) for name in ("block", "first")
    )
    document_hash = xxhash64("document").alias("holder")
    span = struct("document", "block", "first", "shingles", document_hash)
    groups = (
        spans.select("band", "n_tiles", "document", *open_position_cols, "shingles")
        .withColumn("tile", pmod(xxhash64(span), n_tiles))
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .filter((tile != partner) | (n_tiles == 1))
        .withColumns({"tile": least(tile, partner), "partner": greatest(tile, partner)})
        .filter(pass_filter)
        .repartition("band", "tile", "partner")
        .groupBy("band", "tile", "partner")
        .agg(sort_array(collect_list(span)).alias("stretches"))
        .select("stretches")
    )
    key_type = spans.schema["document"].dataType.simpleString()
    schema = build_schema(
        f"document {key_type}, block int, source {key_type}, first_word int, end_word int"
    )
    return map_batches(groups, partial(search_stretches, similarity), schema)


def _remove_word_ranges_batch(max_gap: int, batch: pa.RecordBatch) -> Columns:
    rows = zip(batch["text"].to_pylist(), batch["words"].to_pylist())
    cleaned = (
        (
            _remove_word_ranges(text, np.array(ranges), max_gap)
            if ranges
            else (text, [], 0)
        )
        for text, ranges in rows
    )
    return {
        **dict(zip(("text", "spans", "n_removed_words"), zip(*cleaned))),
        **{name: batch[name] for name in ("row", "source_ids")},
    }


def _remove_word_ranges(
    text: str, ranges: np.ndarray, max_gap: int
) -> tuple[str, list[tuple[int, int]], int]:
    """Remove word ranges from the text, merging ranges at most ``max_gap`` words apart."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    word_bounds = np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(
        -1, 2
    )
    starts, ends = find_covered_ranges(ranges[:, 0], ranges[:, 1] + max_gap)
    ends -= max_gap
    spans = [
        (word_bounds[start][0], word_bounds[end - 1][1])
        for start, end in zip(starts, ends)
    ]
    keep_starts = [
        0,
        *(word_bounds[end][0] if end < len(word_bounds) else len(text) for end in ends),
    ]
    keep_ends = [*(start for start, _ in spans), len(text)]
    cleaned = "".join(
        text[keep_start:keep_end]
        for keep_start, keep_end in zip(keep_starts, keep_ends)
    )
    return (
        cleaned.rstrip() if ends[-1] == len(word_bounds) else cleaned,
        spans,
        int((ends - starts).sum()),
    )
