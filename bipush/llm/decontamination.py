"""Benchmark decontamination: detect documents with full, partial or fuzzy benchmark matches."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    length,
    size,
    sort_array,
    struct,
)

from bipush.llm.arrays import chunk_by_chars
from bipush.llm.frames import (
    Columns,
    document_key,
    filter_texts,
    map_batches,
    build_schema,
    store,
    sanitize_text,
)
from bipush.llm.qgrams import PassageIndex, Tolerance
from bipush.shipping import ship_package
from bipush.storage import Folder, new_temp_folder

BLOCK_CHARS = 2_000_000
# Size partitions slightly below one block, so that uneven partitions rarely cause an extra scan.
_BLOCK_FILL_FACTOR = 0.95
_INDEX_FILE = "index.zst"


class _IndexBlock(NamedTuple):
    item_ids: list
    index: PassageIndex


@dataclass
class _StoredIndexBlock:
    """An index block in shared storage, loaded lazily once per scan task."""

    folder: Folder

    @cached_property
    def value(self) -> _IndexBlock:
        return pickle.loads(self.folder.read(_INDEX_FILE))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Search each document's full ``text`` for the items in ``benchmark`` (``item_id``, ``text``).

    Case, punctuation and whitespace are ignored. The benchmark is indexed in blocks of about
    ``block_chars`` characters, which bounds task memory; each block requires one scan of the
    corpus, and no text is shuffled.

    Returns one row per input row: ``doc_id``, ``contaminated``, the distinct ``item_ids`` and the
    sorted ``spans`` (``start``, ``end``, ``item_id``, ``edits``), with 0-based code point offsets.
    Null and empty texts on either side match nothing, as does an empty benchmark. Null ids are
    reported as null, duplicate rows get identical results, and other columns are ignored.
    """
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    id_fields = texts.schema["document"], benchmark.schema["item_id"]
    schema = build_schema(*id_fields, "start bigint, end bigint, edits int")
    matches = []
    for block in _build_index_blocks(benchmark, tolerance, block_chars):
        matches.append(
            store(map_batches(texts, partial(_find_matches, block), schema, "text"))
        )
    span = struct("start", "end", "item_id", "edits")
    spans_by_document = (
        reduce(DataFrame.union, matches)
        .groupBy("document")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    return (
        docs.select(document_key().alias("document"))
        .join(spans_by_document, "document", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "document.doc_id",
            (size("spans") > 0).alias("contaminated"),
            sort_array(array_distinct("spans.item_id")).alias("item_ids"),
            "spans",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no match, with all columns unchanged.

    Rows are filtered without a shuffle. The remaining rows are materialized between index blocks.
    """
    for block_idx, block in enumerate(
        _build_index_blocks(benchmark, tolerance, block_chars)
    ):
        docs = filter_texts(
            store(docs) if block_idx else docs, partial(_compute_clean_mask, block)
        )
    return docs


def _build_index_blocks(
    benchmark: DataFrame, tolerance: Tolerance, block_chars: int
) -> list[_StoredIndexBlock]:
    """Build and write index blocks on the executors. An empty benchmark yields one empty block."""
    index_folder = new_temp_folder(benchmark.sparkSession, "indexes")

    def write_block(chunk: list[Row]) -> _StoredIndexBlock:
        index = PassageIndex([item.text for item in chunk], tolerance)
        block = _IndexBlock([item.item_id for item in chunk], index)
        folder = index_folder.new_child("block")
        folder.write(_INDEX_FILE, pickle.dumps(block), compression="zstd")
        return _StoredIndexBlock(folder)

    def index_partition(partition: Iterable[Row]) -> Iterator[_StoredIndexBlock]:
        return (
            write_block(chunk)
            for chunk in chunk_by_chars(partition, block_chars)
            if chunk
        )

    ship_package(benchmark.sparkSession)
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    n_chars = items.agg(F.sum(length("text") + 1)).first()[0] or 0
    partitioned_items = items.repartition(
        int(n_chars / (_BLOCK_FILL_FACTOR * block_chars)) + 1
    )
    return partitioned_items.rdd.mapPartitions(index_partition).collect() or [
        write_block([])
    ]


def _find_matches(block: _StoredIndexBlock, batch: pa.RecordBatch) -> Columns:
    matches = block.value.index.search(batch["text"].to_pylist())
    row_indices = pa.array([match.text_no for match in matches], pa.int64())
    return {
        "document": batch["document"].take(row_indices),
        "item_id": [block.value.item_ids[match.item_no] for match in matches],
        "start": [match.start for match in matches],
        "end": [match.end for match in matches],
        "edits": [match.edits for match in matches],
    }


def _compute_clean_mask(block: _StoredIndexBlock, texts: list[str]) -> np.ndarray:
    contaminated_indices = [match.text_no for match in block.value.index.search(texts)]
    return ~np.isin(np.arange(len(texts)), contaminated_indices)
