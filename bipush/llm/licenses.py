"""License detection with MinHash LSH and exact containment, using only DataFrame functions.

Each text's shingles are split into overlapping windows, whose MinHash band keys are joined to
those of the template windows. Each hit identifies a candidate region of the text, which is then
verified against the template's shingles. Only the candidate regions are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bipush.llm.arrays import chunk_by_chars
from bipush.llm.frames import document_key, ngrams, sanitize_text
from bipush.llm.license_texts import (
    LICENSE_CATEGORIES,
    Template,
    build_common_license_templates,
)
from bipush.sources.tables import create_local_table

_WORD = r"[\p{L}\p{N}]+"


class Bands(NamedTuple):
    """LSH banding parameters: ``count`` bands of ``rows`` MinHash values each."""

    count: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.count


@dataclass(frozen=True)
class LicenseScan:
    """Match threshold and LSH settings for a license scan.

    Attributes:
        containment: Minimum fraction of a template's shingles that must occur in one region.
        recall: Minimum probability that LSH retrieves such a match. The bound holds for the
            worst-case template and a single window; most matches span many windows.
        shingle_words: Words per shingle, which is also the minimum template length.
        window, stride: Window size and step between a text's windows, both in shingles.
        max_hashes: Hash budget. Within it, bands get as many rows as the target recall allows.
        block_chars: Maximum characters of template text to index and broadcast per corpus scan.
    """

    containment: float = 0.8
    recall: float = 0.999
    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    max_hashes: int = 32
    block_chars: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap: 0 < stride < window")

    def least_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the Jaccard similarity of a match's best pair of windows."""
        n_windows = max(math.ceil((n_shingles - self.window - 1) / self.stride) + 2, 1)
        n_shared = math.ceil(
            math.ceil(self.containment * n_shingles - 1e-9) / n_windows
        )
        return n_shared / (self.window + min(self.window, n_shingles) - n_shared)

    def bands(self, template_sizes: Sequence[int]) -> Bands:
        """Return the most selective banding that meets ``recall`` for the given shingle counts."""
        similarity = min(*map(self.least_similarity, template_sizes), self.recall)
        candidates = (
            Bands(
                math.ceil(math.log1p(-self.recall) / math.log1p(-(similarity**rows))),
                rows,
            )
            for rows in range(self.max_hashes, 0, -1)
        )
        return next(
            b for b in candidates if b.rows == 1 or b.count * b.rows <= self.max_hashes
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    config: LicenseScan = LicenseScan(),
) -> DataFrame:
    """Scan the full ``text`` of each document for license notices.

    Templates default to ``build_common_license_templates()``. Case and punctuation are ignored.
    If similar notices match at the same location, such as two versions of one license, only the
    best match is kept.

    Returns one row per input row: ``doc_id``, the sorted ``licenses`` found, their most restrictive
    category as ``terms``, and ``matches``, holding each license's best ``containment`` and
    approximate starting ``word`` offset. Null and empty texts get no licenses and null terms. Null
    ids are preserved, duplicate rows get identical results, other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    blocks = chunk_by_chars(
        build_common_license_templates() if templates is None else templates,
        config.block_chars,
    )
    matches = reduce(
        DataFrame.union,
        (_find_verified_matches(texts, block, config) for block in blocks),
    )
    match = struct("license", "containment", "word", "restriction")
    document_matches = (
        matches.groupBy("document", "license")
        .agg(F.max(match).alias("best"))
        .groupBy("document")
        .agg(sort_array(collect_list("best")).alias("rivals"))
        .withColumn(
            "closest", _keep_best_matches(col("rivals"), reach=2 * config.window)
        )
        .select(
            "document",
            transform("closest", lambda best: best.dropFields("restriction")).alias(
                "matches"
            ),
            lit(list(LICENSE_CATEGORIES))[array_max("closest.restriction")].alias(
                "terms"
            ),
        )
    )
    return (
        texts.join(document_matches, "document", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(
            "document.doc_id",
            col("matches.license").alias("licenses"),
            "terms",
            "matches",
        )
    )


def _keep_best_matches(matches: Column, reach: int) -> Column:
    def is_best_match(match: Column) -> Column:
        nearby_matches = F.filter(
            matches, lambda other: F.abs(other.word - match.word) <= reach
        )
        return match.containment == array_max(nearby_matches.containment)

    return F.filter(matches, is_best_match)


def _find_verified_matches(
    texts: DataFrame, templates: list[Template], config: LicenseScan
) -> DataFrame:
    rows = [
        (i, t.license, LICENSE_CATEGORIES.index(t.terms), t.text)
        for i, t in enumerate(templates)
    ]
    schema = "template int, license string, restriction int, text string"
    templates_df = create_local_table(texts.sparkSession, rows, schema).withColumn(
        "shingles", _shingles(config)
    )
    sizes = [size for (size,) in templates_df.select(F.size("shingles")).collect()]
    if not all(sizes):
        raise ValueError(f"every template needs at least {config.shingle_words} words")
    bands = config.bands(sizes or [config.window])
    lsh_index = _explode_band_keys(templates_df, config.window, 1, bands).select(
        "key",
        "template",
        col("at").alias("template_at"),
        F.size("shingles").alias("size"),
    )
    # Pad the region to allow for partially overlapping windows and inserted words.
    margin = config.window + ceil(col("size") * (1 - config.containment)).cast("int")
    word_offset = greatest(col("at") - col("template_at"), lit(0))
    start = greatest(word_offset - margin, lit(0))
    length = col("size") + 2 * margin
    region = F.slice("shingles", start + 1, length)
    n_shared = F.size(array_intersect("shingles", "region"))
    containment = n_shared / F.size(array_distinct("shingles"))
    shingled = texts.select(
        "document", explode(array(_shingles(config))).alias("shingles")
    )
    return (
        _explode_band_keys(shingled, config.window, config.stride, bands)
        .join(broadcast(lsh_index), "key")
        .select(
            "document", "template", word_offset.alias("word"), region.alias("region")
        )
        .distinct()
        .join(broadcast(templates_df), "template")
        .select(
            "document",
            "license",
            "restriction",
            "word",
            containment.alias("containment"),
        )
        .filter(col("containment") >= config.containment)
    )


def _shingles(config: LicenseScan) -> Column:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return ngrams(words, config.shingle_words, xxhash64)


def _explode_band_keys(
    df: DataFrame, window: int, stride: int, bands: Bands
) -> DataFrame:
    """Explode ``shingles`` into one row per window and band, with its ``key`` and window offset."""
    last_start = greatest(F.size("shingles") - window + stride - 1, lit(0))
    window_shingles = {
        f"member{i}": get("shingles", col("at") + i) for i in range(window)
    }
    seeds = [col("band") * bands.rows + row for row in range(bands.rows)]
    hashes_by_seed = [
        [when(col(name).isNotNull(), xxhash64(name, seed)) for name in window_shingles]
        for seed in seeds
    ]
    return (
        df.withColumn("at", explode(sequence(lit(0), last_start, lit(stride))))
        .withColumns(window_shingles)
        .withColumn("band", explode(lit(list(range(bands.count)))))
        .withColumn("key", xxhash64(*(least(*hashes) for hashes in hashes_by_seed)))
    )
