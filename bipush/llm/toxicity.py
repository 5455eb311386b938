"""Toxicity scoring with a weighted lexicon that can be extended from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    lit,
    substring,
    when,
)

from bipush.llm.arrays import split_ascii_words, hash_shingles
from bipush.llm.frames import (
    Columns,
    filter_texts,
    map_batches,
    map_texts,
    build_schema,
    sanitize_text,
    workspace,
)
from bipush.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from bipush.llm.lexicon import (
    ENGLISH_INSULTS,
    LENGTH_PRIOR,
    Lexicon,
    extract_normalized_words,
)
from bipush.operators.ordering import first_per_key

# The score of a text whose density equals the lexicon's limit.
TOXIC_SCORE_THRESHOLD = 0.7

_STEM_LENGTHS = range(4, 9)
# Minimum support for a term: the number of toxic examples, and its total density across them.
_MIN_EXAMPLES = 3
_MIN_DENSITY = 1.0


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score the full ``text`` of each document in a single pass, without a shuffle.

    Returns one row per input row, including duplicates, with the ``keep`` columns, ``n_hits``,
    ``density`` (weight per 100 words) and ``score``. The score increases with density from 0
    towards 1 and equals ``TOXIC_SCORE_THRESHOLD`` at the lexicon's limit. The new columns overwrite
    ``keep`` columns of the same name. Null and empty texts score 0. Empty input returns an empty
    DataFrame.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    score_schema = "n_hits bigint, density double, score double"
    return map_texts(
        docs, lambda texts: _score_texts(lexicon_bc.value, texts), score_schema, keep
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Keep the rows that score below ``TOXIC_SCORE_THRESHOLD``, with all columns unchanged."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    return filter_texts(
        docs,
        lambda texts: _score_texts(lexicon_bc.value, texts)["score"]
        < TOXIC_SCORE_THRESHOLD,
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    *,
    min_lift: float = 8.0,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict toxicity, and fit its density threshold.

    Args:
        labels: ``doc_id`` and ``label``, where 1 means toxic. If either class has no examples,
            ``base_lexicon`` is returned unchanged.
        min_lift: Minimum ratio of a term's density in toxic examples to its density in clean ones.
        max_examples: Maximum number of labelled documents to train on.
        max_terms: Maximum number of terms to add, in descending order of support.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    sample_df = sample_labelled_documents(texts_df, labels, max_examples)
    hashed_df = map_texts(
        sample_df, _compute_minhashes, "family bigint", keep=["doc_id", "text", "label"]
    )
    with workspace(docs.sparkSession, "lexicon") as materialize:
        # Deduplicate first, or every word in a heavily duplicated toxic text would look toxic.
        examples_df = materialize(
            first_per_key(hashed_df, ["family", "label"], ["doc_id"])
        )
        class_counts = dict(examples_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return base_lexicon
        terms_df = _find_discriminative_terms(
            examples_df, class_counts[1] / class_counts[0], min_lift
        )
        top_terms_df = (
            terms_df.orderBy(desc("toxic"), "term")
            .limit(max_terms)
            .select("term", "weight")
        )
        weights = dict(base_lexicon.weights)
        weights |= {
            term: max(weight, weights.get(term, 0))
            for term, weight in top_terms_df.collect()
        }
        lexicon = replace(base_lexicon, weights=weights)
        scored = (
            score_toxicity(examples_df, lexicon, keep=["label"])
            .limit(max_examples)
            .toArrow()
        )
    densities = scored["density"].to_numpy()
    is_toxic = scored["label"].to_numpy() == 1
    return replace(
        lexicon, limit=_find_best_threshold(densities, is_toxic, base_lexicon.limit)
    )


def _score_texts(lexicon: Lexicon, texts: list[str]) -> Columns:
    n_hits, density = map(np.array, zip(*map(lexicon.weigh, texts)))
    odds = TOXIC_SCORE_THRESHOLD * (density / lexicon.limit) ** 2
    return {
        "n_hits": n_hits,
        "density": density,
        "score": odds / (odds + 1 - TOXIC_SCORE_THRESHOLD),
    }


def _compute_minhashes(texts: list[str]) -> Columns:
    """Compute one MinHash per text, shared by its exact duplicates and most near duplicates."""
    tokenized_texts = (split_ascii_words(text) or [b""] for text in texts)
    minhashes = [
        hash_shingles(words, min(5, len(words))).min() for words in tokenized_texts
    ]
    return {"family": np.array(minhashes, np.uint64).view(np.int64)}


def _find_discriminative_terms(
    examples_df: DataFrame, toxic_to_clean_ratio: float, min_lift: float
) -> DataFrame:
    """Find high-lift terms, weighted by the fraction of their toxic usage that exceeds chance."""
    schema = build_schema("word string, n_toxic bigint, toxic double, clean double")
    sum_exprs = [F.sum(name).alias(name) for name in schema.names[1:]]
    word_stats_df = (
        map_batches(examples_df, _compute_word_densities, schema, "text")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    stems = [
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms_df = word_stats_df.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    inverse_lift = (col("clean") + 0.5) * toxic_to_clean_ratio / col("toxic")
    has_min_support = (col("n_toxic") >= _MIN_EXAMPLES) & (
        F.round("toxic", 6) >= _MIN_DENSITY
    )
    return (
        terms_df.groupBy("term")
        .agg(*sum_exprs)
        .withColumn("weight", when(has_min_support, F.round(1 - inverse_lift, 3)))
        .filter(col("weight") >= 1 - 1 / min_lift)
    )


def _compute_word_densities(batch: pa.RecordBatch) -> Columns:
    """Sum each word's density (occurrences per 100 words, capped at 1 per text) by class."""
    words, densities, labels = [], [], []
    for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
        word_counts = Counter(extract_normalized_words(text))
        counts = np.fromiter(word_counts.values(), float)
        words.extend(word_counts)
        densities.append(np.minimum(100 * counts / (counts.sum() + LENGTH_PRIOR), 1))
        labels.append(np.full(len(word_counts), label))
    encoded = pa.array(words, pa.string()).dictionary_encode()
    word_ids = encoded.indices
    density = np.concatenate(densities)
    labels = np.concatenate(labels)
    return {
        "word": encoded.dictionary,
        "n_toxic": np.bincount(word_ids, labels).astype(np.int64),
        "toxic": np.bincount(word_ids, density * labels),
        "clean": np.bincount(word_ids, density * (1 - labels)),
    }


def _find_best_threshold(
    densities: np.ndarray, is_toxic: np.ndarray, default: float
) -> float:
    """Return the threshold with the fewest errors, breaking ties by closeness to the default."""
    thresholds = [default * 2 ** (step / 8) for step in sorted(range(-32, 33), key=abs)]
    return min(
        thresholds,
        key=lambda threshold: np.count_nonzero((densities >= threshold) != is_toxic),
    )
