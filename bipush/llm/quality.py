"""Document quality scoring with hierarchical empirical Bayes.

A classifier produces a log likelihood ratio for each text. The prior comes from the other
documents on the same site: a path's rate of good documents is shrunk towards the host rate, and
the host rate towards the corpus rate. The shrinkage strength is estimated from the variance
between hosts and between paths. The posterior odds are the likelihood ratio times the prior odds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    tanh,
    try_parse_url,
    xxhash64,
)

from bipush.functions.columns import quote_column_name
from bipush.llm.frames import Columns, map_texts, store, workspace
from bipush.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from bipush.operators.lookups import as_lookup

_SYMBOLS = b"!#$%&*+<=>@\\^_`{|}~"
_DIGITS = b"0123456789"
_SENTENCE_END = re.compile(r"[.?!](?:\s|$)")
_KNOTS = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98)
_MAX_STRENGTH = 1e6


class Classifier(NamedTuple):
    """Logistic regression on piecewise linear features: ``slopes`` apply above their ``knots``."""

    knots: np.ndarray
    slopes: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, features: Column) -> Column:
        def build_feature_term(feature_idx: int) -> Column:
            segments = zip(
                self.knots[feature_idx].tolist(), self.slopes[feature_idx].tolist()
            )
            return sum(
                slope * greatest(features[feature_idx] - knot, lit(0.0))
                for knot, slope in segments
            )

        return sum(map(build_feature_term, range(len(self.knots))), lit(self.intercept))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Estimate the probability that each document is good, given its full ``text`` and its site.

    Args:
        labels: ``doc_id`` and ``label`` (1 for good). If there are no labels, every score is 0.5.
        host, path: Names of the host and site section columns, as added by ``with_site``.
        max_examples: The maximum number of labelled documents used to fit the classifier. Site
            rates are computed from all documents.

    Returns one row per input row: ``doc_id``, the classifier's ``text_score``, the leave-one-out
    ``host_rate`` and ``path_rate``, the posterior ``score``, and ``kept`` (``score >= 0.5``). Null
    text is treated as empty, a null host or path forms its own group, duplicate rows are each
    counted, other columns are ignored, and empty input produces empty output.
    """
    site_cols = {
        "host": col(quote_column_name(host)),
        "path": col(quote_column_name(path)),
    }
    site_keys = (xxhash64(column).alias(name) for name, column in site_cols.items())
    texts = docs.select("doc_id", *site_keys, "text")
    with workspace(docs.sparkSession, "quality") as materialize:
        featurized = materialize(
            map_texts(
                texts,
                _extract_features_batch,
                "features array<double>",
                ["doc_id", *site_cols],
            )
        )
        classifier = _fit_classifier(
            sample_labelled_documents(featurized, labels, max_examples).limit(
                max_examples
            )
        )
        log_odds = classifier.log_odds(col("features"))
        scored = store(
            featurized.select("doc_id", *site_cols, log_odds.alias("log_odds"))
        )
    scored = with_site_rates(scored.withColumn("text_score", _sigmoid(col("log_odds"))))
    log_likelihood_ratio = col("log_odds") - _logit(lit(classifier.base_rate))
    score = _sigmoid(log_likelihood_ratio + _logit(col("path_rate")))
    rate_cols = ("text_score", "host_rate", "path_rate")
    return scored.select(
        "doc_id", *rate_cols, score.alias("score"), (score >= 0.5).alias("kept")
    )


def with_site(docs: DataFrame, url: str = "url") -> DataFrame:
    """Add each URL's lowercase ``host`` and top-level directory (``path``), or null if missing."""
    host, path = (
        try_parse_url(col(quote_column_name(url)), lit(part))
        for part in ("HOST", "PATH")
    )
    top_level_dir = nullif(regexp_extract(path, "^/([^/]+)/", 1), lit(""))
    return docs.withColumns({"host": lower(host), "path": top_level_dir})


def with_site_rates(scored: DataFrame) -> DataFrame:
    """Add the posterior ``host_rate`` and ``path_rate`` of ``text_score``, by non-null site keys.

    Both rates are leave-one-out, so a row's own score is not counted twice. Later aggregations
    read only one row per site, and the join back can split a skewed site across tasks.
    """
    score = col("text_score")
    sum_exprs = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    doc_counts = scored.select("host", "path", lit(1).alias("n"), score.alias("good"))
    path_totals = store(doc_counts.groupBy("host", "path").agg(*sum_exprs))
    host_totals = path_totals.groupBy("host").agg(*sum_exprs)
    n, n_good = path_totals.agg(*sum_exprs).first()
    corpus_rate = ((n_good or 0) + 0.5) / ((n or 0) + 1)

    def shrink_rate(level: str, prior: Column, strength: float) -> Column:
        n_other_good = col(f"{level}_good") - score
        n_other = col(f"{level}_n") - 1
        return (n_other_good + strength * prior) / (n_other + strength)

    host_rate = shrink_rate("host", lit(corpus_rate), prior_strength(host_totals, []))
    path_rate = shrink_rate("path", host_rate, prior_strength(path_totals, ["host"]))
    site_totals = path_totals.toDF("host", "path", "path_n", "path_good").join(
        as_lookup(host_totals.toDF("host", "host_n", "host_good")), "host"
    )
    rate_cols = host_rate.alias("host_rate"), path_rate.alias("path_rate")
    return scored.join(site_totals, ["host", "path"]).select(
        *scored.columns, *rate_cols
    )


def prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the parent rate's pseudo-count from each group's ``good`` and ``n`` totals.

    This is the beta-binomial method-of-moments estimate: the less the group rates vary around
    their parent's rate, beyond sampling noise, the stronger the prior.
    """
    n = col("n").cast("double")
    n_good = col("good")
    rate = F.sum(n_good) / F.sum(n)
    variance = rate * (1 - rate)
    dof = count("*") - 1
    per_parent = groups.groupBy(*parent_keys).agg(
        (F.sum(n_good * n_good / n) - F.sum(n_good) * rate - dof * variance).alias(
            "excess"
        ),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("most"),
    )
    excess_variance, max_excess_variance = per_parent.agg(
        F.sum("excess"), F.sum("most")
    ).first()
    if not excess_variance or excess_variance <= 1e-9:
        return _MAX_STRENGTH
    return min(max(max_excess_variance / excess_variance - 1, 1.0), _MAX_STRENGTH)


def _extract_features_batch(texts: list[str]) -> Columns:
    return {"features": list(map(_extract_features, texts))}


def _extract_features(text: str) -> list[float]:
    """Compute language-independent length, repetition and character composition features."""
    words = text.split()
    lines = text.split("\n")
    encoded = text.encode()
    n_words = max(len(words), 1)
    n_bytes = max(len(encoded), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_trigrams = max(len(words) - 2, 0)
    return [
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / n_words),
        np.count_nonzero(word_lengths <= 3) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        sum(map(str.isupper, words)) / n_words,
        len(_SENTENCE_END.findall(text)) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        1 - len(set(lines)) / len(lines),
        (len(encoded) - len(encoded.translate(None, _SYMBOLS))) / n_bytes,
        (len(encoded) - len(encoded.translate(None, _DIGITS))) / n_bytes,
    ]


def _fit_classifier(
    examples: DataFrame, ridge: float = 1.0, iterations: int = 25
) -> Classifier:
    """Fit on a bounded sample by Newton's method, with a ridge penalty on the standardized slopes."""
    table = examples.select("features", "label").toArrow()
    if not table.num_rows:
        return Classifier(np.empty((0, 0)), np.empty((0, 0)), 0.0, 0.5)
    features = np.stack(table["features"].to_numpy())
    labels = table["label"].to_numpy()
    knots = np.quantile(features, _KNOTS, axis=0).T
    basis = np.maximum(features[:, :, None] - knots, 0).reshape(len(labels), -1)
    mean = basis.mean(axis=0)
    scale = basis.std(axis=0) + 1e-3
    design = np.column_stack([np.ones(len(labels)), (basis - mean) / scale])
    weights = np.zeros(design.shape[1])
    penalty = ridge * np.eye(design.shape[1])
    for _ in range(iterations):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (predicted * (1 - predicted))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - penalty @ weights
        )
        weights += step / max(np.abs(step).max(), 1)
    slopes = weights[1:] / scale
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(weights[0] - mean @ slopes)
    return Classifier(knots, slopes.reshape(knots.shape), intercept, float(base_rate))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))
