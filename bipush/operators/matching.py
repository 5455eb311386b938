"""Matching messages against filter terms."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, md5, size, unhex

from bipush.functions.evaluation import explode_once
from bipush.functions.text import extract_distinct_words
from bipush.operators.lookups import as_lookup
from bipush.storage import materialize


def make_term_filter(terms: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps rows whose ``text`` contains every word of at least one ``term``.

    The filter adds ``n_terms``, the number of distinct terms matched. A term without words matches
    nothing. Terms are materialized up front, so their source can safely change while a stream runs.
    """
    term_words_df = (
        terms.select("term")
        .distinct()
        .withColumn("needed", extract_distinct_words(col("term")))
    )
    index = term_words_df.select(
        "term", size("needed").alias("size"), explode("needed").alias("word")
    )
    return partial(_match_terms, materialize(index))


def _match_terms(index: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Match messages against the term index, aggregating only text hashes and indexed words."""
    digest = unhex(md5("text"))
    tokenized_df = messages_df.select(
        digest.alias("digest"), extract_distinct_words(col("text")).alias("words")
    )
    counts_df = as_lookup(
        explode_once(tokenized_df, "words", "word")
        .join(index, "word")
        .groupBy("digest", "term", "size")
        .agg(size(collect_set("word")).alias("n_found"))
        .filter(col("n_found") == col("size"))
        .groupBy("digest")
        .agg(count("*").alias("n_terms"))
    )
    return messages_df.join(counts_df, digest == counts_df["digest"]).drop(
        counts_df["digest"]
    )
