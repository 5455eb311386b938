"""Hashtag extraction and word tokenization for short messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# A word is a maximal sequence of letters, combining marks, decimal digits and underscores.
_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def extract_tags(hashtags: Column) -> Column:
    """Return the lowercased text of each hashtag, keeping duplicates and dropping nulls."""
    return transform(array_compact(hashtags["text"]), lambda tag: lower(tag))


def extract_distinct_tags(hashtags: Column) -> Column:
    return array_distinct(extract_tags(hashtags))


def extract_distinct_words(text: Column) -> Column:
    """Return distinct words, lowercased individually because case mapping is context-sensitive."""
    words = regexp_extract_all(text, lit(_WORD), 0)
    return array_distinct(transform(words, lambda word: lower(word)))
