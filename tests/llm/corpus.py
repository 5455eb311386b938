"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bipush.sources.tables import create_local_table

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "version",
    "host",
    "key",
    "words",
    "label",
    "count",
    "a.b",
)


def random_text(n_words: int, seed: object) -> str:
    """Generate random words, so that texts with different seeds do not overlap."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with random ones."""
    words = text.split()
    for position in positions:
        words[position] = random_text(1, (text, position))
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return create_local_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create null-ID, duplicate and very long documents containing ``text``, plus empty ones."""
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, text),
        (4, text),
        (4, random_text(60, "same id")),
        (5, f"{random_text(30_000, 'long')} {text}"),
    ]
    return with_clashing_columns(
        create_local_table(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted by ``doc_id`` (nulls first) and then by value."""
    sorted_df = (
        df.select("doc_id", column).coalesce(1).sortWithinPartitions("doc_id", column)
    )
    return [value for _, value in sorted_df.collect()]
