"""Train/holdout splitting and sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

MAX_EXAMPLES = 40_000


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, a fixed third selected by id hash."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1)


def select_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents that are not held out."""
    return labels.filter(~is_held_out()).select("doc_id", col(column).alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the rows of up to ``max_examples`` labelled documents, with a ``label`` of 0 or 1.

    Sampling by id hash makes the result deterministic. The sample is bounded, so it is broadcast
    to avoid shuffling text. Null labels are ignored and conflicting labels resolve to 1.
    """
    sample = (
        labels.filter(col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max((col("label").cast("double") > 0).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return docs.join(broadcast(sample), "doc_id")
