"""Convert raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the full output of the previous one. Outputs are materialized as Parquet in
the shared directory, so losing an executor never triggers recomputation of an earlier stage.
See each operator for how it handles null IDs and texts, duplicate rows and extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from bipush import OptionError, llm
from bipush.llm.frames import (
    SMALL_BATCH_SETTINGS,
    pack_row_without_text,
    store,
    unpack_row,
)
from bipush.llm.jobs import build_corpus_lexicon, resolve_tokenizer_file
from bipush.sources.tables import read_table
from bipush.storage import Folder, read_materialized, new_temp_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon extended from the labels in ``sf_dir``."""
    _use_small_batches(spark)
    return llm.drop_toxic(docs, build_corpus_lexicon(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return llm.drop_near_duplicates(docs, llm.SimHash(shingle_words=3, max_distance=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves empty."""
    cleaned_df = llm.remove_repeated_passages(
        docs.select(pack_row_without_text(docs), "doc_id", "text")
    )
    has_removed_words = col("n_removed_words") > 0
    retained_df = cleaned_df.filter(~has_removed_words | (col("text") != ""))
    if "n_chars" not in docs.columns:
        return unpack_row(retained_df, "text")
    n_chars = when(has_removed_words, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(retained_df.withColumn("n_chars", n_chars), "text", "n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return llm.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``n_tokens``, packed ``token_ids`` and their ``decoded`` text."""
    _use_small_batches(spark)
    return llm.encode_texts(docs, resolve_tokenizer_file(), decode=True)


def _use_small_batches(spark: SparkSession) -> None:
    """Use small batches, unless already configured, to leave executor memory for the operators."""
    for key, value in SMALL_BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, *, progress_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are deleted at application exit unless ``progress_dir`` is set. Rerunning with
    the same ``progress_dir`` and unchanged input resumes after the last completed stage.
    """
    checkpoint_dir = _get_progress_folder(spark, sf_dir, progress_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output_uri := checkpoint_dir.read(name):
            docs = read_materialized(spark, Folder(output_uri.decode()))
        else:
            output_dir = checkpoint_dir.new_child(name)
            docs = store(stage(spark, docs, sf_dir), output_dir)
            checkpoint_dir.write(name, output_dir.uri.encode())
    return docs


def _get_progress_folder(spark: SparkSession, sf_dir: str, path: str | None) -> Folder:
    folder = Folder.at(spark, path) if path else new_temp_folder(spark, "pipeline")
    source = str(sf_dir).rstrip("/").encode()
    if (previous_source := folder.read("source")) not in (None, source):
        raise OptionError(
            f"{path} holds the progress of a run over {previous_source.decode()}"
        )
    folder.write("source", source)
    return folder


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--progress", help="a shared folder from which a broken-off run resumes"
    )
    options = parser.parse_args()
    session = SparkSession.builder.getOrCreate()
    run(session, options.data_dir, progress_dir=options.progress).write.parquet(
        options.output
    )
