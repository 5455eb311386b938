"""Jobs that run each corpus operator on a folder of Parquet tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from bipush.jobs import job
from bipush.llm.bpe import encode_texts
from bipush.llm.decontamination import find_leaks
from bipush.llm.extraction import extract_articles
from bipush.llm.frames import store
from bipush.llm.labels import is_held_out, select_training_labels
from bipush.llm.lexicon import Lexicon
from bipush.llm.licenses import scan_licenses
from bipush.llm.line_rules import STATISTICS, apply_line_rules
from bipush.llm.passages import remove_repeated_passages
from bipush.llm.quality import score_quality
from bipush.llm.sharding import assign_shards, rendezvous_shard
from bipush.llm.simhash import find_near_duplicates
from bipush.llm.toxicity import TOXIC_SCORE_THRESHOLD, learn_lexicon, score_toxicity
from bipush.sources.tables import read_table

SHARD_WEIGHTS = (1.0,) * 24
TOKENIZER_NAME = "word_bpe_49k.json"

# DuckDB equivalent of the statistics computed by ``line_rule_verdicts``.
TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def resolve_tokenizer_file(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def build_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Extend the built-in lexicon using the training split of the labels in ``data_dir``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, select_training_labels(labels, "toxic"))


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from lexicon training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= TOXIC_SCORE_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, build_corpus_lexicon(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_hits"
    )


@job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and their positions."""
    return find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    scored = score_quality(
        read_table(spark, data_dir, "documents"), labels, "source", "lang"
    )
    return scored.select(
        "doc_id", "kept", "score", "text_score", "host_rate", "path_rate"
    )


@job
def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 equal shards, and report its shard if a 25th is added."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


@job
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    has_repeats = (col("n_removed_words") > 0).alias("has_repeats")
    cleaned = remove_repeated_passages(docs)
    return cleaned.select(
        "doc_id", has_repeats, "n_removed_words", "spans", "source_ids", "text"
    )


@job
def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


@job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id among its near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


@job
def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's statistics and the text left after per-source boilerplate removal."""
    evaluated = apply_line_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return evaluated.select("doc_id", *STATISTICS, *result_columns)


@job
def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_file(), decode=True
    )
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return store(encoded.withColumns(digests).drop("token_ids", "decoded"))


@job
def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each page."""
    return extract_articles(read_table(spark, data_dir, "pages"))
