"""Per-host boilerplate line removal and quality rules, using only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bipush.functions.columns import quote_column_name
from bipush.functions.evaluation import evaluate_once
from bipush.llm.frames import (
    ngrams,
    pack_row_without_text,
    store,
    unpack_row,
    sanitize_text,
    workspace,
)
from bipush.operators.lookups import as_lookup

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for boilerplate detection and document quality checks.

    Attributes:
        max_documents, max_share: A line is removed if its document frequency within a host
            exceeds both this count and this fraction.
        min_words: Minimum word count of a document, before and after boilerplate removal.
        min_kept_share: Minimum fraction of a document's words that must remain.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
        always_above: Document frequency above which a line is removed regardless of
            ``max_share``, so the threshold doesn't keep growing with the size of the host.
    """

    max_documents: int = 3
    max_share: float = 0.002
    min_words: int = 10
    min_kept_share: float = 0.2
    max_repeat_percent: int = 20
    always_above: int = 100


def apply_line_rules(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and run quality checks on each document.

    Line comparison ignores case, spacing and numeric values. Document frequency counts distinct
    texts, so duplicate documents and rows don't cause a text to be treated as boilerplate.

    Returns every input row with its cleaned ``text``, the ``STATISTICS`` of the original text,
    ``base_failed`` (too short or repetitive), ``kept`` (passed, with enough text remaining),
    ``n_removed_lines`` and ``n_removed_words``. These replace columns of the same name. A null
    text has no words, stays null and fails; null hosts form their own group; empty input produces
    empty output. Texts are shuffled only if the cleaned text is selected.
    """
    host_hash = xxhash64(col(quote_column_name(host)))
    stats_df = docs.select(
        pack_row_without_text(docs),
        "text",
        host_hash.alias("host"),
        xxhash64(host_hash, sanitize_text()).alias("document"),
        explode(array(text_statistics(sanitize_text()))).alias("statistics"),
    ).select("*", "statistics.*")
    removals = _find_frequent_lines(
        docs.select(host_hash.alias("host"), sanitize_text().alias("text")), limits
    )
    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    too_few_remaining = (n_remaining < limits.min_words) | (
        n_remaining < limits.min_kept_share * n_words
    )
    evaluated = (
        stats_df.join(removals, "document", "left")
        .fillna(0, ["n_removed_lines", "n_removed_words"])
        .withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & ~too_few_remaining)
        .withColumn("text", _remove_lines(col("text"), col("removed")))
    )
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return unpack_row(evaluated, "text", *STATISTICS, *result_columns)


def text_statistics(text: Column) -> Column:
    """Return a text's ``STATISTICS`` as a struct, splitting words on ASCII whitespace.

    The fields count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that
    duplicate an earlier line, and words covered by a 5-gram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_statistics(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            evaluate_once(lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *(n.cast("bigint").alias(name) for n, name in zip(counts, STATISTICS))
        )

    return evaluate_once(regexp_extract_all(text, lit(_WORD), 0), compute_statistics)


def _find_frequent_lines(texts: DataFrame, limits: LineLimits) -> DataFrame:
    """Return each document's boilerplate line positions (``removed``), with line and word counts."""
    words = regexp_extract_all(lower("line"), lit(_WORD), 0)
    normalized = regexp_replace(array_join("words", " "), "[0-9]+", "0")
    hashed_lines = (
        texts.select("host", xxhash64("host", "text").alias("document"), "text")
        .select(
            "host",
            "document",
            posexplode(split("text", "\n")).alias("position", "line"),
        )
        .withColumn("words", words)
        .withColumns({"line": xxhash64(normalized), "n_words": size("words")})
        .drop("words")
    )
    with workspace(texts.sparkSession, "lines") as store_temp:
        lines = store_temp(hashed_lines)
        n_documents = count_distinct("document")
        first_lines = lines.filter(col("position") == 0)
        host_counts = first_lines.groupBy("host").agg(n_documents.alias("of_host"))
        lines = lines.filter(col("n_words") > 0)
        threshold = least(limits.max_share * col("of_host"), lit(limits.always_above))
        frequent_lines = (
            lines.groupBy("host", "line")
            .agg(n_documents.alias("of_line"))
            .filter(col("of_line") > min(limits.max_documents, limits.always_above))
            .join(as_lookup(host_counts), "host")
            .filter(col("of_line") > threshold)
        )
        n_words = aggregate(
            "found.n_words", lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return store(
            lines.join(frequent_lines, ["host", "line"], "left_semi")
            .groupBy("document")
            .agg(collect_set(struct("position", "n_words")).alias("found"))
            .select(
                "document",
                col("found.position").alias("removed"),
                size("found").cast("bigint").alias("n_removed_lines"),
                n_words.alias("n_removed_words"),
            )
        )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    return when(positions.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining)
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams in O(n log n), sorting to make duplicates adjacent.

    Most texts have no repeated n-grams, which a hash pre-check detects at a third of the cost.
    """
    word_ngrams = ngrams(
        words, _REPEAT_NGRAM_SIZE, lambda *ngram: concat_ws(" ", *ngram)
    )
    indexed = transform(
        word_ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("at"))
    )
    duplicate_pairs = ngrams(
        sort_array(indexed),
        2,
        lambda a, b: when(a["run"] == b["run"], array(a.at, b.at)),
    )
    starts = sort_array(
        flatten(F.filter(duplicate_pairs, lambda pair: pair.isNotNull()))
    )
    deltas = ngrams(
        starts,
        2,
        lambda start, next_start: least(next_start - start, lit(_REPEAT_NGRAM_SIZE)),
    )
    total = aggregate(deltas, lit(_REPEAT_NGRAM_SIZE), lambda acc, delta: acc + delta)
    ngram_hashes = ngrams(
        transform(words, lambda word: F.hash(word)), _REPEAT_NGRAM_SIZE, xxhash64
    )
    # A hash collision with no real duplicates yields no deltas, leaving only the initial value.
    verified_count = evaluate_once(
        total, lambda n: when(n > _REPEAT_NGRAM_SIZE, n).otherwise(0)
    )
    return when(_count_duplicates(ngram_hashes) > 0, verified_count).otherwise(0)
