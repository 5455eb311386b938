"""End-to-end tests for the corpus jobs and pipeline on full tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bipush import OptionError
from bipush.jobs import get_module_jobs
from bipush.llm import jobs
from bipush.llm.__main__ import main
from bipush.llm.frames import store
from bipush.sources.tables import read_table
from tests.expected import assert_same_table, run_sql
from tests.helpers import collect_multiset, get_query_plan
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

JOBS = [*get_module_jobs(jobs).values(), corpus_pipeline.run]


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return column(tables, "documents", "text")


@pytest.fixture(scope="module")
def hostile_tables(spark, tmp_path_factory):
    """Every row twice, with nulls, a giant word, and corrupted text made up for the test."""
    base_df = spark.sql("""
        SELECT id AS doc_id, id AS page_id, id AS item_id, text, text AS html, site AS source,
               site AS lang, site AS url, id AS n_chars, label AS toxic, label AS quality
        FROM VALUES
            (NULL, NULL, NULL, NULL),
            (0L, string(unhex('61FF20C3')), 'http://a', 1),
            (4L, repeat('ab', 100000), '', 0),
            (7L, concat('&#', repeat('9', 5000), char(0)), NULL, 0),
            (8L, repeat('<p>a b\\n', 20000), 'http://a', 1)
        AS cases(id, text, site, label)
    """)
    table = with_clashing_columns(base_df.union(base_df)).coalesce(1)
    data_dir = tmp_path_factory.mktemp("hostile")
    for name in ("documents", "labels", "pages"):
        table.write.parquet(f"{data_dir}/{name}.parquet")
    base_df.limit(2).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def column(data_dir: str, table: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def held_out(data_dir: str, label_column: str) -> dict[int, int]:
    labels = column(data_dir, "labels", label_column).items()
    return {
        doc_id: label for doc_id, label in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }


def test_predicts_toxicity_for_held_out_documents(spark, tables, texts):
    rows = {row.doc_id: row for row in jobs.toxicity_scores(spark, tables).collect()}
    labels = held_out(tables, "toxic")
    confusion_matrix = Counter(
        (label, rows[doc_id].predicted) for doc_id, label in labels.items()
    )
    assert rows.keys() == texts.keys() and all(
        rows[doc_id].held_out for doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def test_predicts_quality_for_held_out_documents(spark, tables):
    predictions = dict(
        jobs.quality_scores(spark, tables).select("doc_id", "kept").collect()
    )
    labels = held_out(tables, "quality")
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.97 * len(labels)


def test_benchmark_leaks_match_quoted_items(spark, tables, texts):
    items = column(tables, "benchmark", "text").items()
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    leaks = jobs.benchmark_leaks(spark, tables)
    assert dict(leaks.select("doc_id", "item_ids").collect()) == expected


def test_cli_writes_shard_assignments_with_document_sizes_and_checksums(
    spark, tables, texts, tmp_path
):
    main(["shard_assignments", tables, "--save", str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert {row[:3] for row in rows} == {
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    }
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}


def test_detects_all_license_notices_without_false_positives(spark, tables, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("[Ll]icense|All rights", text)
    }
    rows = jobs.document_licenses(spark, tables).collect()
    assert {row.doc_id for row in rows if row.terms} == expected_ids


def test_text_statistics_match_reference_sql(spark, tables):
    expected = run_sql(jobs.TEXT_STATISTICS_SQL, tables)
    result_df = jobs.line_rule_verdicts(spark, tables)
    assert_same_table(result_df.select(expected.column_names), expected)


def test_token_digests_match_reference_tokenizer(spark, tables, texts):
    reference_tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_file())
    rows = jobs.token_digests(spark, tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_ids = reference_tokenizer.encode(
            texts[row.doc_id], add_special_tokens=False
        ).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        digests = (
            hashlib.sha256(data)
            for data in (np.array(token_ids, "<u4"), decoded.encode())
        )
        assert row[1:] == (len(token_ids), *(digest.hexdigest() for digest in digests))


def test_extracted_articles_match_article_tag_content(spark, tables):
    def extract_article_tag_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_tag_text(page)
        for page_id, page in column(tables, "pages", "html").items()
    }
    assert (
        dict(jobs.page_articles(spark, tables).select("page_id", "text").collect())
        == expected
    )


@pytest.mark.parametrize(
    "job", [jobs.shard_assignments, jobs.document_licenses, jobs.line_rule_verdicts]
)
def test_native_jobs_avoid_python_udfs_and_text_shuffles(spark, tables, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(job(spark, tables))
    assert not re.findall("Python|Arrow|Pandas|Cartesian|SinglePartition", plan)
    assert not re.findall(r"\) Exchange\nInput .*\b(?:text|shingles)#", plan)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_result(spark, tables, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_malformed_input_produces_expected_row_count(spark, hostile_tables, job):
    n_rows = len(job(spark, hostile_tables).collect())
    assert n_rows == (5 if job is corpus_pipeline.run else 10)


def test_every_pipeline_stage_takes_effect(spark, tables, texts):
    docs = input_df = read_table(spark, tables, "documents")
    row_counts = [len(texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, tables))
        assert docs.dtypes == input_df.dtypes
        row_counts.append(docs.count())
    rows = docs.collect()
    assert (
        row_counts == sorted(row_counts, reverse=True)
        and row_counts[-1] > 0.7 * row_counts[0]
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len({row.text for row in rows}) == len(rows)

    toxic_labels = column(tables, "labels", "toxic")
    items = column(tables, "benchmark", "text")
    assert sum(toxic_labels.get(row.doc_id, 0) for row in rows) < 0.2 * sum(
        toxic_labels.values()
    )
    assert not any(item in row.text for row in rows for item in items.values())
    words_per_doc = (row.text.split() for row in rows)
    ngrams_per_doc = (zip(*(words[n:] for n in range(50))) for words in words_per_doc)
    doc_frequencies = Counter(
        ngram_hash for ngrams in ngrams_per_doc for ngram_hash in set(map(hash, ngrams))
    )
    assert max(doc_frequencies.values()) == 1
    tokens = corpus_pipeline.tokenize(spark, docs, tables)
    assert collect_multiset(tokens.select("doc_id")) == collect_multiset(
        docs.select("doc_id")
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, texts, tmp_path, monkeypatch
):
    def make_filter_stage(condition: str):
        return lambda spark, docs, data_dir: docs.where(condition)

    def run_pipeline(*stages, data_dir: str = tables):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(spark, data_dir, progress_dir=str(tmp_path))

    failing_stage = make_filter_stage("raise_error('made up for the test')::boolean")
    with pytest.raises(Exception, match="made up for the test"):
        run_pipeline(make_filter_stage("length(text) > 100"), failing_stage)
    result_df = run_pipeline(failing_stage, make_filter_stage("length(text) < 900"))
    expected = sorted(doc_id for doc_id, text in texts.items() if 100 < len(text) < 900)
    assert sorted(row.doc_id for row in result_df.collect()) == expected
    with pytest.raises(OptionError, match="holds the progress of a run over"):
        run_pipeline(failing_stage, failing_stage, data_dir="elsewhere")


def test_pipeline_stages_handle_edge_case_rows(spark, tables):
    extra_columns = "bigint(length(text)) AS n_chars", "1 AS spans"
    docs = make_edge_case_documents(spark, random_text(80, 0)).selectExpr(
        "*", *extra_columns
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, tables))
        assert docs.dtypes == expected_dtypes
    expected_rows = [
        (None, random_text(80, 0)),
        (1, None),
        (4, random_text(60, "same id")),
        (5, random_text(30_000, "long")),
    ]
    assert collect_multiset(docs.select("doc_id", "text")) == Counter(expected_rows)
    assert (
        corpus_pipeline.tokenize(spark, docs, tables).where("n_tokens > 0").count() == 3
    )
