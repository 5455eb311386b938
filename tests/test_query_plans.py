"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from bipush import encode_rows
from bipush.audit.resend import find_failed_batches
from bipush.jobs import audits, catalog, people, readings
from bipush.operators.lookups import as_lookup
from bipush.operators.matching import make_term_filter
from bipush.sources import json_lines
from bipush.sources.tables import read_table
from tests.helpers import get_query_plan

REPORTS = [
    audits.classify_requests,
    audits.concurrency_audit,
    audits.decode_people_batches,
    audits.payload_conformance,
    audits.request_errors,
    audits.request_latency_quantiles,
    audits.resent_batches,
    audits.run_receipts,
    audits.table_freshness,
    catalog.plan_writes,
    catalog.schema_drift,
    catalog.validate_write_schemas,
    people.encode_people,
    readings.site_payloads,
]


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_python_udfs_and_unscalable_operators(
    spark, tables, configure, report
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_query_plan(report(spark, tables))
    assert not re.findall("Python|MapInArrow|SinglePartition|Cartesian|Broadcast", plan)
    assert plan.count("from_json(") <= 1


@pytest.mark.parametrize(
    "report",
    [audits.classify_requests, audits.concurrency_audit, audits.request_errors],
)
def test_reports_prune_unused_body_column(spark, tables, report):
    assert not re.search(
        r"ReadSchema: .*[<,]body:", get_query_plan(report(spark, tables))
    )


def test_find_failed_batches_scans_body_once_and_pushes_down_filter(spark, tables):
    plan = get_query_plan(find_failed_batches(read_table(spark, tables, "request_log")))
    assert len(re.findall(r"ReadSchema: .*[<,]body:", plan)) == 1
    assert "EqualTo(http_method,POST)" in plan


def test_decoding_shuffles_only_duplicates_keyed_by_request_id(spark, tables):
    plan = get_query_plan(audits.decode_people_batches(spark, tables))
    assert re.findall(r"hashpartitioning\((\w+)#\w+, \d+\)", plan) == ["request_id"]
    assert plan.count("hashpartitioning") == 1
    assert plan.index("Join type: LeftSemi") < plan.index("hashpartitioning")


def test_only_duplicate_batch_bodies_are_parsed(spark, tables):
    plan = get_query_plan(audits.resent_batches(spark, tables))
    assert plan.index("Join type: LeftSemi") < plan.index("from_json(")


def test_payload_validation_avoids_per_column_lookups(spark, tables):
    plan = get_query_plan(audits.payload_conformance(spark, tables))
    assert not re.findall(r"element_at\(|array_contains\(", plan)
    assert plan.count("wrong_type") == plan.count("as timestamp_ntz") == 1


def test_payload_validation_shuffles_by_request_id_once(spark, tables):
    plan = get_query_plan(audits.payload_conformance(spark, tables))
    assert len(re.findall(r"hashpartitioning\(.*request_id", plan)) == 1


@pytest.mark.parametrize(
    "read",
    [
        json_lines.bad_lines,
        json_lines.examine,
        json_lines.field_profile,
        json_lines.inferred_rows,
    ],
)
def test_json_lines_are_parsed_once(spark, tables, read):
    assert (
        get_query_plan(read(read_table(spark, tables, "people_json"))).count(
            "from_json("
        )
        == 1
    )


def test_encoding_avoids_python_udfs_and_shuffles(spark, tables):
    plan = get_query_plan(
        encode_rows(readings.read_publishable_readings(spark, tables))
    )
    assert not re.findall("Python|Arrow|Exchange", plan)


def test_text_is_tokenized_once_and_not_used_as_shuffle_key(spark, tables):
    term_filter = make_term_filter(read_table(spark, tables, "track_terms"))
    plan = get_query_plan(term_filter(read_table(spark, tables, "posts")))
    assert (
        "hashpartitioning(text" not in plan and plan.count("regexp_extract_all(") == 1
    )


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "rand(1) AS x", "if(id < 300, id, 0) AS key"
    )
    joined_df = skewed_df.join(as_lookup(skewed_df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(joined_df)
