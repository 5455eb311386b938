"""Tests for the built-in jobs on full tables, against reference SQL or their guaranteed bounds."""

import math
from collections import Counter, defaultdict
from importlib.resources import files
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from bipush import Service, encode_rows, push
from bipush.__main__ import main
from bipush.jobs import discover_jobs
from bipush.jobs.sentiment import with_sentiment
from bipush.sources.tables import create_local_table, read_table
from tests.expected import assert_same_table, run_sql
from tests.helpers import (
    accepted,
    get_mutation_kinds,
    classify_request,
    read_sent_requests,
    collect_tuples,
)
from tests.odd_tables import write_edge_case_tables

JOBS = discover_jobs()
SQL = {
    file.name.removesuffix(".sql"): file.read_text("utf-8")
    for file in (files("bipush.jobs") / "sql").iterdir()
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sample, name):
    expected = run_sql(SQL[name], sample)
    assert_same_table(
        JOBS[name](spark, sample), expected, inexact=("revenue", "avg_power_w")
    )


def test_request_preview_matches_table_row_and_byte_counts(spark, tables):
    rows = [
        text
        for (text,) in collect_tuples(
            encode_rows(read_table(spark, tables, "lineitem"))
        )
    ]
    requests = JOBS["preview_line_requests"](spark, tables).collect()
    assert sum(request.n_rows for request in requests) == len(rows)
    overhead_bytes = len(requests) * len('{"rows":[]}') + len(rows) - len(requests)
    assert (
        sum(request.n_bytes for request in requests)
        == len("".join(rows).encode()) + overhead_bytes
    )


def test_request_preview_matches_actual_batch_sizes(spark, sample, service):
    push(read_table(spark, sample, "lineitem"), "D", "T", service=service)
    batch_sizes = [
        len(request["body"]["rows"]) for request in accepted(service, "rows")
    ]
    previewed_requests = JOBS["preview_line_requests"](spark, sample).collect()
    assert [request.n_rows for request in previewed_requests] == batch_sizes
    assert batch_sizes == [10_000] * 6


def test_tag_reach_estimates_are_within_tolerance(spark, tables):
    users_by_tag = defaultdict(list)
    for post in read_stored_rows(tables, "posts"):
        for hashtag in post["hashtags"] or []:
            if hashtag and hashtag["text"] is not None:
                users_by_tag[hashtag["text"].lower()].append(post["user_id"])
    for tag, n_uses, estimate in collect_tuples(
        JOBS["publish_tag_reach"](spark, tables)
    ):
        user_ids = users_by_tag.pop(tag)
        assert n_uses == len(user_ids) and estimate == pytest.approx(
            len(set(user_ids)), rel=0.05
        )
    assert not users_by_tag


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    requests_by_id = {
        row["request_id"]: row for row in read_stored_rows(tables, "request_log")
    }
    durations_by_group = defaultdict(list)
    for row in sorted(requests_by_id.values(), key=lambda row: row["duration_ms"]):
        durations_by_group[row["sent_at"].date(), row["http_method"]].append(
            row["duration_ms"]
        )
    report_df = JOBS["request_latency_quantiles"](spark, tables)
    for day, method, n_requests, n_timeouts, *quantiles in collect_tuples(report_df):
        durations = durations_by_group.pop((day, method))
        assert (n_requests, n_timeouts) == (
            len(durations),
            sum(ms >= 30_000 for ms in durations),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [rank for rank, ms in enumerate(durations, 1) if ms == value]
            assert (
                min(abs(rank - probability * n_requests) for rank in ranks)
                <= 0.002 * n_requests + 1
            )
    assert not durations_by_group


def test_sentiment_beats_majority_class_baseline_on_test_set(spark, tables):
    labels = {
        row["post_id"]: row["sentiment"]
        for row in read_stored_rows(tables, "post_labels")
    }
    scores = collect_tuples(JOBS["publish_post_sentiment"](spark, tables))
    post_ids = {post["post_id"] for post in read_stored_rows(tables, "posts")}
    assert sorted(post_id for post_id, *_ in scores) == sorted(post_ids)
    assert all(0 <= confidence <= 1 for *_, confidence in scores)
    assert all(
        (split == "unrated") == (post_id not in labels) for post_id, split, *_ in scores
    )

    held_out = [
        (labels[post_id], predicted)
        for post_id, split, predicted, _ in scores
        if split == "test"
    ]
    true_labels = [label for label, _ in held_out]
    n_correct = sum(label == predicted for label, predicted in held_out)
    assert (n_correct - max(map(true_labels.count, set(true_labels)))) / len(
        held_out
    ) > 0.15


@pytest.mark.parametrize(
    ("rated", "expected"),
    [
        ([], ["neutral"] * 3),
        ([(None, "positive")], ["positive"] * 3),
        (
            [("Good", "positive"), ("bad", "negative"), ("ugh", "negative")],
            ["positive", "negative", "negative"],
        ),
    ],
)
def test_sentiment_with_small_training_set(spark, rated, expected):
    messages_df = create_local_table(spark, [("GOOD!",), ("",), (None,)], "text string")
    training_df = create_local_table(spark, rated, "text string, sentiment string")
    scored_rows = collect_tuples(with_sentiment(messages_df, training_df))
    assert [predicted for _, predicted, _ in scored_rows] == expected
    assert scored_rows[1][1:] == scored_rows[2][1:]


def test_writer_cap_simulation_limits_parallelism(spark, tables):
    ids = [post["post_id"] for post in read_stored_rows(tables, "posts")]
    totals = len(ids), len(set(ids))
    assert set(collect_tuples(JOBS["rehearse_writer_cap"](spark, tables))) == {
        (16, *totals, 5, 5),
        (3, *totals, 3, 3),
    }


def test_writer_loss_simulation_duplicates_only_in_flight_batch(spark, sample):
    ids = sorted(
        reading["reading_id"] for reading in read_stored_rows(sample, "readings")
    )
    rows = sorted(JOBS["rehearse_writer_loss"](spark, sample).collect())
    assert [row.reading_id for row in rows] == ids and rows[
        (len(ids) - 1) // 2
    ].in_flight
    assert all(row.copies == 1 + row.in_flight for row in rows)
    assert sum(row.in_flight for row in rows) <= 250


def test_format_settings_simulation_respects_batch_and_writer_limits(spark, sample):
    n_orders = len(read_stored_rows(sample, "orders"))
    writes = JOBS["rehearse_format_settings"](spark, sample).collect()
    for write, batch_size, max_writers in zip(
        writes, (10_000, 1000, 2500), (5, 2, 2), strict=True
    ):
        assert write.n_rows == write.n_orders == n_orders
        assert 0 <= write.n_requests - math.ceil(n_orders / batch_size) < max_writers
        assert write.largest_request <= batch_size and write.n_short <= max_writers
        assert 1 <= write.peak_in_flight <= max_writers
    assert [write.largest_request for write in writes[1:]] == [1000, 2500]
    assert spark.conf.get("spark.bipush.batch_size", None) is None


def test_concurrent_streams_deliver_all_rows_within_concurrency_limit(spark, sample):
    rows = JOBS["stream_side_by_side"](spark, sample).collect()
    expected = [
        ("Events", event["event_id"]) for event in read_stored_rows(sample, "events")
    ]
    expected += [
        ("Readings", reading["reading_id"])
        for reading in read_stored_rows(sample, "readings")
    ]
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert 1 <= rows[0].peak_in_flight <= 5


@pytest.mark.parametrize("arrival", ["received_at", "TIMESTAMP '2024-03-01'"])
def test_crash_simulation_fails_once_between_table_writes_in_second_batch(
    spark, data_root, service, monkeypatch, tmp_path, arrival
):
    posts_df = read_table(spark, data_root / "sf0.001", "posts")
    posts_df.withColumn("received_at", expr(arrival)).write.parquet(
        f"{tmp_path}/posts.parquet"
    )
    monkeypatch.setattr(Service, "offline", lambda spark: service)
    JOBS["rehearse_stream_crash"](spark, str(tmp_path))
    requests = [r for r in read_sent_requests(service) if classify_request(r) == "rows"]
    outcomes = (
        (request["url_path"].split("/")[-2], request["status"]) for request in requests
    )
    steps = [step for step, _ in groupby(outcomes)]
    successful_batch = [("Tweets", 200), ("HashTags", 200)]
    assert steps == [
        *successful_batch,
        ("Tweets", 200),
        ("HashTags", 403),
        ("HashTags", 200),
        *successful_batch,
    ]
    assert get_mutation_kinds(service) == ["create", "rows"]


def test_cli_saves_result_and_job_output_files(spark, sample, tmp_path, configure):
    configure({"spark.bipush.output": None})
    output_conf = f"spark.bipush.output={tmp_path / 'output'}"
    main(
        [
            "dataset_definitions",
            sample,
            "--conf",
            output_conf,
            "--save",
            str(tmp_path / "result"),
        ]
    )

    datasets_df = spark.read.parquet(str(tmp_path / "result")).select(
        "group_name", "dataset_name"
    )
    (bodies_dir,) = tmp_path.glob("output/definitions-*/bodies")
    bodies_df = spark.read.json(str(bodies_dir)).select("group_name", "body.name")
    assert sorted(collect_tuples(bodies_df), key=str) == sorted(
        set(collect_tuples(datasets_df)), key=str
    )
