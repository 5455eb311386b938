import random
from collections import Counter
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col

from bipush import (
    OptionError,
    SchemaError,
    Service,
    TargetError,
    push,
    push_first_arrivals,
    push_record_stream,
    push_stream,
    push_stream_tables,
    push_with_backfill,
)
from bipush.jobs import feeds
from bipush.operators.delivery import Outbox
from bipush.service.protocol import Response
from bipush.sources.replay import replay
from bipush.sources.tables import create_local_table
from bipush.storage import Folder
from bipush.streaming.leaders import make_leaderboard_transform
from tests.helpers import (
    accepted,
    at,
    collect_multiset,
    get_mutation_kinds,
    delivered_ids,
    with_interceptor,
    get_query_plan,
    read_sent_requests,
    collect_tuples,
)

TAGGED_POSTS_SCHEMA = (
    "created_at timestamp, received_at timestamp, hashtags array<struct<text: string>>"
)


@pytest.fixture
def run(spark, service, tmp_path):
    """Return a helper that appends source rows and runs a feed from its checkpoint until idle."""

    def run_once(start_feed, rows, schema="id bigint", **options):
        input_df = create_local_table(spark, rows, schema)
        input_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        feed = start_feed(
            spark.readStream.schema(schema).parquet(str(tmp_path / "inbox")),
            checkpoint=str(tmp_path / "checkpoint"),
            trigger={"availableNow": True},
            **{"service": service, **options},
        )
        feed.query.awaitTermination()
        return feed

    return run_once


def held(spark, service, feed):
    return collect_multiset(service.journal.table_rows(spark, *feed.targets.values()))


def make_tagged_post(created_minute, received_minute, *tags):
    return (
        at(minutes=created_minute),
        at(minutes=received_minute),
        [{"text": tag} for tag in tags],
    )


def with_forbidden_table(service, table):
    return with_interceptor(
        service, lambda r: Response(403) if f"/{table}/" in r.path else None
    )


push_to_test_table = partial(push_stream, dataset="D", table="T")


def test_stream_creates_dataset_once_and_skips_empty_batches(run, service):
    for rows in ([(1,), (1,)], [], [(2,)]):
        run(push_to_test_table, rows)
    assert get_mutation_kinds(service) == ["create", "rows"]
    assert accepted(service, "create")[0]["url_path"].endswith("basicFIFO")
    assert (len(accepted(service, "rows")), delivered_ids(service)) == (2, [1, 1, 2])


def test_table_is_cleared_only_on_first_start(spark, run, service):
    push(spark.range(9), "D", "T", service=service)
    run(push_to_test_table, [], append=False)
    assert get_mutation_kinds(service) == ["create", "rows", "clear"]
    run(push_to_test_table, [(1,)], append=False)
    feed = run(push_to_test_table, [(2,)], append=False)
    assert get_mutation_kinds(service) == ["create", "rows", "clear", "rows"]
    assert held(spark, service, feed) == {(1,): 1, (2,): 1}


def test_stream_rejects_unsupported_type_before_any_request(run, service):
    with pytest.raises(SchemaError, match="Unsupported type"):
        run(push_to_test_table, [([1],)], "ids array<int>")
    assert read_sent_requests(service) == []


def test_analysis_error_does_not_clear_table(spark, run, service):
    push(spark.range(1), "D", "T", service=service)
    with pytest.raises(AnalysisException):
        run(
            lambda stream_df, **options: push_to_test_table(
                stream_df.sort("id"), **options
            ),
            [],
            append=False,
        )
    assert get_mutation_kinds(service) == ["create", "rows"]


def test_missing_table_leaves_no_active_query_and_loses_no_rows(spark, run, service):
    push(spark.range(0), "D", "Other", service=service)
    with pytest.raises(TargetError, match="table T not found"):
        run(push_to_test_table, [(1,)])
    assert spark.streams.active == []
    run(push_to_test_table, [(2,)], table="Other")
    assert delivered_ids(service) == [1, 2]


def test_batch_commits_only_after_delivery_to_all_tables(spark, run, service):
    transforms = {"A": lambda df: df, "B": lambda df: df}
    start_feed = partial(
        push_stream_tables, dataset="D", shapes=transforms, append=False
    )
    failing_service = with_interceptor(
        service, lambda r: Response(403) if "/B/" in r.path else None
    )
    run(start_feed, [(1,)])
    with pytest.raises(StreamingQueryException):
        run(start_feed, [(2,)], service=failing_service)
    feed = run(start_feed, [(3,)])

    assert get_mutation_kinds(service) == ["create", "rows"]
    expected = Counter((table, n) for table in "AB" for n in (1, 2, 3))
    delivered_df = service.journal.dataset_rows(spark, feed.targets.values())
    assert collect_multiset(delivered_df) == expected


def test_replayed_batch_is_recomputed_only_for_pending_table(run, service, monkeypatch):
    transforms = {"A": lambda df: df, "B": lambda df: df.selectExpr("-id AS id")}
    start_feed = partial(push_stream_tables, dataset="D", shapes=transforms)
    with pytest.raises(StreamingQueryException):
        run(start_feed, [(1,)], service=with_forbidden_table(service, "B"))
    plans, original_stage = [], Outbox.stage

    def stage_spy(outbox, rows, load_no):
        plans.append(get_query_plan(rows))
        return original_stage(outbox, rows, load_no)

    monkeypatch.setattr(Outbox, "stage", stage_spy)
    run(start_feed, [(2,)])
    # The replay stages one table, which needs no cache. The next batch stages both.
    assert ["InMemoryTableScan" in plan for plan in plans] == [False, True, True]
    assert delivered_ids(service) == [-2, -1, 1, 2]


def test_replayed_batch_updates_state_when_pending_table_ignores_input(run, service):
    def start_feed(stream_df, **options):
        transforms = {"A": lambda df: df, "B": lambda df: df.sparkSession.range(1)}
        return push_stream_tables(
            stream_df.dropDuplicates(), "D", transforms, **options
        )

    with pytest.raises(StreamingQueryException):
        run(start_feed, [(1,), (2,)], service=with_forbidden_table(service, "B"))
    run(start_feed, [(2,), (3,)])
    assert delivered_ids(service) == [0, 0, 1, 2, 3]


def test_fully_delivered_batch_is_not_resent_on_replay(run, service, tmp_path):
    run(push_to_test_table, [(1,)])
    run(push_to_test_table, [(2,)])
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    run(push_to_test_table, [(3,)])
    assert delivered_ids(service) == [1, 2, 3]


def test_restarted_fanout_preserves_null_empty_and_duplicate_posts(spark, run, service):
    schema = f"post_id bigint, text string, author struct<screen_name: string>, {TAGGED_POSTS_SCHEMA}"
    # These posts are synthetic test data.
    duplicate_post = (
        1,
        "hello",
        {"screen_name": "ann"},
        *make_tagged_post(0, 0, "a", "a", None),
    )
    posts = [
        duplicate_post,
        duplicate_post,
        (2, "", None, *make_tagged_post(0, 0)),
        (3, *[None] * 5),
    ]
    posts.append((None, None, None, None, None, [None]))
    with pytest.raises(StreamingQueryException):
        run(
            feeds.start_fanout,
            posts,
            schema,
            service=with_forbidden_table(service, "HashTags"),
        )
    feed = run(feeds.start_fanout, [], schema)

    delivered_df = service.journal.dataset_rows(spark, feed.targets.values())
    assert collect_multiset(
        delivered_df.select("table_name", "id", "text", "tag", "screen_name")
    ) == {
        ("Tweets", 1, "hello", None, "ann"): 2,
        ("Tweets", 2, "", None, None): 1,
        ("Tweets", 3, None, None, None): 1,
        ("Tweets", None, None, None, None): 1,
        ("HashTags", 1, None, "a", "ann"): 4,
        ("HashTags", 1, None, None, "ann"): 2,
        ("HashTags", None, None, None, None): 1,
    }


def test_partially_delivered_batch_is_resent_in_full(run, service):
    single_row_service = service.with_settings(batch_size=1)
    failing_service = with_interceptor(
        single_row_service, lambda r: Response(403) if b":2}" in r.body else None
    )
    with pytest.raises(StreamingQueryException):
        run(push_to_test_table, [(1,), (2,)], service=failing_service)
    run(push_to_test_table, [])
    assert delivered_ids(service) == [1, 1, 2]


def test_replaying_delivered_uncommitted_batch_only_updates_state(
    run, service, tmp_path
):
    start_feed = partial(
        push_first_arrivals, key="id", arrival="id", dataset="D", table="T"
    )
    run(start_feed, [(1,)])
    run(start_feed, [(2,)])
    for commit_file in (tmp_path / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    run(start_feed, [(2,), (3,)])
    run(start_feed, [])
    assert delivered_ids(service) == [1, 2, 3]


def test_first_arrivals_deduplicates_within_batches_and_across_restarts(
    spark, run, service
):
    start_feed = partial(
        push_first_arrivals, key="id", arrival="seen", dataset="D", table="T"
    )
    schema = "note string, id bigint, seen int"
    run(
        start_feed,
        [("a", 1, 2), ("z", 1, 1), ("z", 1, 1), (None, 2, 2), ("no key", None, 2)],
        schema,
    )
    feed = run(
        start_feed,
        [(None, 2, 2), ("again", 1, 9), ("z", 3, 9), ("again", None, 9)],
        schema,
    )
    assert held(spark, service, feed) == Counter(
        [("z", 1, 1), (None, 2, 2), ("no key", None, 2), ("z", 3, 9)]
    )


def test_tag_trends_emit_closed_hourly_windows_and_drop_only_late_rows(
    spark, run, service
):
    future_dated_post = make_tagged_post(600, 2, "early")
    first_batch = [
        make_tagged_post(1, 1, "A", "a", None),
        future_dated_post,
        make_tagged_post(68, 69, "b"),
    ]
    second_batch = [
        make_tagged_post(59, 69, "a"),
        make_tagged_post(58, 69, "late"),
        make_tagged_post(69, 69),
        make_tagged_post(75, 75, "b"),
    ]
    feed = run(feeds.start_tag_trends, first_batch, TAGGED_POSTS_SCHEMA)
    assert not held(spark, service, feed)

    run(feeds.start_tag_trends, second_batch, TAGGED_POSTS_SCHEMA)
    assert held(spark, service, feed) == {("2024-03-01 00:00:00", "a", 2): 1}

    feeds.flush_tag_trends(spark, feed.checkpoint, service)
    assert held(spark, service, feed) == {
        ("2024-03-01 00:00:00", "a", 2): 1,
        ("2024-03-01 01:00:00", "b", 2): 1,
        ("2024-03-01 10:00:00", "early", 1): 1,
    }
    assert "clear" not in get_mutation_kinds(service)


def test_leaderboard_is_overwritten_after_each_batch(spark, run, service):
    start_feed = partial(feeds.start_tag_leaderboard, size=2)
    feed = run(
        start_feed, [make_tagged_post(0, 0, "c", "b", "B", "a")], TAGGED_POSTS_SCHEMA
    )
    assert set(held(spark, service, feed)) == {(1, "a", 1), (2, "b", 1)}
    run(start_feed, [make_tagged_post(0, 0, "C")], TAGGED_POSTS_SCHEMA)
    assert set(held(spark, service, feed)) == {(1, "c", 2), (2, "a", 1)}
    assert get_mutation_kinds(service) == ["create", "clear", "rows", "clear", "rows"]


def test_incremental_leaderboard_matches_full_recount_with_replays(spark, tmp_path):
    update_leaderboard = make_leaderboard_transform(Folder(str(tmp_path)), 3)
    counts = Counter()
    rng = random.Random(4)
    for _ in range(8):
        batch_keys = rng.choices(["a", "b", "c", "d", "e", "\uffff", "😀"], k=7)
        counts.update(batch_keys)
        updates_df = create_local_table(
            spark, {(key, counts[key]) for key in batch_keys}, "k string, n bigint"
        )
        top_entries = sorted(sorted(counts.items()), key=lambda entry: -entry[1])[:3]
        expected = [(rank, *entry) for rank, entry in enumerate(top_entries, 1)]
        assert (
            collect_tuples(update_leaderboard(updates_df))
            == collect_tuples(update_leaderboard(updates_df))
            == expected
        )


def test_late_reading_does_not_overwrite_newer_reading(spark, run, service):
    schema = "device_id int, reading_id int, is_online boolean, power_w double, taken_at timestamp"
    run(
        feeds.start_status_board,
        [(1, 5, None, 1.5, at(hours=2)), (2, 6, True, 2.0, None)],
        schema,
    )
    late_readings = [
        (1, 7, True, 9.0, at(hours=1)),
        (1, 8, True, 9.0, None),
        (2, 9, False, None, None),
    ]
    feed = run(feeds.start_status_board, late_readings, schema)
    assert set(held(spark, service, feed)) == {
        (1, 3, 5, None, 1.5, "2024-03-01 02:00:00"),
        (2, 2, 9, False, None, None),
    }


def test_backfill_cuts_over_to_stream_once_without_gaps_or_duplicates(
    spark, run, service
):
    schema = "id bigint, day int"
    rows = [(1, 1), (2, 8), (3, None)]
    history_df = create_local_table(spark, rows, schema)

    def start_feed(stream_df, **options):
        return push_with_backfill(
            history_df, stream_df, col("day") < 8, "D", "T", **options
        )

    push(history_df, "D", "T", service=service)
    run(start_feed, rows, schema)
    feed = run(start_feed, [(4, 9)], schema)
    assert get_mutation_kinds(service) == ["create", "rows", "clear", "rows"]
    assert held(spark, service, feed) == Counter([*rows, (4, 9)])


def test_state_store_uses_default_parallelism_when_shuffle_partitions_unset(
    spark, run, configure
):
    configure({"spark.sql.shuffle.partitions": None})
    feed = run(
        feeds.start_tag_leaderboard, [make_tagged_post(0, 0, "a")], TAGGED_POSTS_SCHEMA
    )
    (state_operator,) = feed.query.lastProgress["stateOperators"]
    assert (
        state_operator["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    )
    assert "rocksdbPutCount" in state_operator["customMetrics"]
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_replay_emits_each_row_once_in_order(spark, tmp_path):
    values = [None, *range(90, 0, -1), 45, 45]
    batches = []
    with replay(
        create_local_table(spark, [(n,) for n in values], "n int"), "n"
    ) as source:
        writer = source.stream.writeStream.option("checkpointLocation", str(tmp_path))
        source.play(
            writer.foreachBatch(
                lambda df, _: batches.append(collect_tuples(df))
            ).start()
        )
    replayed_values = [n for batch in batches for n in sorted(n or 0 for (n,) in batch)]
    assert (len(batches), replayed_values) == (3, sorted(n or 0 for n in values))


@pytest.mark.parametrize(("max_batch_bytes", "n_batches"), [(10**9, 3), (3000, 6)])
def test_replay_splits_tied_rows_into_bounded_batches(
    spark, tmp_path, max_batch_bytes, n_batches
):
    batch_sizes = []
    tied_df = spark.range(1000, 2000).selectExpr("id", "7 AS at")
    with replay(tied_df, "at", max_batch_bytes) as source:
        writer = source.stream.writeStream.option("checkpointLocation", str(tmp_path))
        source.play(
            writer.foreachBatch(lambda df, _: batch_sizes.append(df.count())).start()
        )
    assert sum(batch_sizes) == 1000 and batch_sizes == pytest.approx(
        [1000 / n_batches] * n_batches, rel=0.3
    )


def test_record_stream_schema_matches_record_type(run, service):
    class Half(NamedTuple):
        id: int
        half: float | None

    class Nested(NamedTuple):
        id: list[int]

    start_feed = partial(push_record_stream, dataset="D", table="T")
    with pytest.raises(SchemaError, match="^Unsupported type"):
        run(start_feed, [(3,)], record_type=Nested)
    assert get_mutation_kinds(service) == []
    feed = run(start_feed, [], record_type=Half, build=lambda id: Half(id, id / 2))
    assert feed.targets["T"].columns == (("id", "Int64"), ("half", "Double"))
    assert [r["body"]["rows"] for r in accepted(service, "rows")] == [
        [{"id": 3, "half": 1.5}]
    ]


def test_live_job_resumes_from_checkpoint_and_journals_only_when_configured(
    spark, service, tmp_path, configure, monkeypatch, caplog
):
    def append_post_and_run(post_id):
        author_expr = "('' AS screen_name, 0 AS followers) AS author"
        select_list = (
            f"{post_id}L AS post_id, now() AS created_at, '' AS text, {author_expr}"
        )
        spark.sql(f"SELECT {select_list}").write.mode("append").parquet(
            str(tmp_path / "posts.parquet")
        )
        return sorted(
            row.id for row in feeds.stream_live_posts(spark, str(tmp_path)).collect()
        )

    configure({"spark.bipush.checkpoint": str(tmp_path / "checkpoint")})
    assert append_post_and_run(1) == [1] and "dry run" in caplog.text

    configure({"spark.bipush.uri": "https://dashboards.example"})
    monkeypatch.setattr(Service, "from_session", lambda spark: service)
    assert (append_post_and_run(2), append_post_and_run(3)) == ([1, 2], [1, 2, 3])
    monkeypatch.setattr(
        Service, "from_session", lambda spark: replace(service, journal=None)
    )
    assert append_post_and_run(4) == [] and delivered_ids(service) == [1, 2, 3]

    configure({"spark.bipush.checkpoint": None})
    with pytest.raises(OptionError, match="spark.bipush.checkpoint"):
        append_post_and_run(5)
