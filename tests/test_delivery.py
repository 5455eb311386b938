"""Tests for writer behavior under service limits and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from bipush import OptionError, RetryPolicy, Service, ServiceError, encode_rows, push
from bipush.operators.delivery import StagedLoad, open_outbox
from bipush.operators.writers import make_table_batcher
from bipush.service.faults import Outage, Throttling
from bipush.service.protocol import Response
from bipush.storage import Folder
from tests.helpers import (
    accepted,
    get_mutation_kinds,
    delivered_ids,
    with_interceptor,
    read_journal_files,
    classify_request,
    peak_concurrency,
    extract_rows,
    read_sent_requests,
)


def row_requests(service):
    return [
        request
        for request in read_sent_requests(service)
        if classify_request(request) == "rows"
    ]


def statuses(service, task_no=0):
    return [
        request["status"]
        for request in row_requests(service)
        if request["task_no"] == task_no
    ]


@pytest.mark.parametrize(
    ("width", "cap", "writers"), [(16, None, 5), (3, None, 3), (16, 2, 2)]
)
def test_writer_count_never_exceeds_cap_or_input_partitions(
    spark, service, configure, width, cap, writers
):
    configure({"spark.sql.files.maxPartitionBytes": 512})
    slow_service = with_interceptor(service, lambda request: time.sleep(0.02))
    capped_service = slow_service.with_settings(batch_size=50, max_partitions=cap)
    receipt = push(spark.range(0, 1600, 1, width), "D", "T", service=capped_service)

    requests = accepted(service, "rows")
    assert (
        receipt.n_writers
        == len({request["task_no"] for request in requests})
        <= writers
    )
    assert peak_concurrency(service) <= writers
    assert (
        sum(len(request["body"]["rows"]) < 50 for request in requests)
        <= receipt.n_writers
    )
    assert delivered_ids(service) == list(range(1600))


def test_writer_cap_does_not_reduce_query_parallelism(spark, service):
    partition_ids_df = spark.range(0, 16, 1, 16).select(
        spark_partition_id().alias("id")
    )
    assert push(partition_ids_df, "D", "T", service=service).n_writers == 5
    assert delivered_ids(service) == list(range(16))


def test_writer_resumes_from_failed_batch(spark, service, tmp_path):
    outage = Outage(service.transport, "id", 25, ends_in=Folder(str(tmp_path)))
    flaky_service = replace(service, transport=outage)
    receipt = push(
        spark.range(0, 50, 1, 1),
        "D",
        "T",
        "overwrite",
        batch_size=10,
        service=flaky_service,
    )

    attempts = [
        (r["attempt"], r["batch_no"], r["status"]) for r in row_requests(service)
    ]
    assert attempts == [
        (0, 0, 200),
        (0, 1, 200),
        (0, 2, 500),
        (1, 2, 200),
        (0, 3, 200),
        (0, 4, 200),
    ]
    assert get_mutation_kinds(service) == ["create", "rows"]
    assert receipt.n_rows == 50 and delivered_ids(service) == list(range(50))


def test_writer_crash_does_not_lose_or_duplicate_rows(spark, service, tmp_path):
    def crash_once(request):
        if b'{"id":70}' in request.body and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)

    crashing_service = with_interceptor(service, crash_once)
    push(spark.range(0, 100, 1, 2), "D", "T", batch_size=10, service=crashing_service)
    assert (tmp_path / "died").exists()
    assert delivered_ids(service) == list(range(100))


def test_identical_batches_are_not_deduplicated(spark, service):
    duplicates_df = spark.range(0, 40, 1, 2).select(lit(7).alias("id"))
    push(duplicates_df, "D", "T", batch_size=5, service=service)
    assert delivered_ids(service) == [7] * 40


def test_retries_continue_while_making_progress(spark, service, tmp_path):
    def drop_each_batch_once(request):
        marker_file = tmp_path / request.body.hex()
        if not marker_file.exists():
            marker_file.touch()
            return Response(None, "no answer")

    flaky_service = with_interceptor(service, drop_each_batch_once)
    push(spark.range(0, 6, 1, 1), "D", "T", batch_size=1, service=flaky_service)
    assert statuses(service) == [None, 200] * 6


def test_server_errors_do_not_rebuild_batches(spark, service, tmp_path):
    def fail_every_tenth_batch_once(request):
        marker_file = tmp_path / request.body.hex()
        if request.body.endswith(b"0}]}") and not marker_file.exists():
            marker_file.touch()
            return Response(502, "Bad Gateway")

    def build_and_count_batches(chunks):
        for batch in make_table_batcher("/datasets/d/tables/t/rows", 1)(chunks):
            with open(tmp_path / "built", "a") as counter_file:
                counter_file.write("x")
            yield batch

    with open_outbox(
        spark, with_interceptor(service, fail_every_tenth_batch_once), 1
    ) as outbox:
        outbox.deliver(
            outbox.stage(encode_rows(spark.range(0, 200, 1, 1))),
            build_and_count_batches,
        )
    assert (statuses(service).count(502), len((tmp_path / "built").read_text())) == (
        20,
        200,
    )
    assert delivered_ids(service) == list(range(200))


def test_default_retry_policy_tolerates_ten_second_outage(spark, tmp_path):
    def simulate_outage(request):
        outage_marker = tmp_path / "began"
        if b'{"id":20}' in request.body and not outage_marker.exists():
            outage_marker.touch()
        if outage_marker.exists() and time.time() < outage_marker.stat().st_mtime + 10:
            return Response(502, "Bad Gateway")

    service = Service.offline(spark)
    flaky_service = with_interceptor(service, simulate_outage)
    push(spark.range(0, 80, 1, 2), "D", "T", batch_size=10, service=flaky_service)
    assert 502 in statuses(service) and delivered_ids(service) == list(range(80))


def test_catalog_calls_retry_without_creating_duplicate_dataset(service):
    methods = []

    @contextmanager
    def drop_first_response_per_method(timeout):
        def handle_request(request):
            methods.append(request.method)
            response = send(request)
            return (
                response
                if methods.count(request.method) > 1
                else Response(None, "no answer")
            )

        with service.transport.open(timeout) as send:
            yield handle_request

    flaky_service = replace(
        service, transport=SimpleNamespace(open=drop_first_response_per_method)
    )
    with flaky_service.connect() as client:
        dataset_id = client.create_dataset(None, "D", {"T": ()}, "none")
        assert client.datasets() == [(dataset_id, "D")]
    assert methods == ["POST", "GET", "GET", "GET"]


@pytest.mark.parametrize("mode", ["errorifexists", "overwrite"])
def test_failed_write_resumes_from_outbox_at_any_parallelism(
    spark, service, configure, tmp_path, mode
):
    write = partial(
        push, dataset="D", table="T", mode=mode, outbox=str(tmp_path / "outbox")
    )
    failing_service = replace(service, transport=Outage(service.transport, "id", 95))
    with pytest.raises(ServiceError):
        write(spark.range(0, 400, 1, 16), batch_size=7, service=failing_service)
    assert 0 < len(delivered_ids(service)) < 400

    configure(
        {"spark.sql.files.maxPartitionBytes": 512, "spark.sql.files.minPartitionNum": 3}
    )
    unevaluated_df = spark.range(3).select(
        raise_error("again").cast("bigint").alias("id")
    )
    for _ in range(2):
        receipt = write(
            unevaluated_df, batch_size=11, service=replace(service, max_partitions=2)
        )
        assert receipt.n_rows == 400 and delivered_ids(service) == list(range(400))
    assert get_mutation_kinds(service) == ["create", "rows"]
    with pytest.raises(OptionError, match="belongs to another write"):
        write(unevaluated_df, table="Other", service=service)


@pytest.mark.parametrize(
    ("sizes", "shares"),
    [([], []), ([5, 5], ["a", "b"]), ([9, 1, 1, 1, 1], ["a", "bc", "de"])],
)
def test_assigns_consecutive_files_to_writers_balanced_by_size(tmp_path, sizes, shares):
    load = StagedLoad.deal(
        Folder(str(tmp_path)), dict(zip("abcdef", sizes)), max_writers=3
    )
    assert list(map("".join, load.shares)) == shares


def test_parallel_writes_share_concurrency_limit(spark, service):
    slow_service = with_interceptor(
        service, lambda request: time.sleep(0.05)
    ).with_settings(max_partitions=3)
    write = partial(
        push, spark.range(0, 120, 1, 3), table="T", batch_size=4, service=slow_service
    )
    with ThreadPoolExecutor() as pool:
        assert [receipt.n_writers for receipt in pool.map(write, "AB")] == [3, 3]
    assert peak_concurrency(service) <= 3


def test_persistent_outage_raises_only_after_all_writers_stop(spark, service):
    slow_service = with_interceptor(service, lambda request: time.sleep(0.1))
    failing_service = replace(
        slow_service, transport=Outage(slow_service.transport, "id", 0)
    )
    with pytest.raises(ServiceError, match="^store offline$") as exc_info:
        push(spark.range(0, 20, 1, 2), "D", "T", batch_size=2, service=failing_service)
    assert exc_info.value.status == 500
    attempt_times = [
        datetime.fromisoformat(r["sent_at"])
        for r in read_sent_requests(service)
        if r["status"] == 500
    ]
    assert (
        attempt_times[-1] - attempt_times[0]
    ).total_seconds() >= 0.9 * service.retries.outage_seconds
    assert (
        attempt_times[-2] - attempt_times[0]
    ).total_seconds() <= 1.5 * service.retries.outage_seconds
    assert delivered_ids(service) == list(range(10, 20))


def test_rejected_batch_is_not_retried(spark, service):
    rejecting_service = with_interceptor(
        service, lambda request: Response(400, "Bad Request")
    )
    with pytest.raises(ServiceError, match="^Bad Request$"):
        push(
            spark.range(0, 100_000, 1, 1),
            "D",
            "T",
            batch_size=10,
            service=rejecting_service,
        )
    assert statuses(service) == [400]


def test_rejected_batch_aborts_other_writers(spark, service):
    def reject_first_row(request):
        return (
            Response(400, "Bad Request")
            if b'{"id":0}' in request.body
            else time.sleep(0.05)
        )

    rejecting_service = with_interceptor(service, reject_first_row)
    with pytest.raises(ServiceError, match="^Bad Request$"):
        push(
            spark.range(0, 2000, 1, 2),
            "D",
            "T",
            batch_size=1,
            service=rejecting_service,
        )
    assert len(delivered_ids(service)) < 1000


def test_each_writer_refreshes_token_and_backs_off_when_throttled(spark, service):
    initial_token = service.credentials.token()
    throttled_service = replace(
        service, transport=Throttling(service.transport, initial_token)
    )
    push(spark.range(0, 40, 1, 2), "D", "T", batch_size=10, service=throttled_service)

    assert statuses(service, 0) == statuses(service, 1) == [401, 429, 200, 200]
    assert delivered_ids(service) == list(range(40))
    contents = read_journal_files(service).values()
    assert contents and not any(
        initial_token.encode() in content for content in contents
    )


def test_persistent_throttling_fails_after_max_retries(spark, service):
    throttled_service = with_interceptor(
        service, lambda request: Response(429, "Too Many Requests")
    )
    limited_retry_service = throttled_service.with_settings(
        retries=RetryPolicy(resends=3, first_pause_seconds=0.001)
    )
    with pytest.raises(ServiceError, match="Too Many Requests"):
        push(spark.range(0, 1, 1, 1), "D", "T", service=limited_retry_service)
    assert statuses(service) == [429] * 4


def test_journal_files_are_compressed(spark, service):
    push(
        spark.range(0, 5000, 1, 1).selectExpr("id", "'open' AS status"),
        "D",
        "T",
        service=service,
    )
    files = read_journal_files(service)
    assert 5 * sum(file.stat().st_size for file in files) < sum(
        map(len, files.values())
    )


def test_reads_journal_as_request_log(spark, service):
    df = spark.range(0, 2, 1, 1).selectExpr("id", "'é\n' AS s")
    receipt = push(df, "D", "T", service=service)
    log_df = service.journal.request_log(spark)
    (request,) = log_df.filter("task_no IS NOT NULL").collect()
    assert request.body == '{"rows":[{"id":0,"s":"é\\n"},{"id":1,"s":"é\\n"}]}'
    assert {row.run_id for row in log_df.collect()} == {receipt.run_id}
    assert log_df.count() == len(read_sent_requests(service))
    assert extract_rows(accepted(service, "rows"))[0] == {"id": 0, "s": "é\n"}
