import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bipush import OptionError, batch_payloads, cap_partitions, keyed_batch_payloads
from bipush.operators.batching import build_request_bodies
from bipush.sources.tables import create_local_table
from tests.helpers import collect_tuples


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers())), st.integers(1, 12))
def test_batches_preserve_input_and_only_last_is_partial(chunks, batch_size):
    arrays = [pa.array(map(str, chunk), pa.string()) for chunk in chunks]
    batches = [
        (n_rows, json.loads(body)["rows"])
        for n_rows, body in build_request_bodies(arrays, batch_size)
    ]
    assert [row for _, rows in batches for row in rows] == sum(chunks, [])
    assert all(
        n_rows == len(rows) and 0 < n_rows <= batch_size for n_rows, rows in batches
    )
    assert all(n_rows == batch_size for n_rows, _ in batches[:-1])


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, []), (1, [1]), (6, [6]), (7, [7]), (8, [7, 1]), (14, [7, 7])],
)
def test_batch_size_boundaries(spark, n_rows, sizes):
    payloads_df = batch_payloads(spark.range(0, n_rows, 1, 1), 7)
    assert collect_tuples(payloads_df.select("batch_no", "n_rows")) == list(
        enumerate(sizes)
    )


def test_batches_each_partition_independently_of_arrow_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert collect_tuples(batch_payloads(spark.range(0, 10, 1, 2), 4)) == [
        (0, 0, 4, '{"rows":[{"id":0},{"id":1},{"id":2},{"id":3}]}'),
        (0, 1, 1, '{"rows":[{"id":4}]}'),
        (1, 0, 4, '{"rows":[{"id":5},{"id":6},{"id":7},{"id":8}]}'),
        (1, 1, 1, '{"rows":[{"id":9}]}'),
    ]


@pytest.mark.parametrize(("before", "after"), [(16, 5), (6, 5), (3, 3)])
def test_cap_partitions_only_reduces_partition_count(spark, before, after):
    assert cap_partitions(spark.range(0, 32, 1, before)).rdd.getNumPartitions() == after


def test_cap_partitions_assigns_rows_by_expression(spark):
    df = spark.range(-2, 7, 1, 1)
    partitioned_df = cap_partitions(df, 3, by=df.id).selectExpr(
        "id", "spark_partition_id()"
    )
    assert dict(collect_tuples(partitioned_df)) == {n: n % 3 for n in range(-2, 7)}


def test_limits_must_be_positive(spark):
    for operation in (cap_partitions, batch_payloads):
        with pytest.raises(OptionError):
            operation(spark.range(1), 0)


def test_keyed_batches_span_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 500)]
    rows = [(rng.choice(["hot", "hot", "hot", "", None, "cold"]), n) for n in ids]
    expected = set()
    for site in {site for site, _ in rows}:
        sorted_ids = sorted(n for row_site, n in rows if row_site == site)
        for batch_no, start in enumerate(range(0, len(sorted_ids), 9)):
            batch = sorted_ids[start : start + 9]
            body = json.dumps(
                {"rows": [{"id": n} for n in batch]}, separators=(",", ":")
            )
            expected.add((site, batch_no, len(batch), batch[0], batch[-1], body))
    df = create_local_table(spark, rows, "site string, id bigint")
    assert set(collect_tuples(keyed_batch_payloads(df, ["site"], "id", 9))) == expected
