from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from bipush.llm import assign_shards, rendezvous_shard, write_shards
from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpus import make_edge_case_documents

N_KEYS = 20_000


def shards(spark, *weight_configs):
    keys_df = spark.range(N_KEYS)
    return collect_tuples(
        keys_df.select(
            *(rendezvous_shard(keys_df.id, weights) for weights in weight_configs)
        )
    )


def assert_gapless(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shard for (shard,) in shards(spark, [1, 2, 0, 5]))
    fractions = [sizes[shard] / N_KEYS for shard in range(4)]
    assert fractions == pytest.approx([1 / 8, 2 / 8, 0, 5 / 8], abs=0.01)


def test_changing_one_shard_only_moves_rows_to_or_from_it(spark):
    rows = shards(spark, [1, 1, 1], [1, 1, 1, 1], [1, 0, 1], [1, 1, 3])
    assert all(
        after_add in (before, 3) and after_reweight in (before, 2)
        for before, after_add, _, after_reweight in rows
    )
    assert all(
        (after_remove == before) == (before != 1) for before, _, after_remove, _ in rows
    )
    assert sum(
        before != after_add for before, after_add, *_ in rows
    ) / N_KEYS == pytest.approx(1 / 4, abs=0.01)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_shards(spark.range(0, 3000, 1, n), [1, 3], "id", pieces=8)
        for n in (1, 7)
    )
    assert_gapless(single_partition_df)
    assert collect_multiset(single_partition_df) == collect_multiset(multi_partition_df)


def test_salting_spreads_hot_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sharded_df = assign_shards(
        spark.range(4000).withColumn("doc_id", lit(7)), [1, 1], salt=["id"]
    )
    assert_gapless(sharded_df)
    assert (
        max(
            collect_multiset(
                sharded_df.select(spark_partition_id(), col("slot") >= 0)
            ).values()
        )
        < 1000
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    docs_df = make_edge_case_documents(spark, "text").withColumn("slot", lit("old"))
    sharded_df = assign_shards(docs_df, [1, 1, 1])
    assert sharded_df.columns == [*docs_df.columns, "shard"]
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("slot")
    )
    assert_gapless(sharded_df)


def test_written_shards_match_assignments(spark, tmp_path):
    df = spark.range(200)
    path = str(tmp_path / "shards")
    write_shards(df, [1, 1, 2], path, "id")
    expected_df = assign_shards(df, [1, 1, 2], "id").drop("slot")
    assert collect_multiset(spark.read.parquet(path)) == collect_multiset(expected_df)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)
