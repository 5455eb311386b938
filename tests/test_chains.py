import random

import pyarrow.parquet as pq
import pytest

from bipush.operators.chains import find_roots
from bipush.sources.tables import create_local_table
from bipush.storage import Folder
from tests.helpers import collect_tuples


def reference_roots(parents):
    for start in parents:
        node, depth = start, 0
        while parents[node] in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        if 0 < depth <= len(parents):
            yield start, node, depth


def tangle():
    """Build a parent map with random trees, a long chain with high fan-out at its midpoint, and cycles with descendants."""
    rng = random.Random(5)
    parents = {n: rng.choice([None, -1, *[rng.randrange(300)] * 8]) for n in range(300)}
    parents |= {n: n - 1 for n in range(1000, 1140)}
    parents |= dict.fromkeys(range(2000, 2200), 1070)
    parents |= {3000: 3000, 3001: 3000, 3010: 3011, 3011: 3012, 3012: 3010}
    return parents | {n: n - 1 for n in range(3013, 3400)}


@pytest.mark.parametrize(
    "parents",
    [tangle(), {}, {1: None, 2: 9, 3: 9}, {1: 2, 2: 1}, {1: None, 2: 1}],
    ids=["tangle", "empty", "only roots", "only a cycle", "one reply"],
)
def test_roots_match_reference_traversal(spark, tmp_path, parents):
    edges_df = create_local_table(spark, parents.items(), "node bigint, parent bigint")
    assert sorted(
        collect_tuples(find_roots(edges_df, Folder(str(tmp_path))))
    ) == sorted(reference_roots(parents))
    assert len(list(tmp_path.glob("pass-*"))) <= 10


def test_skewed_parent_key_is_split_across_tasks_in_every_join(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    edges_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS node", "least(id - 1, 5) AS parent"
    )
    assert find_roots(edges_df, Folder(str(tmp_path))).count() == 29_999
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(rows_per_task) > 4 * 30_000 and max(rows_per_task) < 10_000
