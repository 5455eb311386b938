import pytest

from bipush import (
    ServiceError,
    keyed_batch_payloads,
    merge_latest,
    push_by_group,
    push_new,
)
from bipush.service.protocol import Response
from bipush.sources.tables import create_local_table
from tests.helpers import (
    get_mutation_kinds,
    delivered_ids,
    with_interceptor,
    collect_tuples,
)


def test_only_new_keys_are_sent(spark, service, tmp_path):
    def push_ids(*ids):
        df = create_local_table(spark, [(n,) for n in ids], "id bigint")
        return push_new(
            df, ["id"], str(tmp_path / "ledger"), "D", "T", service=service
        ).n_rows

    assert [push_ids(5, None), push_ids(1, 5, 9, None), push_ids(1, 5, 9)] == [2, 2, 0]
    assert get_mutation_kinds(service) == ["create", "rows"]


def test_retry_delivers_rows_from_failed_load(spark, service, tmp_path):
    failing_service = with_interceptor(
        service, lambda request: Response(403, "Forbidden")
    )
    with pytest.raises(ServiceError):
        push_new(
            spark.range(3), ["id"], str(tmp_path), "D", "T", service=failing_service
        )
    push_new(spark.range(3), ["id"], str(tmp_path), "D", "T", service=service)
    assert delivered_ids(service) == [0, 1, 2]


def test_keyed_writes_support_special_column_names(spark, service, tmp_path):
    key_col, value_col = "author.id", "tag `count`"
    df = create_local_table(spark, [(None, 1), (None, 2)], "a string, b int").toDF(
        key_col, value_col
    )
    merged_df = merge_latest(df, [key_col], [value_col], str(tmp_path / "store"))
    assert (merged_df.columns, collect_tuples(merged_df)) == (
        [key_col, value_col],
        [(None, 2)],
    )
    assert (
        push_new(
            merged_df, [key_col], str(tmp_path / "ledger"), "D", "T", service=service
        ).n_rows
        == 1
    )
    assert list(push_by_group(df, key_col, "E", "T", service=service).targets) == [None]
    assert keyed_batch_payloads(df, [key_col], value_col).first().n_rows == 2


INITIAL_ROWS = [(1, 1, "old"), (2, 5, "kept"), (3, None, "undated"), (4, 1, "\uffff")]
INCREMENTAL_ROWS = [(1, 2, None), (2, None, "undated"), (4, 1, "😀"), (5, 1, "new")]
EXPECTED_ROWS = {
    (1, 2, None),
    (2, 5, "kept"),
    (3, None, "undated"),
    (4, 1, "😀"),
    (5, 1, "new"),
}


def merge(spark, rows, store_path):
    updates_df = create_local_table(spark, rows, "id int, version int, name string")
    return set(
        collect_tuples(
            merge_latest(updates_df, ["id"], ["version", "name"], str(store_path))
        )
    )


@pytest.mark.parametrize(
    "loads",
    [
        (INITIAL_ROWS, INCREMENTAL_ROWS),
        (INCREMENTAL_ROWS, INITIAL_ROWS, INCREMENTAL_ROWS),
    ],
)
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, loads):
    assert [merge(spark, rows, tmp_path) for rows in loads][-1] == EXPECTED_ROWS


def test_merge_ignores_incomplete_snapshot(spark, tmp_path):
    merge(spark, INITIAL_ROWS, tmp_path)
    (tmp_path / "2").mkdir()
    (tmp_path / "2" / "part-0.parquet").write_text("half a file, made up for the test")
    assert merge(spark, INCREMENTAL_ROWS, tmp_path) == EXPECTED_ROWS
