import pytest
from pyspark.errors import PySparkException

from bipush import (
    OptionError,
    SchemaError,
    TargetError,
    push,
    push_by_group,
    push_tables,
)
from bipush.sources.tables import create_local_table
from bipush.storage import get_shared_folder
from tests.helpers import (
    GROUPS_SCHEMA,
    accepted,
    collect_multiset,
    get_mutation_kinds,
    delivered_ids,
    extract_rows,
    read_sent_requests,
    collect_tuples,
)

ALL_MODES = ["append", "overwrite", "errorifexists", "ignore"]


@pytest.fixture
def with_groups(spark, service):
    groups = [
        ("g3", 3, "Sales"),
        ("g/1", 1, "Sales"),
        ("g2", 2, "sales"),
        ("g4", 4, "Idle"),
    ]
    service.transport.restore_groups(create_local_table(spark, groups, GROUPS_SCHEMA))
    return service


@pytest.mark.parametrize("mode", ALL_MODES)
def test_all_save_modes_create_missing_dataset_without_clearing(spark, service, mode):
    receipt = push(spark.range(3), "Test", "People", mode, service=service)

    assert get_mutation_kinds(service) == ["create", "rows"]
    (create_request,) = accepted(service, "create")
    assert create_request["url_path"] == "/datasets?retentionPolicy=basicFIFO"
    assert create_request["body"] == {
        "name": "Test",
        "tables": [
            {"name": "People", "columns": [{"name": "id", "dataType": "Int64"}]}
        ],
    }
    paths = {request["url_path"] for request in accepted(service, "rows")}
    assert paths == {f"/datasets/{receipt.target.dataset_id}/tables/People/rows"}
    assert receipt.n_rows == 3


@pytest.mark.parametrize(
    ("mode", "steps", "held"),
    [
        ("append", [], [0, 1, 1, 2]),
        ("ignore", [], [0, 1, 1, 2]),
        ("OverWrite", ["clear", "rows"], [1, 2]),
    ],
)
def test_save_modes_on_existing_dataset(spark, service, mode, steps, held):
    push(spark.range(2), "Test", "People", service=service)
    receipt = push(spark.range(1, 3), "Test", "People", mode, service=service)
    assert get_mutation_kinds(service) == ["create", "rows", *steps]
    rows = service.journal.table_rows(spark, receipt.target).collect()
    assert sorted(row.id for row in rows) == held


@pytest.mark.parametrize("table", ["People", "Others"])
def test_default_mode_raises_if_dataset_exists(spark, service, table):
    push(spark.range(1), "Test", "People", service=service)
    with pytest.raises(TargetError, match=f"^table {table} already exists$"):
        push(spark.range(5), "Test", table, service=service)
    assert delivered_ids(service) == [0]


def test_empty_overwrite_only_clears_target_table(spark, service):
    receipts = push_tables(
        {"A": spark.range(2), "B": spark.range(1)}, "Test", service=service
    )
    push(spark.range(0), "Test", "A", "overwrite", service=service)
    assert get_mutation_kinds(service) == ["create", "rows", "clear"]
    targets = [receipt.target for receipt in receipts.values()]
    assert collect_tuples(service.journal.dataset_rows(spark, targets)) == [("B", 0)]


def test_failed_query_leaves_target_unchanged(spark, service):
    push(spark.range(2), "Test", "People", service=service)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('bad row')) AS id"
    )
    with pytest.raises(PySparkException, match="bad row"):
        push(failing_df, "Test", "People", "overwrite", service=service)
    assert get_mutation_kinds(service) == ["create", "rows"]


def test_write_rejects_unsupported_type_before_any_request(spark, service):
    df = spark.range(1).selectExpr("binary('x') AS raw")
    with pytest.raises(SchemaError, match="Unsupported type binary"):
        push(df, "Test", "T", "overwrite", service=service)
    assert read_sent_requests(service) == []


def test_missing_table_raises_before_any_table_is_cleared(spark, service):
    push(spark.range(1), "Test", "People", service=service)
    dfs_by_table = {"People": spark.range(1), "Others": spark.range(1)}
    with pytest.raises(TargetError, match="table Others not found in dataset Test"):
        push_tables(dfs_by_table, "Test", "overwrite", service=service)
    assert get_mutation_kinds(service) == ["create", "rows"]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"dataset": ""}, "'dataset' must be specified"),
        ({"table": None}, "'table' must be specified"),
        ({"table": ".."}, "cannot be named"),
        ({"mode": "upsert"}, "Unknown save mode"),
        ({"batch_size": 0}, "'batch_size' must be a whole number"),
        ({"retention": "forever"}, "'retention' must be none or basicFIFO"),
    ],
)
def test_rejects_invalid_options(spark, service, arguments, message):
    with pytest.raises(OptionError, match=message):
        push(
            spark.range(1),
            **{"dataset": "D", "table": "T", **arguments},
            service=service,
        )
    assert read_sent_requests(service) == []


def test_dataset_lookup_uses_first_exact_name_match(spark, service):
    with service.connect() as client:
        dataset_ids = [
            client.create_dataset(None, name, {"T": ()}, "none")
            for name in ("test", "Test", "Test")
        ]
    assert (
        push(spark.range(1), "Test", "T", "append", service=service).target.dataset_id
        == dataset_ids[1]
    )


def test_exceeding_batch_size_sends_second_request(spark, service):
    receipt = push(spark.range(0, 10_001, 1, 1), "Test", "People", service=service)
    requests = accepted(service, "rows")
    assert [len(request["body"]["rows"]) for request in requests] == [10_000, 1]
    assert [row["id"] for row in extract_rows(requests)] == list(range(10_001))
    assert (receipt.n_rows, receipt.n_requests, receipt.n_writers) == (10_001, 2, 1)


def test_multiple_tables_are_created_in_one_request(spark, service):
    dfs_by_table = {
        "Numbers": spark.range(2),
        "Empty": spark.range(0).selectExpr("'' AS word"),
    }
    receipts = push_tables(dfs_by_table, "Test", service=service)
    (create_request,) = accepted(service, "create")
    assert create_request["url_path"].endswith("retentionPolicy=none")
    assert [table["name"] for table in create_request["body"]["tables"]] == [
        "Numbers",
        "Empty",
    ]
    assert (receipts["Numbers"].n_rows, receipts["Empty"].n_requests) == (2, 0)


def test_schema_is_updated_only_when_requested(spark, service):
    first_receipt = push(
        spark.range(1), "Test", "People", update_schema=True, service=service
    )
    evolved_df = spark.range(1).selectExpr("id", "true AS active")
    push(evolved_df, "Test", "People", "overwrite", service=service)
    assert "update" not in get_mutation_kinds(service)

    last_receipt = push(
        evolved_df, "Test", "People", "overwrite", update_schema=True, service=service
    )
    assert get_mutation_kinds(service)[-3:] == ["clear", "update", "rows"]
    (update_request,) = accepted(service, "update")
    assert (
        update_request["url_path"]
        == first_receipt.target.path
        == last_receipt.target.path
    )
    assert update_request["body"]["columns"][1] == {
        "name": "active",
        "dataType": "Boolean",
    }


def test_names_and_ids_are_url_encoded_as_single_path_segments(spark, with_groups):
    receipt = push(
        spark.range(1), "D", "A+B 100%/Größe", group="Sales", service=with_groups
    )
    assert receipt.target.rows_path == (
        f"/groups/g%2F1/datasets/{receipt.target.dataset_id}"
        "/tables/A%2BB%20100%25%2FGr%C3%B6%C3%9Fe/rows"
    )


def test_rejects_unknown_group(spark, with_groups):
    with pytest.raises(TargetError, match="^group SALES not found$"):
        push(spark.range(1), "Test", "People", group="SALES", service=with_groups)
    assert get_mutation_kinds(with_groups) == []


def test_rows_are_routed_only_to_matching_groups(spark, with_groups, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    teams = ["Sales", "Sales", "sales", None, "Sales ", ""]
    rows = [(n, teams[n % len(teams)]) for n in range(120)]
    df = create_local_table(spark, rows, "id bigint, team string")
    service = with_groups.with_settings(batch_size=3)

    routing = push_by_group(df, "team", "Roster", "People", service=service)

    group_ids = {name: target.group_id for name, target in routing.targets.items()}
    assert group_ids == {"Sales": "g/1", "sales": "g2", None: None}
    assert get_mutation_kinds(service) == ["create"] * 3 + ["rows"]
    for name, target in routing.targets.items():
        requests = [
            r for r in accepted(service, "rows") if r["url_path"] == target.rows_path
        ]
        assert all(len(request["body"]["rows"]) <= 3 for request in requests)
        received_rows = sorted(extract_rows(requests), key=lambda row: row["id"])
        assert received_rows == [{"id": n} for n, team in rows if team == name]
    assert collect_multiset(routing.unrouted.select("error")) == {
        ("group Sales  not found",): 20,
        ("group  not found",): 20,
    }


def test_routing_fills_batches_and_splits_skewed_group_across_writers(
    spark, with_groups
):
    team_expr = (
        "CASE id % 10 WHEN 0 THEN 'sales' WHEN 1 THEN NULL ELSE 'Sales' END AS team"
    )
    df = spark.range(0, 6400, 1, 64)
    service = with_groups.with_settings(batch_size=1000)
    targets = push_by_group(
        df.selectExpr("id", team_expr), "team", "R", "T", service=service
    ).targets
    requests_by_group = {
        name: [
            r for r in accepted(service, "rows") if r["url_path"] == target.rows_path
        ]
        for name, target in targets.items()
    }
    assert all(
        len(requests) <= -(-len(extract_rows(requests)) // 1000) + 4
        for requests in requests_by_group.values()
    )
    assert len({request["task_no"] for request in requests_by_group["Sales"]}) >= 3


def test_routing_modifies_no_group_if_one_fails_validation(spark, with_groups):
    push(spark.range(1), "Roster", "People", group="sales", service=with_groups)
    df = create_local_table(
        spark, [(1, "Sales"), (2, "sales"), (3, None)], "id bigint, team string"
    )
    with pytest.raises(TargetError, match="already exists"):
        push_by_group(df, "team", "Roster", "People", service=with_groups)
    assert get_mutation_kinds(with_groups) == ["create", "rows"]


def test_outbox_is_removed_after_push(spark, service):
    push(spark.range(3), "Test", "People", service=service)
    assert not [
        e
        for e in get_shared_folder(spark).entries()
        if e.base_name.startswith("outbox")
    ]
