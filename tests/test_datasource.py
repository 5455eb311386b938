import time

import pytest
from pyspark.errors import PySparkException

from bipush import register
from bipush.sources.tables import create_local_table
from tests.helpers import (
    DATASETS_SCHEMA,
    GROUPS_SCHEMA,
    BASE_TIME,
    TABLES_SCHEMA,
    accepted,
    get_mutation_kinds,
    delivered_ids,
    with_interceptor,
    classify_request,
    peak_concurrency,
    extract_rows,
    read_sent_requests,
    collect_tuples,
)


def save(df, mode="append", **options):
    df.write.format("bipush").mode(mode).options(**options).save()


@pytest.fixture
def listed(spark, service):
    groups = [("g1", 1, "Sales"), ("g2", 2, "Sales")]
    datasets = [("d1", "g1", 1, "A"), ("d2", None, 2, "A"), ("d3", "gone", 3, "B")]
    tables = [
        ("d1", "x/y", []),
        ("d1", "z", []),
        ("d3", "lost", []),
        ("d9", "lost", []),
    ]
    service.transport.restore_groups(create_local_table(spark, groups, GROUPS_SCHEMA))
    service.transport.restore_datasets(
        create_local_table(spark, datasets, DATASETS_SCHEMA),
        create_local_table(spark, tables, TABLES_SCHEMA),
    )
    register(spark, service)
    return service


def test_append_then_overwrite_with_options(spark, listed):
    register(spark, listed.with_settings(batch_size=2))
    target = {"dataset": "Test", "table": "People", "group": "Sales"}
    save(spark.range(0, 5, 1, 1), **target, batchSize=3)
    assert [len(request["body"]["rows"]) for request in accepted(listed, "rows")] == [
        3,
        2,
    ]
    (create_request,) = accepted(listed, "create")
    assert create_request["url_path"] == "/groups/g1/datasets?retentionPolicy=basicFIFO"

    timestamp_df = create_local_table(spark, [(BASE_TIME,)], "at timestamp")
    save(timestamp_df, "overwrite", **target, updateSchema=True, timeZone="Asia/Tokyo")
    assert get_mutation_kinds(listed) == ["create", "rows", "clear", "update", "rows"]
    assert extract_rows(accepted(listed, "rows"))[-1] == {"at": "2024-03-01 09:00:00"}


@pytest.mark.parametrize(
    ("column", "options", "message"),
    [
        ("id", {"table": "T"}, "'dataset' must be specified"),
        ("id", {"dataset": "D"}, "'table' must be specified"),
        (
            "id",
            {"dataset": "D", "table": "T", "batchSize": "many"},
            "must be a whole number",
        ),
        (
            "id",
            {"dataset": "D", "table": "T", "group": "Nobody"},
            "group Nobody not found",
        ),
        ("array(id)", {"dataset": "D", "table": "T"}, "Unsupported type array<bigint>"),
    ],
)
def test_invalid_writes_have_no_side_effects(spark, service, column, options, message):
    register(spark, service)
    with pytest.raises(PySparkException, match=message):
        save(spark.range(1).selectExpr(column), **options)
    assert get_mutation_kinds(service) == []


def test_save_mode_option_supports_ignore_and_error_if_exists(spark, service):
    register(spark, service)
    save(spark.range(0, 1), dataset="D", table="People", saveMode="errorIfExists")
    save(spark.range(1, 2), dataset="D", table="People", saveMode="ignore")
    with pytest.raises(PySparkException, match="table People already exists"):
        save(spark.range(2, 3), dataset="D", table="People", saveMode="errorIfExists")
    with pytest.raises(PySparkException, match="contradicts"):
        save(
            spark.range(2, 3),
            "overwrite",
            dataset="D",
            table="People",
            saveMode="ignore",
        )
    assert (get_mutation_kinds(service), delivered_ids(service)) == (
        ["create", "rows"],
        [0, 1],
    )


def test_max_partitions_limits_writers_without_reducing_read_parallelism(
    spark, service, configure
):
    register(spark, with_interceptor(service, lambda request: time.sleep(0.05)))
    configure({"spark.bipush.max_partitions": 2, "spark.bipush.batch_size": 7})
    input_df = spark.range(0, 160, 1, 16).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    save(input_df, dataset="D", table="T")
    requests = accepted(service, "rows")
    assert len({row["task"] for row in extract_rows(requests)}) == 16
    assert (
        sorted(len(request["body"]["rows"]) for request in requests)
        == [3] * 2 + [7] * 22
    )
    assert peak_concurrency(service) <= 2
    assert delivered_ids(service) == list(range(160))


def test_overwrite_leaves_table_unchanged_when_query_fails(spark, service):
    register(spark, service)
    save(spark.range(3), dataset="D", table="T")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('broken'), id) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        save(failing_df, "overwrite", dataset="D", table="T")
    assert (get_mutation_kinds(service), delivered_ids(service)) == (
        ["create", "rows"],
        [0, 1, 2],
    )


def test_reads_catalog_at_each_level(spark, listed):
    def scan(**options):
        return set(
            collect_tuples(spark.read.format("bipush").options(**options).load())
        )

    groups = {
        ("group", group_id, "Sales", None, None, None) for group_id in ("g1", "g2")
    }
    datasets = {
        ("dataset", "g1", "Sales", "d1", "A", None),
        ("dataset", None, None, "d2", "A", None),
    }
    tables = {
        ("table", "g1", "Sales", "d1", "A", table_name) for table_name in ("x/y", "z")
    }
    assert scan(level="groups") == groups
    assert {request["url_path"] for request in read_sent_requests(listed)} == {
        "/groups"
    }
    assert scan(level="datasets") == datasets
    assert scan(level="tables") == tables
    assert scan() == groups | datasets | tables
    assert {classify_request(request) for request in read_sent_requests(listed)} == {
        "list"
    }
    with pytest.raises(PySparkException, match="'level' must be one of"):
        scan(level="rows")
