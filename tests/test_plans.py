import itertools

import pytest

from bipush import OptionError, TargetError
from bipush.operators.targets import DatasetWrite, SaveMode, resolve_group
from bipush.plans.outcomes import Catalog, predict_write_outcomes
from bipush.plans.schemas import (
    detect_schema_drift,
    build_creation_bodies,
    derive_table_columns,
    validate_schemas,
)
from bipush.sources.tables import create_local_table
from tests.helpers import (
    DATASETS_SCHEMA,
    GROUPS_SCHEMA,
    BASE_TIME,
    TABLES_SCHEMA,
    at,
    collect_tuples,
)

QUEUE_SCHEMA = """
    write_id bigint, queued_at timestamp, group_name string, dataset_name string,
    table_name string, save_mode string, batch_size string,
    source_columns array<struct<name: string, spark_type: string>>
"""


@pytest.fixture
def catalog(spark):
    groups = [("late", 2, "Sales"), ("g", 1, "Sales")]
    datasets = [("d2", "g", 2, "D"), ("d1", "g", 1, "D"), ("own", None, 3, "D")]
    datasets.append(("hidden", "late", 0, "E"))
    declared_columns = [("id", "int64"), ("name", "String"), ("gone", "Double")]
    return Catalog(
        create_local_table(spark, groups, GROUPS_SCHEMA),
        create_local_table(spark, datasets, DATASETS_SCHEMA),
        create_local_table(
            spark,
            [("d1", "T", declared_columns), ("d2", "U", []), ("own", "U", [])],
            TABLES_SCHEMA,
        ),
    )


def write(write_id, *columns, target=("Sales", "D", "T"), queued=BASE_TIME):
    schema = [tuple(column.split(" ", 1)) for column in columns]
    return write_id, queued, *target, None, None, schema


def reference_write_outcome(service, client, group, dataset, table, mode, batch_size):
    """Return the expected outcome by running the checks ``push`` makes against the service."""
    outcome_by_error = {
        "'dataset' must be specified": "no_dataset_option",
        "'table' must be specified": "no_table_option",
        f"group {group} not found": "group_not_found",
        f"table {table} already exists": "already_exists",
        f"table {table} not found in dataset {dataset}": "table_not_found",
    }
    try:
        dataset_write = DatasetWrite(
            dataset, {table: ()}, SaveMode.named(mode or "default")
        )
        service.with_settings(batch_size=batch_size)
        existing_dataset = dataset_write.check(client, resolve_group(client, group))
    except (OptionError, TargetError) as error:
        return outcome_by_error.get(str(error), "bad_batch_size")
    return (
        "create"
        if existing_dataset is None
        else "overwrite" if mode == "overwrite" else "append"
    )


def test_predicted_write_outcomes_match_push_validation(spark, service, catalog):
    cases = list(
        itertools.product(
            [None, "Sales", "sales"],
            [None, "D", "E"],
            [None, "T", "U"],
            [None, "append", "overwrite", "errorifexists", "ignore"],
            [None, "+007", "0", "-1", " 5", "2147483648"],
        )
    )
    service.transport.restore_groups(catalog.groups)
    service.transport.restore_datasets(catalog.datasets, catalog.tables)
    with service.connect() as client:
        expected = [
            reference_write_outcome(service, client, *options) for options in cases
        ]

    queue_df = create_local_table(
        spark,
        [(n, BASE_TIME, *options, []) for n, options in enumerate(cases)],
        QUEUE_SCHEMA,
    )
    predictions = sorted(collect_tuples(predict_write_outcomes(queue_df, catalog)))
    assert [outcome for _, outcome, _, _ in predictions] == expected
    assert len(set(expected)) == 9
    assert predictions[cases.index(("Sales", "D", "T", "ignore", "+007"))][1:] == (
        "append",
        "d1",
        7,
    )


def test_validates_schemas(spark):
    writes = [
        write(1),
        write(2, "a int", "A decimal(12,2)", "a date"),
        write(3, "a int", "b array<int>", "c binary"),
    ]
    assert collect_tuples(
        validate_schemas(create_local_table(spark, writes, QUEUE_SCHEMA))
    ) == [
        (1, 0, 0, 0, None, ""),
        (2, 3, 0, 1, None, "Int64,Double,Datetime"),
        (3, 3, 2, 0, "Unsupported type array<int>", None),
    ]


def test_earliest_valid_write_defines_table_schema(spark):
    writes = [
        write(1),
        write(2, "a int", "a int"),
        write(3, "a binary"),
        write(4, "late int", queued=at(days=2)),
        write(5, "z string", "a date", queued=at(days=1)),
        write(6, "tied int", queued=at(days=1)),
        write(7, "b boolean", target=("Sales", "D", "A")),
        write(8, "b boolean", target=("Sales", None, "A")),
    ]
    (dataset,) = build_creation_bodies(
        derive_table_columns(create_local_table(spark, writes, QUEUE_SCHEMA))
    ).collect()
    assert dataset.body.asDict(recursive=True) == {
        "name": "D",
        "tables": [
            {"name": "A", "columns": [{"name": "b", "dataType": "Boolean"}]},
            {
                "name": "T",
                "columns": [
                    {"name": "z", "dataType": "String"},
                    {"name": "a", "dataType": "Datetime"},
                ],
            },
        ],
    }


def test_detects_schema_drift(spark, catalog):
    writes = [
        write(1, "name binary", "id string", "id int", "Name string"),
        write(2, "a int", target=(None, "D", "U")),
        write(3, "a int", target=("Nobody", "D", "U")),
        write(4, "a int", target=("Sales", "D", "U")),
    ]
    assert set(
        collect_tuples(
            detect_schema_drift(
                create_local_table(spark, writes, QUEUE_SCHEMA), catalog
            )
        )
    ) == {
        (1, "name", "retyped", "Unsupported", "String"),
        (1, "Name", "added", "String", None),
        (1, "gone", "missing", None, "Double"),
        (2, "a", "added", "Int64", None),
    }
