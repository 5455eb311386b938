from collections import namedtuple
from dataclasses import make_dataclass
from datetime import date, datetime, timezone
from decimal import Decimal
from typing import NamedTuple, Optional

import pytest

from bipush import SchemaError, from_records, push_records, wire_columns
from bipush.jobs.people import Person, to_person_rdd
from bipush.sources.records import record_schema
from bipush.sources.tables import create_local_table
from tests.helpers import (
    BASE_TIME,
    accepted,
    get_mutation_kinds,
    extract_rows,
    read_sent_requests,
    collect_tuples,
)


def test_schema_is_derived_from_type_annotations():
    class Reading(NamedTuple):
        zone: str
        count: Optional[int]
        level: float | None
        cost: Decimal
        online: bool
        day: date
        at: "datetime"

    assert wire_columns(record_schema(Reading)) == (
        ("zone", "String"),
        ("count", "Int64"),
        ("level", "Double"),
        ("cost", "Double"),
        ("online", "Boolean"),
        ("day", "Datetime"),
        ("at", "Datetime"),
    )


@pytest.mark.parametrize(
    "annotation", [bytes, list, list[int], dict[str, int], int | str, object]
)
def test_rejects_unsupported_field_types_before_any_request(spark, service, annotation):
    record_type = make_dataclass("Odd", [("value", annotation)])
    with pytest.raises(SchemaError, match="^Unsupported type"):
        push_records(
            spark.sparkContext.emptyRDD(), record_type, "D", "T", service=service
        )
    assert read_sent_requests(service) == []


@pytest.mark.parametrize("record_type", [dict, namedtuple("Untyped", "a")])
def test_record_type_requires_annotated_fields(record_type):
    with pytest.raises(SchemaError):
        record_schema(record_type)


def test_double_fields_coerce_int_and_decimal_values(spark):
    price_type = make_dataclass("Price", [("net", float), ("gross", Decimal)])
    prices_rdd = spark.sparkContext.range(2, numSlices=1).map(
        lambda n: price_type(n, Decimal("0.1") if n else None)
    )
    assert collect_tuples(from_records(spark, prices_rdd, price_type)) == [
        (0.0, None),
        (1.0, 0.1),
    ]


def test_person_records_round_trip(spark):
    rows = [
        ("Ada", 36, date.min, datetime.min.replace(tzinfo=timezone.utc)),
        ("", -1, date.max, datetime.max.replace(tzinfo=timezone.utc)),
        ("Epoch", 0, date(1582, 10, 10), datetime(1970, 1, 1, tzinfo=timezone.utc)),
        (None, 2**31 - 1, None, None),
    ]
    people_df = create_local_table(
        spark, rows, "name string, age int, birthday date, recorded_at timestamp"
    )
    assert set(
        collect_tuples(from_records(spark, to_person_rdd(people_df), Person))
    ) == set(rows)


def test_push_records_appends_by_default_and_overwrites_when_requested(spark, service):
    people_rdd = spark.sparkContext.range(6, numSlices=6).map(
        lambda n: Person(f"Person{n}", n, date(2015, 1, 1), BASE_TIME)
    )
    assert (
        push_records(people_rdd, Person, "Test", "People", service=service).n_writers
        == 5
    )
    push_records(people_rdd, Person, "Test", "People", service=service)
    assert get_mutation_kinds(service) == ["create", "rows"]

    receipt = push_records(
        people_rdd, Person, "Test", "People", append=False, service=service
    )
    assert get_mutation_kinds(service) == ["create", "rows", "clear", "rows"]
    assert service.journal.table_rows(spark, receipt.target).count() == 6
    assert {
        "name": "Person3",
        "age": 3,
        "birthday": "2015-01-01 00:00:00",
        "recorded_at": "2024-03-01 00:00:00",
    } in extract_rows(accepted(service, "rows"))
