import json
import math
from datetime import date, datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from bipush import SchemaError, conform, encode_rows, format_datetimes
from bipush.functions.arrow_encoding import encode_record_batch
from bipush.operators.losses import profile_conversion_losses
from bipush.sources.tables import create_local_table
from tests.helpers import collect_tuples


def in_the_jvm(df, time_zone="UTC"):
    return [text for (text,) in collect_tuples(encode_rows(df, time_zone))]


def with_arrow(df, time_zone="UTC"):
    batches = df.toArrow().to_batches()
    return [
        text
        for batch in batches
        for text in encode_record_batch(batch, time_zone).to_pylist()
    ]


parametrize_encoders = pytest.mark.parametrize("encode", [in_the_jvm, with_arrow])


@parametrize_encoders
def test_encodes_row_as_json(spark, encode):
    row = (
        "Joe",
        24,
        date(2015, 1, 1),
        datetime(2015, 1, 1, 5, 0, 0, 987000, timezone.utc),
    )
    df = create_local_table(
        spark, [row], "name string, age int, birthday date, timestamp timestamp"
    )
    assert encode(df) == [
        '{"name":"Joe","age":24,"birthday":"2015-01-01 00:00:00","timestamp":"2015-01-01 05:00:00"}'
    ]


@parametrize_encoders
def test_encodes_numeric_edge_cases(spark, encode):
    rows = [
        (2**53 + 1, 0.1, math.nan),
        (-(2**63), math.inf, -math.inf),
        (None, -0.0, 5.0),
    ]
    assert encode(create_local_table(spark, rows, "i bigint, f float, d double")) == [
        '{"i":9007199254740993,"f":0.1,"d":null}',
        '{"i":-9223372036854775808,"f":null,"d":null}',
        '{"i":null,"f":-0.0,"d":5.0}',
    ]


@parametrize_encoders
def test_timestamps_truncate_to_seconds_and_ntz_ignores_time_zone(spark, encode):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 750000)
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    rows = [
        (before_epoch.replace(tzinfo=timezone.utc), before_epoch),
        (datetime(2024, 3, 10, 7, 0, tzinfo=timezone.utc), in_dst_gap),
        (datetime(2040, 7, 1, 12, 0, tzinfo=timezone.utc), None),
    ]
    df = create_local_table(spark, rows, "instant timestamp, wall timestamp_ntz")
    assert [json.loads(text) for text in encode(df, "America/New_York")] == [
        {"instant": "1969-12-31 18:59:59", "wall": "1969-12-31 23:59:59"},
        {"instant": "2024-03-10 03:00:00", "wall": "2024-03-10 02:30:00"},
        {"instant": "2040-07-01 08:00:00", "wall": None},
    ]


@parametrize_encoders
def test_preserves_special_column_names(spark, encode):
    names = ["a.b", "with space", "back`tick", 'quo"te', "größe", "c0", "name", "Name"]
    df = spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)
    assert json.loads(encode(df)[0]) == {name: n for n, name in enumerate(names)}


def test_json_escaping_is_minimal(spark):
    df = create_local_table(spark, [('"\\\b\t\n\f\r\x1b/é😀\x7f',)], "s string")
    assert in_the_jvm(df) == ['{"s":"\\"\\\\\\b\\t\\n\\f\\r\\u001B/é😀\x7f"}']


ROW_STRATEGY = st.tuples(
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(width=32),
    st.none() | st.floats(),
    st.none()
    | st.integers(-(10**27), 10**27).map(lambda digits: Decimal(f"{digits}E-18")),
    st.none() | st.text(),
    st.none() | st.booleans(),
    st.none() | st.dates(),
    st.none() | st.datetimes(),
    st.none()
    | st.datetimes(
        datetime(1902, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
    ),
)
ALL_TYPES_SCHEMA = """
    i bigint, f float, d double, n decimal(38,18), s string, b boolean,
    day date, wall timestamp_ntz, instant timestamp
"""


def reference_encode(row, time_zone):
    def format_timestamp(value):
        return value.replace(microsecond=0, tzinfo=None).isoformat(" ")

    converters = [
        int,
        lambda f: float(str(np.float32(f))) if math.isfinite(f) else None,
        lambda d: d if math.isfinite(d) else None,
        float,
        str,
        bool,
        lambda day: f"{day.isoformat()} 00:00:00",
        format_timestamp,
        lambda instant: format_timestamp(instant.astimezone(ZoneInfo(time_zone))),
    ]
    return [
        None if value is None else convert(value)
        for convert, value in zip(converters, row)
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(ROW_STRATEGY, min_size=30, max_size=30),
    st.sampled_from(["UTC", "Europe/Berlin"]),
)
def test_encoders_match_python_reference(spark, rows, time_zone):
    df = create_local_table(spark, rows, ALL_TYPES_SCHEMA)
    for encode in (in_the_jvm, with_arrow):
        actual = [list(json.loads(text).values()) for text in encode(df, time_zone)]
        assert actual == [reference_encode(row, time_zone) for row in rows]


def test_floats_widen_to_double_using_shortest_repr(spark):
    bit_patterns = np.random.default_rng(7).integers(
        0, 0x7F800000, 20_000, dtype=np.uint32
    )
    floats = bit_patterns.view(np.float32)
    widened = (
        conform(spark.createDataFrame(pa.table({"f": floats})))
        .toArrow()["f"]
        .to_pylist()
    )
    assert widened == [float(str(value)) for value in floats]


def test_conform_preserves_special_values_and_is_idempotent(spark):
    timestamp = datetime(2024, 3, 1, 0, 0, 0, 5)
    df = create_local_table(
        spark,
        [(1, -math.inf, Decimal("0.1"), timestamp)],
        "tiny tinyint, f float, n decimal(4,2), wall timestamp_ntz",
    )
    conformed_df = conform(df)
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "timestamp_ntz",
    ]
    assert (
        collect_tuples(conformed_df)
        == collect_tuples(conform(conformed_df))
        == [(1, -math.inf, 0.1, timestamp)]
    )


def test_format_datetimes_leaves_other_columns_unchanged(spark):
    df = create_local_table(
        spark, [(1, date(1900, 1, 1)), (2, None)], "id int, day date"
    )
    assert collect_tuples(format_datetimes(df, "Asia/Tokyo")) == [
        (1, "1900-01-01 00:00:00"),
        (2, None),
    ]


def test_passthrough_columns_are_not_encoded_and_may_be_nested(spark):
    df = spark.range(1).selectExpr("id", "array(1) AS tags")
    assert collect_tuples(encode_rows(df, keep=["tags"])) == [([1], '{"id":0}')]
    for operation in (encode_rows, conform):
        with pytest.raises(SchemaError, match="Unsupported type array<int>"):
            operation(df)


def test_counts_conversion_losses_per_column(spark):
    rows = [
        (1, None, Decimal("0"), datetime(1969, 12, 31, 23, 59, 59)),
        (2, 1.5, Decimal("-0.000123456789012345"), None),
        (
            3,
            math.nan,
            Decimal("12345678901234500000"),
            datetime(1969, 12, 31, 23, 59, 59, 1),
        ),
        (
            4,
            -math.inf,
            Decimal("1.000000000000001"),
            datetime(2024, 3, 1, 0, 0, 0, 500000),
        ),
    ]
    df = create_local_table(
        spark, rows, "id bigint, f float, n decimal(38,18), wall timestamp_ntz"
    )
    assert collect_tuples(profile_conversion_losses(df, "id")) == [
        ("f", "not_finite", 3, 2, 3),
        ("n", "precision", 4, 1, 4),
        ("wall", "fraction", 3, 2, 3),
    ]
    assert collect_tuples(profile_conversion_losses(df.select("id"), "id")) == []
