"""JSON-lines loads. The corrupted lines here are made up for the tests."""

import json
import random
from datetime import date

import pytest

from bipush import SchemaError, TargetError, encode_rows
from bipush.jobs.people_files import (
    DECLARED_COLUMNS,
    load_json_files,
    publish_people_json,
    start_json_feed,
)
from bipush.sources import json_lines
from bipush.sources.tables import create_local_table
from tests.helpers import (
    accepted,
    collect_multiset,
    get_mutation_kinds,
    extract_rows,
    collect_tuples,
)


def make_lines_df(spark, lines):
    return create_local_table(spark, [(line,) for line in lines], "line string")


def is_one_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def corrupt_text(text, rng):
    start = rng.randrange(len(text) + 1)
    replacement = rng.choice(["", "", *"{}[],:\"'\\ \t0-.e", "null", "NaN", "//"])
    return text[:start] + replacement + text[start + rng.choice([0, 0, 1, 1, 4, 99]) :]


def test_line_is_valid_iff_python_parses_it_as_single_object(spark):
    rng = random.Random(11)
    valid_json = '{"a": -10.5e3, "b": "x\\n\\u00e9", "c": [1, {"d": null}], "e": true}'
    lines = {
        *(
            "{}",
            " {} ",
            "",
            "null",
            "7",
            '"{}"',
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}]",
            "{},",
        ),
        *(
            "{'a':1}",
            "{a:1}",
            '{"a":01}',
            '{"a":1,}',
            '{"a":Infinity}',
            '{"a":"\t"}',
            '{"a":+1}',
        ),
        *(
            '{},"x":{}',
            '{},"text":{}',
            "{}}}",
            '{}},"entries":{"text":{}',
            '{}},"x":{"y":1',
        ),
        *(
            '{}],"x":[',
            '{}],"only":[{}',
            '{}],"seal":0}',
            '{"a":{"b":1,"b":2}}',
            '{"mismatch":1}',
        ),
        *(corrupt_text(corrupt_text(valid_json, rng), rng) for _ in range(1500)),
        *(corrupt_text(valid_json, rng) for _ in range(1500)),
    }
    valid_lines = set(filter(is_one_object, lines))
    lines_df = make_lines_df(spark, lines)
    assert collect_multiset(json_lines.bad_lines(lines_df)) == {
        (line,): 1 for line in lines - valid_lines if line.strip()
    }
    findings = json_lines.examine(lines_df.union(lines_df))
    bad_line_counts = collect_multiset(json_lines.bad_lines(lines_df))
    assert (
        collect_multiset(json_lines.extract_bad_lines(findings))
        == bad_line_counts + bad_line_counts
    )
    assert json_lines.declared_rows(lines_df, DECLARED_COLUMNS).count() == len(
        valid_lines
    )
    assert json_lines.inferred_rows(lines_df, DECLARED_COLUMNS).count() == len(
        valid_lines
    )
    fields_df = json_lines.field_profile(lines_df, by=["line"]).select(
        "line", "field_name"
    )
    assert set(collect_tuples(fields_df)) == {
        (line, name) for line in valid_lines for name in json.loads(line)
    }


def test_infers_column_types(spark):
    cases = {
        "whole": ("Int64", "1", "-9223372036854775808", "null"),
        "huge": ("Double", "1", "9223372036854775808"),
        "fraction": ("Double", "1.0"),
        "exponent": ("Double", "1e2"),
        "flag": ("Boolean", "true", "false"),
        "Flag": ("String", "true", "1"),
        "digits": ("String", '"1"', "2"),
        "nothing": ("String", "null"),
    }
    lines = [
        f'{{"{name}":{literal}}}'
        for name, (_, *literals) in cases.items()
        for literal in literals
    ]
    lines += ['{"whole":[],"wh\\u006fle":3}', '{"broken":']
    expected = sorted((name, wire_type) for name, (wire_type, *_) in cases.items())
    assert list(json_lines.infer_columns(make_lines_df(spark, lines))) == expected


def test_inferred_rows_preserve_special_column_names_and_widen_types(spark):
    lines = [
        '{"a.b":1,"zip":1234,"Zip":true}',
        '{"a.b":2.5,"zip":"01234","`\\"\'":"x"}',
        "{}",
        "x",
    ]
    df = json_lines.inferred_rows(make_lines_df(spark, lines))
    assert df.columns == ["Zip", "`\"'", "a.b", "zip"]
    assert collect_tuples(df) == [
        (True, None, 1.0, "1234"),
        (None, "x", 2.5, "01234"),
        (None,) * 4,
    ]


def test_numbers_in_string_column_preserve_original_text(spark):
    numbers = ["12345678.90", "1e2", "-0", "1E+400", "0.10000000000000000001"]
    lines = [f'{{"s":"\\\\\\" 1,", "v": {number} }}' for number in numbers]
    lines += ['{"v":"2, 3"}', '{"v":01}']
    rows = collect_tuples(json_lines.inferred_rows(make_lines_df(spark, lines)))
    assert rows == [*(('\\" 1,', number) for number in numbers), (None, "2, 3")]


def test_fractional_age_does_not_affect_integer_ages(spark, tmp_path):
    lines_df = make_lines_df(
        spark, ['{"age":31}', '{"age":2.5}', '{"age":40.0}', '{"age":1e30}']
    )
    lines_df.write.parquet(str(tmp_path / "people_json.parquet"))
    ages_df = publish_people_json(spark, str(tmp_path)).select("age")
    assert collect_multiset(ages_df) == {(31,): 1, (40,): 1, (None,): 2}


def test_parsing_does_not_modify_session_config(spark):
    original_conf = spark.conf.getAll
    assert collect_tuples(
        json_lines.inferred_rows(make_lines_df(spark, ['{"a":1,"a":2}']))
    ) == [(2,)]
    assert spark.conf.getAll == original_conf


def test_double_overflow_nulls_only_affected_field(spark):
    encoded_df = encode_rows(
        json_lines.inferred_rows(make_lines_df(spark, ['{"a":1e400,"b":1}']))
    )
    assert collect_tuples(encoded_df) == [('{"a":null,"b":1}',)]


def test_schema_inference_has_no_field_limit(spark):
    lines_df = make_lines_df(spark, [f'{{"key{n}":1}}' for n in range(10_001)])
    assert len(json_lines.infer_columns(lines_df)) == 10_001


def test_declared_rows_do_not_coerce_mismatched_types(spark):
    expected_by_line = {
        '{"name":"A","age":1,"score":2,"joined":"2024-02-29","postcode":3}': (
            ("A", 1, 2.0, date(2024, 2, 29), 3, 0)
        ),
        '{"name":7,"age":1.0,"score":"2","joined":"2023-02-29","postcode":"01234"}': (
            (None, None, None, None, None, 5)
        ),
        '{"Name":"A","age":null,"score":true,"joined":"2024-2-9","city":[]}': (
            (None, None, None, None, None, 2)
        ),
        '{"name":{},"joined":"2024-02-09 ","age":"x","age":4}': (
            None,
            4,
            None,
            None,
            None,
            2,
        ),
        "{}": (None, None, None, None, None, 0),
    }
    df = json_lines.declared_rows(
        make_lines_df(spark, expected_by_line), DECLARED_COLUMNS
    )
    assert collect_tuples(df) == list(expected_by_line.values())


def test_load_publishes_sparse_fields_and_quarantines_bad_lines(
    spark, service, tmp_path
):
    source_path = tmp_path / "people.json"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text('{"age":1}\n' * 2000 + '  \n{"age":\n{"visits":3}\n')
    load_json_files(spark, str(source_path), quarantine_path, service)
    assert extract_rows(accepted(service, "rows"))[-1] == {"age": None, "visits": 3}
    assert collect_tuples(spark.read.text(quarantine_path)) == [('{"age":',)]
    with pytest.raises(TargetError, match="already exists"):
        load_json_files(spark, str(source_path), quarantine_path, service)


def test_load_fails_on_nested_field(spark, service, tmp_path):
    (tmp_path / "people.json").write_text('{"pets":"none"}\n{"pets":["cat"]}\n')
    with pytest.raises(SchemaError, match="^Unsupported type"):
        load_json_files(
            spark, str(tmp_path / "people.json"), str(tmp_path / "bad"), service
        )
    assert get_mutation_kinds(service) == []


def test_file_stream_processes_each_file_once(spark, service, tmp_path):
    input_dir = tmp_path / "inbox"
    quarantine_path = str(tmp_path / "quarantine")
    input_dir.mkdir()
    for age in (1, 2):
        (input_dir / f"{age}.json").write_text(f'{{"age":{age}}}\n\nbroken {age}\n')
        feed = start_json_feed(
            spark.readStream.text(str(input_dir)),
            quarantine_path,
            checkpoint=str(tmp_path / "checkpoint"),
            trigger={"availableNow": True},
            service=service,
        )
        feed.query.awaitTermination()
    assert [row["age"] for row in extract_rows(accepted(service, "rows"))] == [1, 2]
    assert ("joined", "Datetime") in feed.targets["People"].columns
    assert collect_multiset(spark.read.text(quarantine_path)) == {
        ("broken 1", 0): 1,
        ("broken 2", 1): 1,
    }
