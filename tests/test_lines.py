"""Text loads. The broken lines here are made up for the tests."""

from bipush.jobs.people_files import load_text_files, load_valid_files
from bipush.sources.lines import parse_people_lines, read_numbered_lines, unpack_lines
from bipush.sources.tables import create_local_table
from tests.helpers import accepted, collect_multiset, extract_rows, collect_tuples

LINE_CASES = {
    "Ada, 36": ("Ada", 36, None),
    " Ada ,\t+007\x00 ,more,fields": (" Ada ", 7, None),
    ",-2147483648": ("", -(2**31), None),
    "Zeros," + "0" * 60 + "1": ("Zeros", 1, None),
    "": ("", None, "no_age"),
    "Ada": ("Ada", None, "no_age"),
    "Ada,  ,36": ("Ada", None, "no_age"),
    "name,age": ("name", None, "not_integer"),
    '"Lovelace, Ada",36': ('"Lovelace', None, "not_integer"),
    "Ada,\N{NO-BREAK SPACE}36": ("Ada", None, "not_integer"),
    "Ada,36\N{LINE SEPARATOR}": ("Ada", None, "not_integer"),
    "Ada,36\x7f": ("Ada", None, "not_integer"),
    "Ada,36.0": ("Ada", None, "not_integer"),
    "Ada,٣٦": ("Ada", None, "not_integer"),
    "Ada,-": ("Ada", None, "not_integer"),
    "Ada,2147483648": ("Ada", None, "out_of_range"),
    "Ada," + "9" * 60: ("Ada", None, "out_of_range"),
}


def test_parse_people_lines(spark):
    parsed_df = parse_people_lines(
        create_local_table(spark, [(line,) for line in LINE_CASES], "line string")
    )
    assert {
        line: tuple(fields) for line, *fields in collect_tuples(parsed_df)
    } == LINE_CASES


def test_bad_lines_are_quarantined_unchanged(spark, service, tmp_path):
    partition_dir = tmp_path / "people" / "day=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "people.txt").write_text(
        "name,age\nAda, 36\r\n\n Bob , x \nAda, 36\n"
    )
    quarantine_path = str(tmp_path / "quarantine")
    load_text_files(spark, str(tmp_path / "people"), quarantine_path, service)
    assert extract_rows(accepted(service, "rows")) == [{"name": "Ada", "age": 36}] * 2
    assert collect_multiset(spark.read.text(quarantine_path)) == {
        ("name,age",): 1,
        ("",): 1,
        (" Bob , x ",): 1,
    }


def test_unpack_lines_round_trip(spark):
    lines = [("\ufeffAda,1",), ("\ufeffBob,2",), ("",), (" é ",)] * 8
    lines_df = create_local_table(spark, lines, "line string")
    assert collect_multiset(
        spark.read.text(unpack_lines(lines_df))
    ) == collect_multiset(lines_df)
    chunked_df = spark.read.text(unpack_lines(lines_df, lines_per_file=3))
    assert (
        collect_multiset(chunked_df) == collect_multiset(lines_df)
        and len(chunked_df.inputFiles()) >= 11
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 400})
    lines_by_file = {
        "long.txt": [f"Ada,{n % 7}" for n in range(600)],
        "short.txt": ["", "Bob,1"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    actual = collect_tuples(read_numbered_lines(spark, str(tmp_path)))
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in actual) == [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]


def test_bad_line_fails_only_its_own_file(spark, service):
    rows = [
        ("a", 1, "Ada,1"),
        ("a", 2, "Ada,1"),
        ("b", 1, "Bob,2"),
        ("b", 3, "x"),
        ("b", 2, ""),
    ]
    lines_df = create_local_table(
        spark, rows, "file_name string, line_no bigint, line string"
    )
    assert set(collect_tuples(load_valid_files(lines_df, service))) == {
        ("a", 2, "published", None, 2),
        ("b", 3, "failed", 2, 0),
    }
    assert extract_rows(accepted(service, "rows")) == [{"name": "Ada", "age": 1}] * 2
