"""Jobs that ingest person records from text and JSON Lines files and quarantine invalid lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, lit, when

from bipush.functions.wire_types import (
    BOOLEAN,
    DATETIME,
    DOUBLE,
    INT64,
    STRING,
    build_delivered_schema,
)
from bipush.jobs import job
from bipush.jobs.common import create_job_service, create_output_folder
from bipush.operators.lookups import as_lookup
from bipush.operators.publish import Receipt, push
from bipush.service.config import Service
from bipush.service.protocol import WireColumn
from bipush.sources import json_lines
from bipush.sources.lines import (
    as_lines,
    parse_people_lines,
    read_numbered_lines,
    unpack_lines,
)
from bipush.sources.tables import read_table
from bipush.storage import (
    Folder,
    ScratchFolder,
    materialize,
    get_shared_folder,
    new_temp_folder,
)
from bipush.streaming.sink import Feed, push_stream

DATASET, TABLE = "Test", "People"

DECLARED_COLUMNS = (
    WireColumn("name", STRING),
    WireColumn("age", INT64),
    WireColumn("score", DOUBLE),
    WireColumn("joined", DATETIME),
    WireColumn("postcode", INT64),
)

_STANDARD_COLUMNS = (
    WireColumn("name", STRING),
    WireColumn("age", INT64),
    WireColumn("score", DOUBLE),
    WireColumn("active", BOOLEAN),
    WireColumn("joined", STRING),
    WireColumn("postcode", STRING),
    WireColumn("city", STRING),
)

_STREAM_BATCHES = 3
_MAX_LINES_PER_FILE = 1_000_000


def load_text_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    service: Service,
    dataset: str = DATASET,
) -> Receipt:
    """Append records from ``name, age`` files, writing invalid lines to ``quarantine_path``."""
    lines = parse_people_lines(as_lines(spark.read.text(path)))
    lines.filter(col("age").isNull()).select("line").write.mode("append").text(
        quarantine_path
    )
    people = lines.filter(col("age").isNotNull()).select("name", "age")
    return push(people, dataset, TABLE, "append", service=service)


def load_valid_files(
    lines: DataFrame, service: Service, dataset: str = DATASET
) -> DataFrame:
    """Append records from the files with no invalid lines, and return each file's outcome.

    ``lines`` has the schema returned by ``read_numbered_lines``. Validation results are aggregated
    per file and joined back, so a file of any size is validated and encoded by parallel tasks.
    """
    parsed = parse_people_lines(lines)
    file_stats = materialize(
        parsed.groupBy("file_name").agg(
            count("*").alias("n_lines"),
            F.min(when(col("age").isNull(), col("line_no"))).alias("first_bad_line"),
        )
    )
    is_valid = col("first_bad_line").isNull()
    people = parsed.join(file_stats.filter(is_valid), "file_name", "left_semi").select(
        "name", "age"
    )
    push(people, dataset, TABLE, "append", service=service)
    return file_stats.select(
        "file_name",
        "n_lines",
        when(is_valid, "published").otherwise("failed").alias("outcome"),
        "first_bad_line",
        when(is_valid, col("n_lines")).otherwise(0).alias("rows_delivered"),
    )


def load_numbered_files(
    spark: SparkSession, path: str, service: Service, dataset: str = DATASET
) -> DataFrame:
    """Load the text files under ``path`` with strict validation, and return a per-line report.

    Returns ``file_name``, ``line_no``, ``line``, ``is_good`` (the line is valid) and ``published``
    (its file was published). A file is published only if all of its lines are valid.
    """
    lines = read_numbered_lines(spark, path)
    outcomes = load_valid_files(lines, service, dataset)
    is_valid = col("age").isNotNull()
    is_published = col("outcome") == "published"
    report = parse_people_lines(lines).join(outcomes, "file_name")
    return report.select(
        *lines.columns, is_valid.alias("is_good"), is_published.alias("published")
    )


def load_json_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    service: Service,
    dataset: str = DATASET,
) -> Receipt:
    """Publish JSON Lines files to a new dataset, inferring the schema from all lines.

    Non-blank lines that are not a single JSON object are written to ``quarantine_path``.
    """
    lines = as_lines(spark.read.text(path))
    with ScratchFolder(get_shared_folder(spark), "findings") as scratch:
        profile = materialize(json_lines.examine(lines), scratch / "table")
        json_lines.extract_bad_lines(profile).write.mode("append").text(quarantine_path)
        columns = json_lines.extract_columns(profile)
    return push(
        json_lines.inferred_rows(lines, columns), dataset, TABLE, service=service
    )


def start_json_feed(
    text_stream: DataFrame,
    quarantine_path: str,
    dataset: str = "People Feed",
    **options: object,
) -> Feed:
    """Start publishing a text stream of JSON lines, using ``DECLARED_COLUMNS`` as the schema.

    Invalid lines are written to one subfolder of ``quarantine_path`` per micro-batch. A replayed
    batch skips that write if it already succeeded. ``options`` are passed to ``push_stream``.
    """
    quarantine_folder = Folder.at(text_stream.sparkSession, quarantine_path)

    def quarantine_invalid_lines(batch: DataFrame, batch_id: int) -> None:
        batch_folder = quarantine_folder / f"batch_id={batch_id}"
        if not batch_folder.has("_SUCCESS"):
            json_lines.bad_lines(batch).write.mode("append").text(batch_folder.uri)

    return push_stream(
        as_lines(text_stream),
        dataset,
        TABLE,
        shape=partial(json_lines.declared_rows, columns=DECLARED_COLUMNS),
        side_output=quarantine_invalid_lines,
        **options,
    )


@job
def publish_people_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived text files, publish their records and quarantine invalid lines."""
    service = create_job_service(spark)
    input_dir = unpack_lines(read_table(spark, data_dir, "people_lines"))
    receipt = load_text_files(
        spark, input_dir, create_output_folder(spark, "bad-lines").uri, service
    )
    return service.journal.table_rows(spark, receipt.target)


@job
def publish_people_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the archived text files with no invalid lines, and report on each file."""
    return load_valid_files(
        read_table(spark, data_dir, "people_lines"), create_job_service(spark)
    )


@job
def people_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each rejected text line with its location and reason, so it can be fixed upstream."""
    lines = parse_people_lines(read_table(spark, data_dir, "people_lines"))
    rejects = lines.filter(col("age").isNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return materialize(rejects, create_output_folder(spark, "rejected-lines"))


@job
def publish_people_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived JSON Lines files and publish them with an inferred schema.

    Every field is published, but only the standard columns are returned, with null for values of
    incompatible types.
    """
    service = create_job_service(spark)
    input_dir = unpack_lines(read_table(spark, data_dir, "people_json"))
    receipt = load_json_files(
        spark, input_dir, create_output_folder(spark, "bad-lines").uri, service
    )
    inferred_types = dict(receipt.target.columns)

    def conform_column(name: str, expected_type: str) -> Column:
        if (inferred_types.get(name), expected_type) == (DOUBLE, INT64):
            return when(col(name) % 1 == 0, col(name).try_cast("bigint")).alias(name)
        is_compatible = inferred_types.get(name) == expected_type or (
            inferred_types.get(name),
            expected_type,
        ) == (INT64, DOUBLE)
        return col(name) if is_compatible else lit(None).alias(name)

    delivered = service.journal.table_rows(
        spark, receipt.target, only=dict(_STANDARD_COLUMNS)
    )
    rows = delivered.select(*(conform_column(*column) for column in _STANDARD_COLUMNS))
    return rows.to(build_delivered_schema(_STANDARD_COLUMNS))


@job
def infer_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON field's wire type per file and overall, to detect drift before publishing."""
    lines = read_table(spark, data_dir, "people_json")
    # Materialize the profile, which is used twice, so the lines are parsed only once.
    file_profile = materialize(json_lines.field_profile(lines, by=["file_name"]))
    overall_profile = file_profile.groupBy("field_name").agg(
        bit_or("kinds").alias("all_kinds")
    )
    return file_profile.join(as_lookup(overall_profile), "field_name").select(
        "file_name",
        "field_name",
        "n_present",
        "n_filled",
        json_lines.resolve_common_type(col("kinds")).alias("file_type"),
        json_lines.resolve_common_type(col("all_kinds")).alias("overall_type"),
    )


@job
def stream_people_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived JSON Lines files into a watched folder and publish them as a stream."""
    service = create_job_service(spark)
    parallelism = spark.sparkContext.defaultParallelism
    archive = read_table(spark, data_dir, "people_json")
    lines_per_file = min(
        archive.count() // (_STREAM_BATCHES * parallelism) + 1, _MAX_LINES_PER_FILE
    )
    input_dir = unpack_lines(archive, lines_per_file)
    feed = start_json_feed(
        spark.readStream.option("maxFilesPerTrigger", parallelism).text(input_dir),
        create_output_folder(spark, "bad-lines").uri,
        checkpoint=new_temp_folder(spark, "checkpoint").uri,
        trigger={"availableNow": True},
        service=service,
    )
    feed.query.awaitTermination()
    return service.journal.table_rows(spark, feed.targets[TABLE])
