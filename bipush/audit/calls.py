"""Request-level reports: API operation, errors and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    percentile_approx,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from bipush.audit.log import decode_segment, deduplicate_requests, is_accepted
from bipush.functions.datetimes import utc_date
from bipush.functions.evaluation import evaluate_once
from bipush.functions.strict_json import as_string, parse_with_type_markers
from bipush.service.protocol import DEFAULT_TIMEOUT_SECONDS, JSON_MEDIA_TYPE

# The service's seven API operations, each with its HTTP method and a regex for the full path.
_DATASETS_PATH_PATTERN = "(?:/groups/[^/]+)?/datasets"
_OPERATIONS = {
    "list_groups": ("GET", "/groups"),
    "list_datasets": ("GET", _DATASETS_PATH_PATTERN),
    "create_dataset": ("POST", rf"{_DATASETS_PATH_PATTERN}\?retentionPolicy=[^/]+"),
    "list_tables": ("GET", f"{_DATASETS_PATH_PATTERN}/[^/]+/tables"),
    "update_schema": ("PUT", f"{_DATASETS_PATH_PATTERN}/[^/]+/tables/[^/]+"),
    "add_rows": ("POST", f"{_DATASETS_PATH_PATTERN}/[^/]+/tables/[^/]+/rows"),
    "clear_rows": ("DELETE", f"{_DATASETS_PATH_PATTERN}/[^/]+/tables/[^/]+/rows"),
}

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def classified(log_df: DataFrame) -> DataFrame:
    """Return each request's ``operation`` (or 'other'), path parameters and ``accepted`` flag."""
    path = col("url_path")
    operation = coalesce(
        *(
            when((col("http_method") == method) & path.rlike(rf"\A{pattern}\z"), name)
            for name, (method, pattern) in _OPERATIONS.items()
        ),
        lit("other"),
    )

    def extract_segment(prefix: str) -> Column:
        segment = nullif(regexp_extract(path, rf"\A{prefix}([^/]+)", 1), lit(""))
        return when(col("operation") != "other", segment)

    requests_df = deduplicate_requests(
        log_df, "http_method", "url_path", is_accepted().alias("accepted")
    )
    return requests_df.withColumn("operation", operation).select(
        "request_id",
        "operation",
        extract_segment("/groups/").alias("group_id"),
        extract_segment(f"{_DATASETS_PATH_PATTERN}/").alias("dataset_id"),
        decode_segment(
            extract_segment(f"{_DATASETS_PATH_PATTERN}/[^/]+/tables/")
        ).alias("table_name"),
        extract_segment(rf"{_DATASETS_PATH_PATTERN}\?retentionPolicy=").alias(
            "retention"
        ),
        "accepted",
    )


def summarize_errors(log_df: DataFrame) -> DataFrame:
    """Count failed requests by status and by the error message a writer would report."""
    json_body = when(
        col("response_type").startswith(JSON_MEDIA_TYPE), col("response_body")
    )
    failed_df = log_df.filter(~is_accepted())
    schema = StructType.fromDDL("error struct<message string>")
    message = evaluate_once(
        parse_with_type_markers(json_body, schema)["error"]["message"], as_string
    )
    error_text = (
        when(col("status").isNull(), "no answer")
        .when(coalesce("response_body", lit("")) == "", col("status_text"))
        .otherwise(coalesce(message, "response_body"))
    )
    return (
        deduplicate_requests(
            failed_df, "run_id", "sent_at", "status", error_text.alias("error_text")
        )
        .groupBy("status", "error_text")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("run_id").alias("n_runs"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )


def compute_daily_latency(
    log_df: DataFrame, timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute request counts, timeouts and approximate latency quantiles per UTC day and method."""
    duration = col("duration_ms")
    quantiles = percentile_approx(
        duration, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_requests(
            log_df, utc_date(col("sent_at")).alias("sent_on"), "http_method", duration
        )
        .groupBy("sent_on", "http_method")
        .agg(
            count("*").alias("n_requests"),
            count_if(duration >= timeout_seconds * 1000).alias("n_timeouts"),
            *(
                quantiles[i].cast("bigint").alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )
