"""Delivery reports by batch, run and table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from bipush.audit.log import (
    BATCH_KEY,
    count_body_rows,
    deduplicate_requests,
    is_accepted,
    is_clear,
    is_row_request,
    filter_table_requests,
)
from bipush.operators.lookups import as_lookup
from bipush.service.protocol import MAX_ROWS_PER_REQUEST
from bipush.storage import materialize

_TABLE_KEY = ["dataset_id", "table_name"]


def find_duplicate_batches(log_df: DataFrame) -> DataFrame:
    """Return batches accepted more than once, with the number of surplus rows delivered.

    Duplicates are identified without reading request bodies, so only their bodies are parsed.
    """
    accepted_df = log_df.filter(is_row_request() & is_accepted()).withColumn(
        "batch", struct(*BATCH_KEY)
    )
    is_duplicate = (F.min("request_id") < F.max("request_id")).alias("is_repeated")
    # Materialize so that Spark has size statistics when choosing the join strategy.
    duplicate_keys_df = materialize(
        accepted_df.groupBy("batch").agg(is_duplicate).filter("is_repeated")
    )
    row_count = coalesce(count_body_rows(), lit(0)).alias("size")
    duplicates_df = accepted_df.join(duplicate_keys_df, "batch", "left_semi")
    requests_df = deduplicate_requests(
        duplicates_df, *BATCH_KEY, "sent_at", "url_path", row_count
    )
    first_request = F.min(struct("sent_at", "request_id", "url_path", "size"))
    return requests_df.groupBy(*BATCH_KEY).agg(
        count("*").alias("n_accepted"),
        first_request["request_id"].alias("first_request_id"),
        first_request["url_path"].alias("url_path"),
        (F.sum("size") - first_request["size"]).alias("surplus_rows"),
    )


def summarize_runs(log_df: DataFrame) -> DataFrame:
    """Return the request, batch and row counts and the outcome of each run."""
    requests_df = deduplicate_requests(
        log_df,
        *BATCH_KEY,
        is_row_request().alias("is_batch"),
        is_clear().alias("is_clear"),
        is_accepted().alias("accepted"),
        when(is_row_request(), count_body_rows()).alias("size"),
    )
    batches_df = requests_df.groupBy(*BATCH_KEY, "is_batch").agg(
        count("*").alias("n_requests"),
        bool_or("accepted").alias("accepted"),
        bool_or(col("accepted") & col("is_clear")).alias("cleared"),
        _sum_where(col("accepted"), col("size")).alias("rows_accepted"),
        count_if(col("size") > MAX_ROWS_PER_REQUEST).alias("n_oversized"),
    )
    runs_df = batches_df.groupBy("run_id").agg(
        F.sum("n_requests").alias("n_requests"),
        bool_or("cleared").alias("cleared"),
        count_if("is_batch").alias("n_batches"),
        count_if(col("is_batch") & ~col("accepted")).alias("n_lost"),
        F.sum("rows_accepted").alias("rows_accepted"),
        F.sum("n_oversized").alias("n_oversized"),
    )
    outcome = (
        when(col("n_batches") == 0, "no_rows")
        .when(col("n_lost") == 0, "complete")
        .when(col("n_lost") == col("n_batches"), "failed")
        .otherwise("partial")
    )
    return runs_df.withColumn("outcome", outcome)


def compute_table_freshness(log_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return each catalog table's last clear and load times, and load totals since that clear.

    Clear requests are found without reading request bodies, and are aggregated to one row per
    table before the join with the loads.
    """
    requests_df = filter_table_requests(log_df.filter(is_accepted()))
    last_clear = F.max("sent_at").alias("last_clear_at")
    clears_df = requests_df.filter(is_clear()).groupBy(*_TABLE_KEY).agg(last_clear)
    catalog_df = tables_df.select("dataset_id", col("name").alias("table_name"))
    clear_lookup_df = as_lookup(catalog_df.join(clears_df, _TABLE_KEY, "left"))
    row_count = count_body_rows().alias("n_rows")
    loads_df = deduplicate_requests(
        requests_df.filter(is_row_request()), *_TABLE_KEY, "sent_at", row_count
    )
    sent_at = col("sent_at")
    is_retained = coalesce(sent_at > col("last_clear_at"), sent_at.isNotNull())
    return (
        loads_df.join(clear_lookup_df, _TABLE_KEY)
        # The union keeps tables with no loads while letting Spark split skewed join partitions.
        .unionByName(clear_lookup_df, allowMissingColumns=True)
        .groupBy(*clear_lookup_df.columns)
        .agg(
            F.max(sent_at).alias("last_load_at"),
            count_if(is_retained).alias("n_loads"),
            _sum_where(is_retained, col("n_rows")).alias("n_rows"),
            count_if(is_retained & col("n_rows").isNull()).alias("n_unreadable"),
        )
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))
