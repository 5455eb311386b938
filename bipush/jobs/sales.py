"""Dashboard jobs over the order tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    size,
    trunc,
)

from bipush.audit.payloads import extract_created_tables
from bipush.functions.numbers import finite_or_null
from bipush.jobs import job
from bipush.jobs.common import create_job_service, refresh_dashboard
from bipush.operators.batching import batch_payloads
from bipush.operators.publish import push_tables
from bipush.sources.tables import read_table

_WAREHOUSE_TABLES = ("nation", "customer", "orders", "lineitem")


@job
def publish_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order counts and revenue by month and status."""
    monthly = (
        read_table(spark, data_dir, "orders")
        .groupBy(
            trunc(col("o_orderdate").cast("date"), "month").alias("order_month"),
            col("o_orderstatus").alias("status"),
        )
        .agg(
            count("*").alias("n_orders"),
            F.sum(finite_or_null(col("o_totalprice"))).alias("revenue"),
        )
    )
    return refresh_dashboard(monthly, "Monthly Orders", "Months")


@job
def publish_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a denormalized table of line items with their order date, segment and nation.

    The service's tables have no join keys. Orders are enriched first so that ``lineitem``, by
    far the largest table, is joined only once.
    """
    nation, customer, orders, lineitem = (
        read_table(spark, data_dir, name) for name in _WAREHOUSE_TABLES
    )
    customer_dim = customer.join(
        nation, col("c_nationkey") == col("n_nationkey"), "left"
    )
    enriched_orders = orders.join(
        customer_dim, col("o_custkey") == col("c_custkey"), "left"
    )
    order_lines = lineitem.join(
        enriched_orders, col("l_orderkey") == col("o_orderkey"), "left"
    )
    facts = order_lines.select(
        "l_orderkey",
        "l_linenumber",
        col("o_orderdate").alias("ordered_at"),
        col("l_shipdate").alias("shipped_at"),
        col("c_mktsegment").alias("segment"),
        col("n_name").alias("nation_name"),
        (col("l_extendedprice") * (1 - col("l_discount"))).alias("net_amount"),
    )
    return refresh_dashboard(facts, "Order Facts", "Lines")


@job
def preview_line_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and byte size of each line item request, without sending any.

    Rows are batched within each partition, so the batches depend on the table's storage layout.
    """
    payloads = batch_payloads(read_table(spark, data_dir, "lineitem"))
    return payloads.withColumn("n_bytes", octet_length("body").cast("bigint")).drop(
        "body"
    )


@job
def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four order tables as one dataset and summarize the rows written to each."""
    service = create_job_service(spark)
    tables = {name: read_table(spark, data_dir, name) for name in _WAREHOUSE_TABLES}
    receipts = push_tables(tables, "Warehouse", "overwrite", service=service)

    def summarize(table_name: str) -> DataFrame:
        target = receipts[table_name].target
        key_column = target.columns[0].name
        return service.journal.table_rows(spark, target, only=[key_column]).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(key_column).alias("n_keys"),
            F.min(key_column).alias("min_key"),
            F.max(key_column).alias("max_key"),
        )

    metadata = (
        extract_created_tables(service.journal.control_requests(spark))
        .filter(col("run_id") == receipts["orders"].run_id)
        .select("table_name", size("columns").alias("n_columns"), "retention")
    )
    return metadata.join(
        reduce(DataFrame.union, map(summarize, receipts)), "table_name", "right"
    )
