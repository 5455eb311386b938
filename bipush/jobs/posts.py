"""Dashboard jobs over the stored message stream, which has one row per post delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
    zeroifnull,
)

from bipush.functions.datetimes import utc_date
from bipush.functions.text import extract_distinct_tags, extract_tags
from bipush.jobs import job
from bipush.jobs.common import refresh_dashboard
from bipush.operators.chains import find_roots
from bipush.operators.ordering import first_per_key
from bipush.sources.tables import read_table
from bipush.storage import ScratchFolder, materialize, get_shared_folder

# An HLL sketch with 2^13 registers has about 1.2% error and is nearly exact at low cardinality.
_SKETCH_SIZE_LOG2 = 13


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``post_id`` and the given columns from the earliest delivery of each post."""
    projected = posts.select("post_id", "received_at", *columns)
    return first_per_key(projected, ["post_id"], ["received_at"]).drop("received_at")


@job
def publish_flattened_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every delivery as a flat row, since the service rejects nested columns."""
    tags = array_join("hashtags.text", " ")
    flattened = read_table(spark, data_dir, "posts").select(
        "post_id",
        "created_at",
        "text",
        col("author.screen_name").alias("author.screen_name"),
        col("author.followers").alias("author.followers"),
        zeroifnull(array_size("hashtags.text")).alias("tag count"),
        coalesce(tags, lit("")).alias("tags"),
    )
    return refresh_dashboard(flattened, "Flat Posts", "Flat Posts/All").toDF(
        "post_id", "created_at", "text", "screen_name", "followers", "n_tags", "tags"
    )


@job
def publish_top_tags(
    spark: SparkSession, data_dir: str, per_day: int = 20
) -> DataFrame:
    """Publish the top tags for each UTC day, with their post and author counts.

    Spark applies the top-N limit within each task before shuffling by day.
    """
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        "user_id",
        utc_date(col("created_at")).alias("day_start"),
        extract_distinct_tags(col("hashtags")).alias("tags"),
    )
    rank_window = Window.partitionBy("day_start").orderBy(desc("n_posts"), "tag")
    top_tags = (
        posts.withColumn("tag", explode("tags"))
        .groupBy("day_start", "tag")
        .agg(count("*").alias("n_posts"), count_distinct("user_id").alias("n_authors"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_day)
        .select("day_start", "place", "tag", "n_posts", "n_authors")
    )
    return refresh_dashboard(top_tags, "Top Tags", "Tags")


@job
def publish_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish usage and approximate author counts per tag, shuffling only HLL sketches."""
    approx_authors = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_SIZE_LOG2))
    reach = (
        read_table(spark, data_dir, "posts")
        .select("user_id", explode(extract_tags(col("hashtags"))).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("n_uses"), approx_authors.alias("approx_authors"))
    )
    return refresh_dashboard(reach, "Tag Reach", "Tags")


@job
def publish_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one summary row per author, with their latest screen name."""
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"),
        "user_id",
        "created_at",
        "reply_to",
        "author.screen_name",
        extract_distinct_tags(col("hashtags")).alias("tags"),
    )
    # Exploding produces one row per tag, so count only the first row of each post.
    is_first_row = zeroifnull("tag_no") == 0
    name_key = when(
        isnotnull("screen_name"), struct("created_at", "post_id", "screen_name")
    )
    author_stats = (
        posts.select("*", posexplode_outer("tags").alias("tag_no", "tag"))
        .groupBy("user_id")
        .agg(
            F.max(name_key)["screen_name"].alias("screen_name"),
            count_if(is_first_row).alias("n_posts"),
            count_if(is_first_row & isnotnull("reply_to")).alias("n_replies"),
            count_distinct("tag").alias("n_tags"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    return refresh_dashboard(author_stats, "Author Activity", "Authors")


@job
def publish_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per thread, aggregating the root post and its replies at any depth."""
    deliveries = read_table(spark, data_dir, "posts")
    with ScratchFolder(get_shared_folder(spark), "threads") as scratch:
        posts = materialize(
            deduplicate_posts(deliveries, "reply_to", "user_id", "created_at"),
            scratch / "posts",
        )
        edges = posts.select(
            col("post_id").alias("node"), col("reply_to").alias("parent")
        )
        replies = find_roots(edges, scratch)
        roots = replies.select(col("root").alias("node"), "root", lit(0)).distinct()
        threads = (
            replies.union(roots)
            .join(posts, col("node") == col("post_id"))
            .groupBy(col("root").alias("root_id"))
            .agg(
                count("*").alias("n_posts"),
                count_distinct("user_id").alias("n_authors"),
                F.max("depth").alias("depth"),
                F.max("created_at").alias("last_at"),
            )
        )
        return refresh_dashboard(threads, "Reply Threads", "Threads")
