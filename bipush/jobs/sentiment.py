"""Message sentiment scoring with a model trained on manually labeled data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, coalesce, col, get, lit, when

from bipush.functions.text import extract_distinct_words
from bipush.jobs import job
from bipush.jobs.common import refresh_dashboard
from bipush.jobs.posts import deduplicate_posts
from bipush.sources.tables import read_table
from bipush.storage import ScratchFolder, materialize, get_shared_folder

SENTIMENTS = ("negative", "neutral", "positive")
DEFAULT_HOLDOUT_START = datetime(2024, 3, 11, tzinfo=timezone.utc)


def with_sentiment(messages: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` for each ``text``, using a model fit only on ``train``.

    The model is naive Bayes with MLlib's defaults, on binary bag-of-words features. Feature hashing
    keeps the model size independent of the vocabulary, and scoring needs no shuffle.
    """
    if train.isEmpty():
        fallback = {"predicted": lit("neutral"), "confidence": lit(1 / len(SENTIMENTS))}
        return messages.withColumns(fallback)
    indexer = StringIndexer(
        inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc"
    )
    # Cap the partition count, since each task produces a partial aggregate the size of the model.
    examples = _with_features(
        train.coalesce(train.sparkSession.sparkContext.defaultParallelism)
    )
    indexer_model, model = Pipeline(stages=[indexer, NaiveBayes()]).fit(examples).stages
    labels = array(*map(lit, indexer_model.labels))
    return model.transform(_with_features(messages)).select(
        *messages.columns,
        get(labels, col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


@job
def publish_post_sentiment(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Publish a predicted sentiment for every post.

    Labeled posts created before ``holdout_start`` have the role 'train'. Later ones have the role
    'test' and are held out of training so they can be used to measure accuracy.
    """
    posts = deduplicate_posts(
        read_table(spark, data_dir, "posts"), "created_at", "text"
    )
    role = (
        when(col("sentiment").isNull(), "unrated")
        .when(col("created_at") < holdout_start, "train")
        .otherwise("test")
    )
    joined = posts.join(read_table(spark, data_dir, "post_labels"), "post_id", "left")
    with ScratchFolder(get_shared_folder(spark), "sentiment") as scratch:
        dataset = materialize(joined.withColumn("role", role), scratch / "posts")
        scored = with_sentiment(
            dataset.select("post_id", "role", "text"),
            dataset.filter(col("role") == "train"),
        )
        return refresh_dashboard(scored.drop("text"), "Sentiment", "Posts")


def _with_features(messages: DataFrame) -> DataFrame:
    tokenized = messages.withColumn(
        "words", extract_distinct_words(coalesce("text", lit("")))
    )
    return HashingTF(inputCol="words", outputCol="features", binary=True).transform(
        tokenized
    )
