"""Behavioral clustering of active authors into segments such as fans, critics and amplifiers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables
from moodline.workspace import materialize

SHARE_COLUMNS = ("praise_share", "complaint_share", "retweet_share", "reply_share")


def author_shares(scores_df: DataFrame, min_tweets: int = 5) -> DataFrame:
    """Compute each active author's shares of praise, complaints, retweets and replies."""
    conditions = (
        F.col("positive_hits") > F.col("negative_hits"),
        F.col("positive_hits") < F.col("negative_hits"),
        F.col("retweet_of_id").isNotNull(),
        F.col("reply_to_id").isNotNull(),
    )
    shares = (
        (F.count_if(cond) / F.count("*")).alias(name)
        for name, cond in zip(SHARE_COLUMNS, conditions)
    )
    authors_df = scores_df.groupBy("user_id").agg(*shares, F.count("*").alias("tweets"))
    return authors_df.filter(F.col("tweets") >= min_tweets).drop("tweets")


def segment_authors(
    shares_df: DataFrame, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each author's k-means `segment`. Shares are on the same scale, so are not rescaled."""
    authors_df = materialize(shares_df)
    if authors_df.isEmpty():
        return authors_df.withColumn("segment", F.lit(0))
    features_df = authors_df.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def author_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster the authors with at least five tweets into audience segments."""
    return segment_authors(
        author_shares(archive_scores(Tables(spark, data_dir))), segments
    )
