"""Retweet reach and author influence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, within
from moodline.functions.measures import is_negative
from moodline.operators.graph import page_rank
from moodline.operators.joins import lookup
from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables
from moodline.workspace import materialize


def compute_retweet_reach(scores: DataFrame) -> DataFrame:
    """Count retweets, distinct retweeters and their total followers for each retweeted tweet."""
    tweets = materialize(
        scores.select(
            "tweet_id",
            "created_at",
            "user_id",
            "followers_count",
            "retweet_of_id",
            "sentiment",
        )
    )
    retweets = tweets.withColumnRenamed("retweet_of_id", "original_id").dropna(
        subset="original_id"
    )
    originals = tweets.select(
        F.col("tweet_id").alias("original_id"),
        F.col("created_at").alias("original_at"),
        F.col("sentiment").alias("original_sentiment"),
    )
    in_first_hour = within("original_at", "created_at", HOUR).cast("long")
    by_retweeter = (
        lookup(retweets, originals, "original_id")
        .groupBy("original_id", "original_sentiment", "user_id")
        .agg(
            F.count("*").alias("retweets"),
            F.count_if(is_negative()).alias("negative"),
            F.coalesce(F.max("followers_count"), F.lit(0)).alias("followers"),
            F.sum(in_first_hour).alias("first_hour"),
        )
    )
    by_original = by_retweeter.groupBy("original_id", "original_sentiment").agg(
        F.sum("retweets").alias("retweets"),
        F.sum("negative").alias("negative_retweets"),
        F.count("*").alias("retweeters"),
        F.sum("followers").alias("reach"),
        F.sum("first_hour").alias("first_hour_retweets"),
    )
    return by_original.select(
        "original_id",
        "retweets",
        "negative_retweets",
        "retweeters",
        "reach",
        "original_sentiment",
        "first_hour_retweets",
    )


def influence(scores: DataFrame) -> DataFrame:
    """Compute each author's PageRank in the retweet graph and their share of negative tweets."""
    activity = materialize(
        scores.groupBy(
            F.col("user_id").alias("source"),
            F.col("retweet_of_user_id").alias("target"),
        ).agg(F.count("*").alias("weight"), F.count_if(is_negative()).alias("negative"))
    )
    edges = activity.filter(F.col("source") != F.col("target"))
    retweets_received = edges.groupBy(F.col("target").alias("user_id")).agg(
        F.sum("weight").alias("retweets_received")
    )
    author_sentiment = activity.groupBy(F.col("source").alias("user_id")).agg(
        (F.sum("negative") / F.sum("weight")).alias("negative_share")
    )
    return (
        page_rank(edges)
        .toDF("user_id", "influence")
        .join(retweets_received, "user_id", "left")
        .join(author_sentiment, "user_id", "left")
        .fillna(0, ["retweets_received"])
    )


def retweet_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reach and sentiment of each retweeted tweet."""
    return compute_retweet_reach(archive_scores(Tables(spark, data_dir)))


def retweet_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's influence and negative share to identify influential critics."""
    return influence(archive_scores(Tables(spark, data_dir)))
