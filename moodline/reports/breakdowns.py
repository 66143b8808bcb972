"""Sentiment by author, location, client app, hashtag, mentioned account and linked host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import named_struct
from moodline.functions.clock import utc_day
from moodline.functions.measures import is_negative, is_positive, label, safe_divide
from moodline.functions.text import ascii_lower
from moodline.operators.runs import number_runs
from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables

CUBE_DIMENSIONS = ("tweet_day", "client_app", "kind")


def build_dashboard_cube(scores: DataFrame) -> DataFrame:
    """Aggregate counts by day, client app and tweet type, including all subtotals.

    `totalled` is the grouping ID: one bit per rolled-up dimension, with day as the highest bit.
    """
    tweet_type = (
        F.when(F.col("retweet_of_id").isNotNull(), "retweet")
        .when(F.col("reply_to_id").isNotNull(), "reply")
        .otherwise("original")
    )
    # Pre-aggregate by author, since the cube expands each row into eight grouping sets.
    by_author = scores.groupBy(
        utc_day("created_at").cast("string").alias("tweet_day"),
        F.coalesce("client_app", F.lit("(none)")).alias("client_app"),
        tweet_type.alias("kind"),
        "user_id",
    ).agg(F.count("*").alias("tweets"), F.count_if(is_positive()).alias("positive"))
    cube = by_author.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("totalled"),
        F.sum("tweets").alias("tweets"),
        F.count_distinct("user_id").alias("authors"),
        F.sum("positive").alias("positive"),
    )
    return cube.fillna("(all)").select(
        "totalled",
        *CUBE_DIMENSIONS,
        "tweets",
        "authors",
        "positive",
        safe_divide("positive", "tweets").alias("positive_share"),
    )


def build_author_profiles(scores: DataFrame) -> DataFrame:
    """Summarize each author's activity, negative tweets and sentiment changes in creation order."""
    tweets = scores.select(
        "user_id",
        "created_at",
        "tweet_id",
        "screen_name",
        is_negative().alias("is_negative"),
    )
    negative = F.col("is_negative")
    negative_run_length = F.when(negative, F.col("run_position")).otherwise(0)
    screen_name_position = F.when(F.col("screen_name").isNotNull(), F.col("position"))
    return (
        number_runs(tweets, "user_id", ["created_at", "tweet_id"], "is_negative")
        .groupBy("user_id")
        .agg(
            F.max_by("screen_name", screen_name_position).alias("screen_name"),
            F.count("*").alias("tweets"),
            F.count_if(negative).alias("negative"),
            F.count_distinct(utc_day("created_at")).alias("active_days"),
            (F.max("run_no") - 1).alias("flips"),
            F.max(negative_run_length).alias("longest_negative_run"),
            label(~F.max_by(negative, "position")).alias("last_sentiment"),
        )
    )


def aggregate_by_entity(scores: DataFrame) -> DataFrame:
    """Compute tweet count, author count and negative share per hashtag, mention and linked host."""

    def tag_entities(kind: str, values: Column | str) -> Column:
        names = F.filter(
            F.array_distinct(F.transform(values, ascii_lower)), lambda s: s != ""
        )
        tagged = F.transform(
            names, lambda name: named_struct(kind=F.lit(kind), entity=name)
        )
        return F.coalesce(tagged, F.array())

    hosts = F.transform("urls", lambda url: F.regexp_extract(url, "://([^/?#:]*)", 1))
    all_entities = F.concat(
        tag_entities("hashtag", "hashtags"),
        tag_entities("mention", "mentions"),
        tag_entities("host", hosts),
    )
    return (
        scores.select("user_id", "sentiment", F.inline(all_entities))
        .groupBy("kind", "entity")
        .agg(
            F.count("*").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
            F.count_if(is_negative()).alias("negative"),
        )
        .withColumn("negative_share", safe_divide("negative", "tweets"))
    )


def has_valid_location() -> Column:
    """Check that a tweet's coordinates are in range. (0, 0) is treated as missing."""
    lon, lat = F.col("geo.lon"), F.col("geo.lat")
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def aggregate_by_grid_cell(scores: DataFrame) -> DataFrame:
    """Compute tweet count, author count and positive share per one-degree grid cell."""
    return (
        scores.filter(has_valid_location())
        .groupBy(
            F.floor("geo.lon").cast("int").alias("lon_cell"),
            F.floor("geo.lat").cast("int").alias("lat_cell"),
        )
        .agg(
            F.count("*").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
            F.count_if(is_positive()).alias("positive"),
        )
        .withColumn("positive_share", safe_divide("positive", "tweets"))
    )


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table of sentiment by day, client app and tweet type, with subtotals."""
    return build_dashboard_cube(archive_scores(Tables(spark, data_dir)))


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, negative tweets and sentiment changes."""
    return build_author_profiles(archive_scores(Tables(spark, data_dir)))


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by hashtag, mentioned account and linked host."""
    has_entities = (
        F.greatest(F.size("hashtags"), F.size("mentions"), F.size("urls")) > 0
    )
    return aggregate_by_entity(archive_scores(Tables(spark, data_dir), has_entities))


def geo_grid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment on a one-degree longitude/latitude grid."""
    return aggregate_by_grid_cell(
        archive_scores(Tables(spark, data_dir), has_valid_location())
    )
