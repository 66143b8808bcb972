"""Apply the feed's `scrub_geo` notices by removing user location data from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.strict_json import INTEGER, may_contain_keys, with_parsed_object
from moodline.operators.joins import lookup
from moodline.sources.tables import Tables
from moodline.workspace import materialize, new_output_path

_SCRUB_GEO_NOTICE = {"scrub_geo": {"user_id": INTEGER, "up_to_status_id": INTEGER}}


def get_scrub_bounds(feed: DataFrame) -> DataFrame:
    """Return the maximum `up_to_status_id` for each `user_id` with a `scrub_geo` notice."""
    candidates = feed.filter(may_contain_keys(F.col("raw_line"), *_SCRUB_GEO_NOTICE))
    notices = with_parsed_object(
        candidates, "raw_line", _SCRUB_GEO_NOTICE, "json"
    ).select("json.scrub_geo.*")
    upper_bound = F.max("up_to_status_id").alias("up_to_status_id")
    return notices.dropna().groupBy("user_id").agg(upper_bound)


def scrub_archive(tweets: DataFrame, feed: DataFrame, target_path: str) -> DataFrame:
    """Write a copy of the archive with the requested locations nulled, and return per-user counts.

    Few rows have a location. The rest bypass the join and are copied unchanged.
    """
    bounds = materialize(get_scrub_bounds(feed))
    geo = F.col("geo")
    should_scrub = F.col("tweet_id") <= F.col("up_to_status_id")
    geotagged = tweets.filter(geo.isNotNull())
    scrubbed = lookup(geotagged, bounds, "user_id").withColumn(
        "geo", F.when(should_scrub, None).otherwise(geo)
    )
    tweets.filter(geo.isNull()).union(scrubbed.select(*tweets.columns)).write.parquet(
        target_path
    )

    counts = (
        lookup(geotagged.select("user_id", "tweet_id"), bounds, "user_id", "inner")
        .groupBy("user_id")
        .agg(
            F.count_if(should_scrub).alias("rows_scrubbed"),
            F.count_if(~should_scrub).alias("rows_still_located"),
        )
    )
    return bounds.join(counts, "user_id", "left").fillna(0)


def archive_scrub_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `scrub_geo` notices to a copy of the archive and report the rows scrubbed per user."""
    tables = Tables(spark, data_dir)
    # The copy must preserve every column, including those that no job here declares.
    tweets = spark.read.parquet(tables.path("tweets"))
    return scrub_archive(
        tweets, tables.read("feed_lines"), new_output_path(spark, "scrubbed-tweets")
    )
