"""Input data quality: feed health, topic reconciliation, delivery lag and language coverage."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import floor_div, utc_day, utc_hour
from moodline.functions.measures import QUANTILE_ACCURACY, share_of_group
from moodline.functions.strict_json import INTEGER
from moodline.operators.picking import get_latest_deliveries
from moodline.operators.scoring import LANGUAGE
from moodline.operators.statuses import (
    CREATED_AT,
    created_at,
    is_status,
    parse_statuses,
    statuses,
)
from moodline.operators.tracking import filter_tracked
from moodline.sources.tables import Tables
from moodline.sources.track_terms import TrackTerms

# The notices that the feed sends between statuses.
NOTICES = {
    "delete": {},
    "limit": {"track": INTEGER},
    "scrub_geo": {},
    "warning": {},
    "disconnect": {},
}
LINE_KINDS = ("blank_lines", "broken_lines", "statuses", "notices", "other_lines")

LAG_PERCENTILES = (50, 95, 99)


def summarize_feed_health(feed: DataFrame) -> DataFrame:
    """Count each kind of line, plus rate-limited statuses, per connection and UTC hour.

    Limit notices carry a cumulative count and can arrive out of order, so `withheld` is the
    increase in its running maximum over the hour.
    """
    is_notice = reduce(
        operator.or_, (F.col("json")[name].isNotNull() for name in NOTICES)
    )
    kind = (
        F.when(F.col("raw_line").rlike(r"\A\s*\z"), "blank_lines")
        .when(F.col("json").isNull(), "broken_lines")
        .when(is_status(), "statuses")
        .when(is_notice, "notices")
        .otherwise("other_lines")
    )
    cumulative_withheld = F.when(F.col("kind") == "notices", F.col("json.limit.track"))
    hourly = (
        parse_statuses(feed, "raw_line", NOTICES)
        .withColumn("kind", kind)
        .groupBy("connection_id", utc_hour("received_at").alias("hour_start"))
        .agg(
            *(F.count_if(F.col("kind") == name).alias(name) for name in LINE_KINDS),
            F.greatest(F.max(cumulative_withheld), F.lit(0)).alias("total"),
        )
    )
    window = Window.partitionBy("connection_id").orderBy("hour_start")
    running_max = F.max("total").over(window)
    previous_max = F.max("total").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return hourly.withColumn(
        "withheld", running_max - F.coalesce(previous_max, F.lit(0))
    ).drop("total")


def reconcile_feed_with_topics(
    feed: DataFrame, messages: DataFrame, terms: TrackTerms
) -> DataFrame:
    """Compare expected and actual topic message counts for each tracked tweet in the feed."""
    tracked = filter_tracked(statuses(feed, "raw_line"), terms)
    expected_counts = tracked.groupBy("tweet_id").agg(F.count("*").alias("expected"))
    delivered_counts = (
        statuses(messages)
        .groupBy("tweet_id")
        .agg(
            F.count("*").alias("delivered"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    expected = F.col("expected")
    delivered = F.col("delivered")
    verdict = (
        F.when(delivered == 0, "lost")
        .when(delivered < expected, "short")
        .when(delivered == expected, "ok")
        .otherwise("repeated")
    )
    joined = expected_counts.join(delivered_counts, "tweet_id", "left").fillna(
        0, ["delivered"]
    )
    reconciled = joined.withColumn("verdict", verdict)
    return reconciled.select(
        "tweet_id", "expected", "delivered", "verdict", "first_arrived_at"
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Estimate creation-to-arrival lag percentiles, in milliseconds, per topic and UTC hour."""
    lag_ms = floor_div(F.unix_micros("arrived_at") - F.unix_micros("created_at"), 1_000)
    fractions = [percent / 100 for percent in LAG_PERCENTILES]
    percentiles = F.percentile_approx("lag", fractions, QUANTILE_ACCURACY)
    return (
        statuses(messages, members=CREATED_AT)
        .withColumn("created_at", created_at())
        .withColumn("lag", lag_ms)
        .groupBy("topic", utc_hour("arrived_at").alias("hour_start"))
        .agg(
            F.count("lag").alias("messages"),
            *(
                percentiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(LAG_PERCENTILES)
            ),
            F.max("lag").alias("max_ms"),
        )
        .filter(F.col("messages") > 0)
    )


def count_languages_by_day(tweets: DataFrame) -> DataFrame:
    """Count total and unscored tweets per UTC day and language, using the latest delivery of each."""
    is_unscored = ~F.col("lang").eqNullSafe(LANGUAGE) | F.col("text").isNull()
    return (
        get_latest_deliveries(tweets.withColumn("unscored", is_unscored))
        .groupBy(
            utc_day("created_at").alias("tweet_day"),
            F.coalesce("lang", F.lit("(none)")).alias("lang"),
        )
        .agg(
            F.count("*").alias("tweets"),
            F.count_if("unscored").alias("unscored"),
            F.count_distinct("user_id").alias("authors"),
        )
        .withColumn("share", share_of_group("tweets", "tweet_day"))
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed counts of statuses, notices, malformed lines and rate-limited statuses."""
    return summarize_feed_health(Tables(spark, data_dir).read_spread("feed_lines"))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked statuses that were lost or duplicated between the feed and the topics."""
    tables = Tables(spark, data_dir)
    feed = tables.read_spread("feed_lines")
    messages = tables.read_spread("topic_messages")
    return reconcile_feed_with_topics(feed, messages, tables.track_terms)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag to help detect stalls and choose a late-data threshold."""
    return compute_delivery_lag(Tables(spark, data_dir).read_spread("topic_messages"))


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much daily traffic the English-only filter leaves unscored."""
    return count_languages_by_day(Tables(spark, data_dir).read("tweets"))
