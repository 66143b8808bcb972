"""Sentiment time series reports: hourly, daily and by the author's local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import (
    HOUR,
    MICROS,
    floor_div,
    period_index,
    period_start_from_index,
    utc_day,
)
from moodline.functions.measures import (
    QUANTILE_ACCURACY,
    is_positive,
    label,
    safe_divide,
)
from moodline.operators.picking import get_latest_deliveries, top_per_group
from moodline.operators.scoring import filter_scorable, score
from moodline.plans.archive import archive_results, archive_scores
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.workspace import materialize

SCORE_PERCENTILES = (25, 50, 75, 90, 99)

_HOURS_PER_WEEK = 7 * 24
# The Unix epoch was a Thursday; this is its offset in hours from Monday 00:00.
_EPOCH_WEEK_HOUR = 3 * 24
_Z_95 = 1.96


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("tweets"), F.count_if(is_positive()).alias("positive")]


def compute_hourly_trend(scores: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Return hourly and trailing positive shares for every UTC hour from first to last tweet."""
    hour_no = period_index("created_at", HOUR).alias("hour_no")
    hourly = materialize(scores.groupBy(hour_no).agg(*_volume_aggregates()))
    min_hour, max_hour = hourly.select(F.min("hour_no"), F.max("hour_no")).first()
    hours = scores.sparkSession.range(
        *((0, 0) if min_hour is None else (min_hour, max_hour + 1))
    )

    # Explode each hour into its trailing periods to avoid an unpartitioned window over the series.
    age = F.col("age")
    rolling_sums = (
        hourly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_hours - 1)))
        )
        .groupBy((F.col("hour_no") + age).alias("id"))
        .agg(
            F.sum(F.when(age == 0, F.col("tweets"))).alias("tweets"),
            F.sum(F.when(age == 0, F.col("positive"))).alias("positive"),
            F.sum("tweets").alias("trailing_tweets"),
            F.sum("positive").alias("trailing_positive"),
        )
    )
    return (
        hours.join(rolling_sums, "id", "left")
        .fillna(0)
        .select(
            period_start_from_index(F.col("id"), HOUR).alias("hour_start"),
            "tweets",
            "positive",
            safe_divide("positive", "tweets").alias("positive_share"),
            "trailing_tweets",
            safe_divide("trailing_positive", "trailing_tweets").alias("trailing_share"),
        )
    )


def aggregate_by_hour_of_week(scores: DataFrame) -> DataFrame:
    """Aggregate into all 168 local hours of the week, from Monday, skipping invalid UTC offsets."""
    offset = F.col("utc_offset").cast("long")
    local_hour_no = floor_div(
        F.unix_micros("created_at") + offset * MICROS, HOUR * MICROS
    )
    week_hour = F.pmod(local_hour_no + _EPOCH_WEEK_HOUR, F.lit(_HOURS_PER_WEEK)).alias(
        "id"
    )
    counts = (
        scores.filter(offset.between(-14 * HOUR, 14 * HOUR))
        .groupBy(week_hour)
        .agg(*_volume_aggregates())
    )
    return (
        scores.sparkSession.range(_HOURS_PER_WEEK)
        .join(counts, "id", "left")
        .fillna(0)
        .select(
            (floor_div(F.col("id"), 24) + 1).cast("int").alias("local_weekday"),
            (F.col("id") % 24).cast("int").alias("local_hour"),
            "tweets",
            "positive",
            safe_divide("positive", "tweets").alias("positive_share"),
        )
    )


def compute_author_weighted_share(scores: DataFrame) -> DataFrame:
    """Return each UTC day's positive share of tweets and the mean of its per-author shares.

    The two diverge when a few accounts dominate the volume, as indicated by `top_author_share`.
    """
    day = utc_day("created_at").alias("tweet_day")
    total_tweets = F.sum("tweets")
    return (
        scores.groupBy(day, "user_id")
        .agg(*_volume_aggregates())
        .groupBy("tweet_day")
        .agg(
            total_tweets.alias("tweets"),
            F.count("*").alias("authors"),
            safe_divide(F.sum("positive"), total_tweets).alias("positive_share"),
            F.avg(safe_divide("positive", "tweets")).alias("author_positive_share"),
            safe_divide(F.max("tweets"), total_tweets).alias("top_author_share"),
        )
    )


def rank_daily_extremes(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each UTC day's most positive and negative tweets by net score, excluding retweets."""
    net_hits = F.col("positive_hits") - F.col("negative_hits")
    candidates = results.filter(
        F.col("retweet_of_id").isNull() & (net_hits != 0)
    ).select(
        utc_day("created_at").alias("tweet_day"),
        label(net_hits > 0).alias("side"),
        "tweet_id",
        "tweet_text",
        safe_divide(net_hits, "n_tokens").alias("net_score"),
    )
    order_by = [F.abs("net_score").desc(), "tweet_id"]
    ranked = top_per_group(candidates, ["tweet_day", "side"], order_by, top_n)
    return ranked.select(
        "tweet_day", "side", "place", "tweet_id", "tweet_text", "net_score"
    )


def estimate_daily_score_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate percentiles of both scores per UTC day, excluding tweets with no tokens."""
    score_cols = ["positive_score", "negative_score"]
    fractions = [percent / 100 for percent in SCORE_PERCENTILES]
    daily = (
        scores.filter(F.col("n_tokens") > 0)
        .groupBy(utc_day("created_at").alias("tweet_day"))
        .agg(
            F.count("*").alias("tweets"),
            *(
                F.percentile_approx(c, fractions, QUANTILE_ACCURACY).alias(c)
                for c in score_cols
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(SCORE_PERCENTILES)), "estimates")
    return (
        daily.unpivot(["tweet_day", "tweets"], score_cols, "score_name", "estimates")
        .select("*", F.explode(percentile_map).alias("pct", "estimate"))
        .select("tweet_day", "score_name", "pct", "tweets", "estimate")
    )


def estimate_positive_share(
    tweets: DataFrame, word_lists: WordLists, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each UTC day's positive share and 95% margin of error by scoring a sample.

    Sampling is based on a hash of the tweet id, so it is deterministic across runs and retries.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "tweet_id"), 11) / 2**53
    sample = filter_scorable(tweets).withColumn(
        "text", F.when(uniform_hash < fraction, F.col("text"))
    )
    positive = F.when(F.col("text").isNotNull(), is_positive().cast("int")).alias(
        "positive"
    )
    scored = score(sample, word_lists, "text")
    labelled = scored.select("tweet_id", "received_at", "created_at", positive)
    share = F.col("positive_share")
    return (
        get_latest_deliveries(labelled)
        .groupBy(utc_day("created_at").alias("tweet_day"))
        .agg(
            F.count("*").alias("tweets"),
            F.count("positive").alias("sampled"),
            F.avg("positive").alias("positive_share"),
        )
        .withColumn(
            "margin", _Z_95 * F.sqrt(safe_divide(share * (1 - share), "sampled"))
        )
    )


def hourly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled hourly volume and positive share, with trailing 24-hour metrics."""
    return compute_hourly_trend(archive_scores(Tables(spark, data_dir)))


def local_hour_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment by weekday and hour in the author's local time."""
    return aggregate_by_hour_of_week(archive_scores(Tables(spark, data_dir)))


def author_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sentiment with authors weighted equally, so a bot account cannot skew it."""
    return compute_author_weighted_share(archive_scores(Tables(spark, data_dir)))


def top_tweets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most positive and the ten most negative tweets of each day."""
    return rank_daily_extremes(archive_results(Tables(spark, data_dir)))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of both scores for drift monitoring."""
    return estimate_daily_score_quantiles(archive_scores(Tables(spark, data_dir)))


def sampled_sentiment_share(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each day's positive share and margin of error from a sample (10% by default)."""
    tables = Tables(spark, data_dir)
    return estimate_positive_share(tables.read("tweets"), tables.word_lists, fraction)
