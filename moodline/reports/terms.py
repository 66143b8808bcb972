"""Volume, sentiment and reach reports for tracked keywords."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import (
    HOUR,
    period_index,
    period_start_from_index,
    utc_day,
)
from moodline.functions.measures import (
    is_negative,
    is_positive,
    safe_divide,
    share_of_group,
)
from moodline.operators.picking import get_latest_deliveries, top_per_group
from moodline.operators.scoring import (
    hit_words,
    filter_scorable,
    with_hits,
    with_keywords,
    with_scores,
)
from moodline.operators.tracking import with_matched_terms
from moodline.sources.tables import Tables
from moodline.workspace import materialize, new_output_path

# A sketch with 2^14 registers takes at most 16 KB and has a standard error below 1%.
SKETCH_BITS = 14
SKETCH_SCHEMA = (
    "term string, sentiment string, tweet_day date, tweets bigint, authors binary"
)

BASELINE_HOURS = 24


def aggregate_daily_sentiment(matches: DataFrame) -> DataFrame:
    """Aggregate volume, sentiment counts and mean scores per term and UTC day.

    `matches` holds scored tweets with their `terms`. `share_of_voice` is the term's tweet count
    divided by the number of tweets that match any term that day.
    """

    def mean_ignoring_nan(column: str) -> Column:
        return F.avg(F.when(~F.isnan(column), F.col(column))).alias(f"mean_{column}")

    daily = (
        matches.select("*", F.posexplode("terms").alias("term_index", "term"))
        .groupBy("term", utc_day("created_at").alias("tweet_day"))
        .agg(
            F.count("*").alias("tweets"),
            F.count_if(is_positive()).alias("positive"),
            F.count_if(is_negative()).alias("negative"),
            mean_ignoring_nan("positive_score"),
            mean_ignoring_nan("negative_score"),
            F.count_if(F.col("term_index") == 0).alias("first_matches"),
        )
    )
    # Each tweet has exactly one first match, so this sum does not double-count multi-term tweets.
    daily_total = F.sum("first_matches").over(Window.partitionBy("tweet_day"))
    return daily.withColumn("share_of_voice", safe_divide("tweets", daily_total)).drop(
        "first_matches"
    )


def detect_sentiment_shifts(
    daily: DataFrame, baseline_days: int = 7, min_z: float = 3.0
) -> DataFrame:
    """Compare each row of `aggregate_daily_sentiment` with its term's trailing baseline.

    `z_score` comes from a two-proportion z-test. It is null if there is no baseline or the pooled
    sample has only one label. `shift` is 'up' or 'down' when the positive share differs by at
    least `min_z` standard errors.
    """
    window = Window.partitionBy("term").orderBy(F.unix_date("tweet_day"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    baseline_columns = {
        "baseline_tweets": F.coalesce(F.sum("tweets").over(baseline_window), F.lit(0)),
        "baseline_positive": F.sum("positive").over(baseline_window),
    }
    tweets = F.col("tweets")
    baseline_tweets = F.col("baseline_tweets")
    share = safe_divide("positive", tweets)
    baseline_share = safe_divide("baseline_positive", baseline_tweets)
    pooled = safe_divide(
        F.col("positive") + F.col("baseline_positive"), tweets + baseline_tweets
    )
    variance = (
        pooled * (1 - pooled) * (1 / tweets + safe_divide(F.lit(1), baseline_tweets))
    )
    z_score = safe_divide(share - baseline_share, F.sqrt(variance))
    # Small samples can hit the threshold exactly; round so float error cannot change the result.
    rounded_z = F.round(z_score, 9)
    return daily.withColumns(baseline_columns).select(
        "term",
        "tweet_day",
        tweets,
        share.alias("positive_share"),
        baseline_tweets,
        baseline_share.alias("baseline_share"),
        z_score.alias("z_score"),
        F.when(rounded_z >= min_z, "up")
        .when(rounded_z <= -min_z, "down")
        .alias("shift"),
    )


def rank_lexicon_hits(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent lexicon words per term and polarity, with their share of hits."""
    hits = (
        matches.select(F.explode("terms").alias("term"), hit_words().alias("hit_words"))
        .select("term", F.inline("hit_words"))
        .groupBy("term", "polarity", "word")
        .agg(F.count("*").alias("hits"))
        .withColumn("share", share_of_group("hits", "term", "polarity"))
    )
    top_words = top_per_group(
        hits, ["term", "polarity"], [F.desc("hits"), "word"], top_n
    )
    return top_words.select("term", "polarity", "place", "word", "hits", "share")


def detect_negative_spikes(
    results: DataFrame, min_tweets: int = 5, factor: int = 4
) -> DataFrame:
    """Find runs of hours in which a term's negative count exceeds `factor` times its trailing mean.

    `results` must include rows with no matched `terms`, because the earliest result overall starts
    a `BASELINE_HOURS` warm-up period in which no spikes are reported.
    """
    hour_no, count = F.col("hour_no"), F.col("count")
    window = Window.partitionBy("term").orderBy(hour_no)
    baseline_count = F.coalesce(
        F.sum(count).over(window.rangeBetween(-BASELINE_HOURS, -1)), F.lit(0)
    )
    term = F.explode_outer(F.when(is_negative(), F.col("terms"))).alias("term")
    term_hours = results.select(term, period_index("created_at", HOUR).alias("hour_no"))
    hourly = materialize(term_hours.groupBy("term", hour_no).count())
    spikes = (
        hourly.dropna(subset="term")
        .withColumn("recent", baseline_count)
        .filter(
            (count >= min_tweets) & (count * BASELINE_HOURS > factor * F.col("recent"))
        )
        .filter(hour_no >= hourly.select(F.min(hour_no)).scalar() + BASELINE_HOURS)
    )
    return (
        spikes.withColumn("episode", hour_no - F.row_number().over(window))
        .groupBy("term", "episode")
        .agg(
            period_start_from_index(F.min(hour_no), HOUR).alias("first_hour"),
            F.count("*").alias("n_hours"),
            F.sum(count).alias("negative"),
            F.max(count).alias("peak"),
        )
        .drop("episode")
    )


def write_author_sketches(matches: DataFrame, target_path: str) -> DataFrame:
    """Write one HyperLogLog sketch of author IDs per term, sentiment and UTC day."""
    (
        matches.withColumn("term", F.explode("terms"))
        .groupBy("term", "sentiment", utc_day("created_at").alias("tweet_day"))
        .agg(
            F.count("*").alias("tweets"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"),
        )
        .write.parquet(target_path)
    )
    return matches.sparkSession.read.schema(SKETCH_SCHEMA).parquet(target_path)


def estimate_reach(
    sketches: DataFrame, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Count tweets and estimate distinct authors over an inclusive date range, or over all days."""
    if date_range is not None:
        sketches = sketches.filter(F.col("tweet_day").between(*date_range))
    return sketches.groupBy("term", "sentiment").agg(
        F.sum("tweets").alias("tweets"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
    )


def archive_with_terms(tables: Tables) -> DataFrame:
    """Return the latest result for each tweet with its matched `terms` and no text columns.

    Only matching tweets are scored. Matching and scoring run before deduplication to avoid
    shuffling text.
    """
    tweets = filter_scorable(tables.read_spread("tweets"))
    matched = with_matched_terms(tweets, tables.track_terms, "text")
    matched = matched.withColumn("text", F.when(F.size("terms") > 0, F.col("text")))
    hit_counts = with_hits(
        with_keywords(matched, tables.word_lists, "text"), tables.word_lists
    )
    text_columns = ("text", "clean_text", "tweet_keywords", "tokens")
    return with_scores(get_latest_deliveries(hit_counts.drop(*text_columns)))


def archive_matches(tables: Tables) -> DataFrame:
    """Return the rows of `archive_with_terms` that match a tracked term."""
    return archive_with_terms(tables).filter(F.size("terms") > 0)


def track_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (tweet_id, term) matches across all deliveries and languages."""
    tables = Tables(spark, data_dir)
    matched = with_matched_terms(
        tables.read_spread("tweets"), tables.track_terms, "text"
    )
    return matched.select("tweet_id", F.explode("terms").alias("term")).distinct()


def term_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, sentiment and share of voice for each tracked keyword."""
    return aggregate_daily_sentiment(archive_matches(Tables(spark, data_dir)))


def term_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically significant changes in each keyword's daily positive share."""
    return detect_sentiment_shifts(term_daily_sentiment(spark, data_dir))


def term_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 positive and top 10 negative lexicon words for each tracked keyword."""
    return rank_lexicon_hits(archive_matches(Tables(spark, data_dir)))


def negative_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a keyword's negative tweet volume spikes above its recent baseline."""
    return detect_negative_spikes(archive_with_terms(Tables(spark, data_dir)))


def approx_term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per tracked keyword and sentiment, by day and overall."""
    matches = archive_matches(Tables(spark, data_dir))
    sketches = write_author_sketches(matches, new_output_path(spark, "reach"))
    daily = sketches.select(
        "term",
        "sentiment",
        F.col("tweet_day").cast("string").alias("period"),
        "tweets",
        F.hll_sketch_estimate("authors").alias("authors"),
    )
    return daily.unionByName(
        estimate_reach(sketches).withColumn("period", F.lit("all"))
    )
