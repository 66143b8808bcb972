"""Derive gold labels from annotator votes and evaluate word-list scoring against them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import floor_div
from moodline.functions.measures import (
    SENTIMENTS,
    is_positive,
    label,
    safe_divide,
    share_of_group,
)
from moodline.operators.pruning import apply_bloom_filter
from moodline.operators.results import get_latest_tweets
from moodline.operators.scoring import hit_words, score
from moodline.sources.tables import Tables
from moodline.sources.word_lists import POS

# Models train on tweets created before this timestamp and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 14, tzinfo=UTC)


def is_held_out(start: datetime = HOLDOUT_START) -> Column:
    return F.col("created_at") >= F.lit(start)


def gold_labels(votes: DataFrame) -> DataFrame:
    """Return each tweet's `gold` label by majority vote of distinct annotators, dropping ties."""
    margin = F.sum(F.when(is_positive("label"), 1).otherwise(-1))
    return (
        votes.filter(F.col("label").isin(*SENTIMENTS))
        .select("tweet_id", "annotator_id", "label")
        .distinct()
        .groupBy("tweet_id")
        .agg(margin.alias("margin"))
        .filter(F.col("margin") != 0)
        .select("tweet_id", label(F.col("margin") > 0).alias("gold"))
    )


def with_gold_labels(
    results: DataFrame, votes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the `gold` label onto rows keyed by `tweet_id`."""
    return results.join(gold_labels(votes), "tweet_id", how)


def labelled_results(tables: Tables) -> DataFrame:
    """Score the latest version of each tweet that has a `gold` label.

    A Bloom filter drops most unlabelled tweets before the shuffle, and none of them are scored.
    """
    votes = tables.read("tweet_labels")
    candidates = apply_bloom_filter(tables.read("tweets"), votes, "tweet_id")
    return score(
        with_gold_labels(get_latest_tweets(candidates), votes), tables.word_lists
    )


def confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Return the 2x2 matrix of gold versus predicted sentiment, with row and column shares."""
    classes = F.explode(F.lit(list(SENTIMENTS)))
    cells = (
        labelled.sparkSession.range(1)
        .select(classes.alias("gold"))
        .withColumn("sentiment", classes)
    )
    counts = labelled.groupBy("gold", "sentiment").agg(F.count("*").alias("tweets"))
    shares = {
        f"share_of_{axis}": share_of_group("tweets", axis)
        for axis in ("gold", "sentiment")
    }
    return (
        cells.join(counts, ["gold", "sentiment"], "left").fillna(0).withColumns(shares)
    )


def threshold_sweep(labelled: DataFrame) -> DataFrame:
    """Compute positive-class precision and recall at net score thresholds from -100% to 100%."""
    # Aggregate by the highest threshold each tweet meets, so only counts need to be exploded.
    scaled_net_hits = 100 * (F.col("positive_hits") - F.col("negative_hits"))
    max_threshold = floor_div(scaled_net_hits, F.col("n_tokens")).alias("highest")
    counts = (
        labelled.filter(F.col("n_tokens") > 0).groupBy(max_threshold, "gold").count()
    )

    predicted_pos = F.col("highest") >= F.col("threshold_pct")
    actual_pos = is_positive("gold")
    cells = {
        "true_pos": predicted_pos & actual_pos,
        "false_pos": predicted_pos & ~actual_pos,
        "false_neg": ~predicted_pos & actual_pos,
        "true_neg": ~predicted_pos & ~actual_pos,
    }
    thresholds = F.explode(F.sequence(F.lit(-100), F.lit(100))).alias("threshold_pct")
    confusion_counts = (
        counts.select("*", thresholds)
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in cells.items()
            )
        )
    )
    true_pos = F.col("true_pos")
    return (
        labelled.sparkSession.range(1)
        .select(thresholds)
        .join(confusion_counts, "threshold_pct", "left")
        .fillna(0)
        .withColumn(
            "pos_precision", safe_divide(true_pos, true_pos + F.col("false_pos"))
        )
        .withColumn("pos_recall", safe_divide(true_pos, true_pos + F.col("false_neg")))
    )


def entry_precision(labelled: DataFrame) -> DataFrame:
    """Compute how often each matched word-list entry's polarity agrees with the gold label.

    An entry is `misleading` if its agreement is more than two standard deviations below chance.
    """
    n_tweets = F.col("tweets")
    n_agreeing = F.col("agreeing")
    matches_gold = (F.col("polarity") == POS) == is_positive("gold")
    distinct_hits = {
        name: F.array_distinct(name) for name in ("positive_words", "negative_words")
    }
    return (
        labelled.withColumns(distinct_hits)
        .select("gold", F.inline(hit_words()))
        .groupBy("polarity", "word")
        .agg(F.count("*").alias("tweets"), F.count_if(matches_gold).alias("agreeing"))
        .withColumn("agreement", safe_divide(n_agreeing, n_tweets))
        .withColumn("misleading", n_tweets - 2 * n_agreeing > 2 * F.sqrt(n_tweets))
    )


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of word-list labels against gold labels."""
    return confusion_matrix(labelled_results(Tables(spark, data_dir)))


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how precision and recall vary with the score margin required for a positive label."""
    return threshold_sweep(labelled_results(Tables(spark, data_dir)))


def lexicon_entry_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each word-list entry against the gold labels to find misleading entries."""
    return entry_precision(labelled_results(Tables(spark, data_dir)))
