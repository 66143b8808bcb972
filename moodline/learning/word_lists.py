"""Learn word lists from gold labels, or expand existing lists using unlabelled tweets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.files import SharedPath
from moodline.functions.measures import is_negative, is_positive
from moodline.functions.text import words
from moodline.learning.gold import HOLDOUT_START, is_held_out, with_gold_labels
from moodline.operators.joins import SkewJoiner, fits_broadcast, lookup
from moodline.operators.picking import top_per_group
from moodline.operators.results import get_latest_tweets
from moodline.operators.scoring import with_keywords
from moodline.sources.tables import Tables
from moodline.sources.word_lists import NEG, POS, WordLists
from moodline.workspace import (
    IterationMaterializer,
    cached,
    materialize,
    new_output_path,
)

# Smoothing pseudocount per word and class, which shrinks the log odds of rare words towards zero.
PSEUDO_EXAMPLES = 2


def learn_word_lists(
    examples: DataFrame, top_n: int = 500, min_log_odds: float = 0.7
) -> DataFrame:
    """Select up to `top_n` words per polarity from rows with `tweet_keywords` and `gold`.

    Scoring weights all hits equally, so a word's absolute log odds must exceed `min_log_odds`.
    Its `weight` increases with both the absolute log odds and the number of examples.
    """
    counts = materialize(
        examples.select("tweet_keywords", "gold")
        .distinct()
        .withColumn("word", F.explode(F.array_distinct(words("tweet_keywords"))))
        .groupBy("word")
        .agg(
            F.count_if(is_positive("gold")).alias("p"),
            F.count_if(is_negative("gold")).alias("n"),
        )
    )
    n_pos, n_neg = F.col("p"), F.col("n")
    total_pos, total_neg = counts.select(F.sum(n_pos), F.sum(n_neg)).first()
    if not (total_pos and total_neg):
        counts = counts.limit(0)
        total_pos = 1
        total_neg = 1
    mean_total = (total_pos + total_neg) / 2
    balanced_pos = n_pos * (mean_total / total_pos)
    balanced_neg = n_neg * (mean_total / total_neg)
    log_odds = F.log(
        (balanced_pos + PSEUDO_EXAMPLES) / (balanced_neg + PSEUDO_EXAMPLES)
    )
    candidates = counts.select(
        "word",
        F.when(log_odds > 0, POS).otherwise(NEG).alias("polarity"),
        ((F.abs(log_odds) - min_log_odds) * F.sqrt(n_pos + n_neg)).alias("weight"),
    ).filter(F.col("weight") > 0)
    return top_per_group(
        candidates, ["polarity"], [F.desc("weight"), "word"], top_n
    ).drop("place")


def write_list_files(entries: DataFrame, output_dir: str) -> None:
    """Write the small output of `learn_word_lists` to `pos.txt` and `neg.txt`, top weight first."""
    rows = sorted(entries.collect(), key=lambda row: (-row.weight, row.word))
    for polarity in (POS, NEG):
        content = "".join(f"{row.word}\n" for row in rows if row.polarity == polarity)
        SharedPath(entries.sparkSession, f"{output_dir}/{polarity}.txt").create_text(
            content
        )


def propagate_polarity(
    tweets: DataFrame, word_lists: WordLists, iterations: int = 10
) -> DataFrame:
    """Assign each non-seed word a `positivity` from 0 to 1 by label propagation.

    Seeds are words in exactly one list and are fixed at 1 or 0; other words start at 0.5. Each
    iteration averages over each tweet's distinct words, then over each non-seed word's `tweets`.
    """
    seeds = word_lists.polar_words().filter(F.col("in_pos") != F.col("in_neg"))
    seeds = materialize(
        seeds.select("word", F.col("in_pos").cast("double").alias("seed"))
    )
    distinct_words = F.array_distinct(words("tweet_keywords"))
    tokens = tweets.select("tweet_id", F.explode(distinct_words).alias("word"))
    # Partition the pairs once. As long as the scores are broadcast, only word totals are shuffled.
    pairs = (
        lookup(tokens, seeds, "word")
        .repartition("tweet_id")
        .sortWithinPartitions("tweet_id")
    )
    positivity = F.coalesce("seed", "positivity")
    tweet_mean = F.avg(positivity).over(Window.partitionBy("tweet_id"))
    with cached(pairs):
        joiner = SkewJoiner(pairs, "word")
        materializer = IterationMaterializer()
        scored_pairs = pairs.withColumn("positivity", F.lit(0.5))
        for _ in range(iterations):
            scores = materializer.materialize(
                scored_pairs.withColumn("tweet_mean", tweet_mean)
                .filter(F.col("seed").isNull())
                .groupBy("word")
                .agg(
                    F.count("*").alias("tweets"),
                    F.avg("tweet_mean").alias("positivity"),
                )
            )
            scored_pairs = joiner.join(
                scores.drop("tweets"), "left", fits_broadcast(scores)
            )
    return scores


def learned_word_lists(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Learn positive and negative lists from gold labels and save them in the analyzer's format."""
    tables = Tables(spark, data_dir)
    training = get_latest_tweets(tables.read("tweets")).filter(
        ~is_held_out(holdout_start)
    )
    examples = with_keywords(
        with_gold_labels(training, tables.read("tweet_labels")), tables.stop_list
    )
    entries = learn_word_lists(examples)
    write_list_files(entries, new_output_path(spark, "learned-lists"))
    return entries


def word_polarity_propagation(
    spark: SparkSession, data_dir: str, min_tweets: int = 5
) -> DataFrame:
    """Propagate polarity from listed to unlisted words through co-occurrence in tweets."""
    tables = Tables(spark, data_dir)
    word_lists = tables.word_lists
    tweets = with_keywords(get_latest_tweets(tables.read("tweets")), word_lists)
    return propagate_polarity(tweets, word_lists).filter(F.col("tweets") >= min_tweets)
