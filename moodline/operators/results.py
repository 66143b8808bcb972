"""Compute the current result of each archived tweet by scoring its latest English delivery.

Both variants return the same rows with a single shuffle, but differ in which columns they shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.picking import get_latest_deliveries
from moodline.operators.scoring import (
    COUNT_COLUMNS,
    filter_scorable,
    score,
    with_hits,
    with_keywords,
    with_scores,
)
from moodline.sources.word_lists import WordLists


def get_latest_tweets(tweets: DataFrame) -> DataFrame:
    """Return the latest scorable delivery of each tweet, with `text` renamed to `tweet_text`."""
    return get_latest_deliveries(filter_scorable(tweets)).withColumnRenamed(
        "text", "tweet_text"
    )


def compute_latest_results(tweets: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return results with text and words. Deduplicating first avoids shuffling derived columns."""
    return score(get_latest_tweets(tweets), word_lists)


def compute_latest_scores(
    tweets: DataFrame, word_lists: WordLists, predicate: Column | None = None
) -> DataFrame:
    """Return results without text. Hits are counted first, so three counts are shuffled instead.

    `predicate` filters results on the archive's non-text columns. Deliveries that fail it are not
    scored, but are kept through deduplication because they still supersede earlier deliveries.
    """
    english = filter_scorable(tweets)
    if predicate is not None:
        english = english.withColumn("text", F.when(predicate, F.col("text")))
    counted = with_hits(with_keywords(english, word_lists, "text"), word_lists)
    metadata_columns = [name for name in tweets.columns if name != "text"]
    scores = with_scores(
        get_latest_deliveries(counted.select(*metadata_columns, *COUNT_COLUMNS))
    )
    return scores if predicate is None else scores.filter(predicate)
