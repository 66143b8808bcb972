"""Suggest keywords for the producer based on co-occurrence with tracked terms in the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.text import WORD_CHARACTERS
from moodline.operators.joins import lookup
from moodline.operators.statuses import statuses
from moodline.operators.tracking import with_matched_terms
from moodline.sources.tables import Tables
from moodline.sources.track_terms import TrackTerms
from moodline.workspace import materialize


def suggest_terms(
    feed: DataFrame, terms: TrackTerms, min_support: int = 5, min_lift: int = 3
) -> DataFrame:
    """Find words that co-occur with a tracked term in at least `min_support` distinct texts.

    `lift` is the ratio of observed to expected co-occurrences and must be at least `min_lift`.
    `extra_lines` is how many more lines would be published if the word were also tracked.
    """
    tokens = F.regexp_extract_all("tweet_text", F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    words = F.array_distinct(F.transform(tokens, lambda token: F.lower(token))).alias(
        "words"
    )
    distinct_texts = (
        statuses(feed, "raw_line")
        .groupBy("tweet_text")
        .agg(F.count("*").alias("lines"))
    )
    texts = materialize(
        with_matched_terms(distinct_texts, terms).select("terms", words, "lines")
    )

    untracked_lines = F.sum(F.when(F.size("terms") == 0, F.col("lines")))
    by_word = (
        texts.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(F.count("*").alias("word_texts"), untracked_lines.alias("extra_lines"))
        .filter((F.col("word_texts") >= min_support) & (F.col("extra_lines") > 0))
    )
    matches = texts.withColumn("term", F.explode("terms"))
    by_term = matches.groupBy("term").agg(F.count("*").alias("term_texts"))
    cooccurrences = materialize(
        matches.withColumn("word", F.explode("words"))
        .groupBy("term", "word")
        .agg(F.count("*").alias("shared_texts"))
        .filter(F.col("shared_texts") >= min_support)
        .join(by_word, "word")
    )
    # Use decimals: products can overflow 64 bits, and rounding must not drop a lift of `min_lift`.
    numerator = (
        F.col("shared_texts").cast("decimal(18)") * texts.select(F.count("*")).scalar()
    )
    denominator = F.col("term_texts").cast("decimal(18)") * F.col("word_texts")
    lift = (numerator.cast("double") / denominator).alias("lift")
    return (
        lookup(cooccurrences, materialize(by_term), "term", "inner")
        .filter(numerator >= min_lift * denominator)
        .select(
            "term",
            "word",
            "term_texts",
            "word_texts",
            "shared_texts",
            lift,
            "extra_lines",
        )
    )


def track_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words that co-occur with a tracked keyword, with the traffic that each would add."""
    tables = Tables(spark, data_dir)
    return suggest_terms(tables.read_spread("feed_lines"), tables.track_terms)
