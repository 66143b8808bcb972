"""Use gold labels to detect negation cues: words that flip the polarity of the following word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.measures import is_positive, safe_divide
from moodline.functions.text import words
from moodline.learning.gold import labelled_results
from moodline.operators.joins import lookup
from moodline.operators.scoring import with_keywords
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.workspace import materialize


def find_negation_cues(
    labelled: DataFrame, word_lists: WordLists, min_count: int = 5
) -> DataFrame:
    """Count how often each word directly precedes a word-list match `contrary` to the gold label.

    `lift` is the cue's contrary share divided by the overall share. `stopped` flags cues that are
    removed before scoring and are therefore unavailable to any keyword-based rule.
    """
    unambiguous_words = materialize(word_lists.polar_words().filter("in_pos != in_neg"))
    bigrams = (
        labelled.select("gold", words("clean_text").alias("runs"))
        .select("*", F.posexplode("runs").alias("index", "word"))
        .filter(F.col("index") > 0)
        .select("gold", "word", F.get("runs", F.col("index") - 1).alias("cue"))
    )
    is_contrary = F.col("in_pos") != is_positive("gold")
    cues = materialize(
        lookup(bigrams, unambiguous_words, "word", "inner")
        .groupBy("cue")
        .agg(F.count("*").alias("uses"), F.count_if(is_contrary).alias("contrary"))
    )
    contrary_share = safe_divide("contrary", "uses")
    baseline_share = cues.select(safe_divide(F.sum("contrary"), F.sum("uses"))).scalar()
    return with_keywords(
        cues.filter(F.col("uses") >= min_count), word_lists, "cue"
    ).select(
        *cues.columns,
        contrary_share.alias("contrary_share"),
        safe_divide(contrary_share, baseline_share).alias("lift"),
        (F.col("tweet_keywords") == "").alias("stopped"),
    )


def negation_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negation cues and flag those that are removed as stop words."""
    tables = Tables(spark, data_dir)
    originals = labelled_results(tables).filter(F.col("retweet_of_id").isNull())
    return find_negation_cues(originals, tables.word_lists)
