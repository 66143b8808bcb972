"""Word list maintenance reports: contents, impact on labels and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import value_counts
from moodline.functions.clock import utc_day
from moodline.functions.measures import (
    is_negative,
    is_positive,
    safe_divide,
    share_of_group,
)
from moodline.functions.text import (
    DOC_COUNT_TOKEN,
    separate_words,
    words_with_doc_count_token,
)
from moodline.operators.list_edits import get_changed_entries
from moodline.operators.scoring import (
    hit_words,
    score,
    with_hits,
    with_keywords,
    with_scores,
)
from moodline.operators.token_table import TokenTable
from moodline.plans.archive import archive_results, archive_scores
from moodline.sources.tables import Tables
from moodline.sources.word_lists import NEG, POS, WordLists
from moodline.workspace import materialize

_HIT_COLUMNS = ("positive_hits", "negative_hits")


def get_distinct_entries(word_lists: WordLists) -> DataFrame:
    """Return each list's distinct entries with their first line number and occurrence count."""
    return word_lists.entries.groupBy("polarity", "word").agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("n_lines")
    )


def audit_entries(results: DataFrame, word_lists: WordLists) -> DataFrame:
    """Classify each positive and negative entry, and count its hits and matching tweets."""
    usage = (
        results.select(F.inline(value_counts(hit_words(), "entry", "hits")))
        .groupBy("entry.polarity", "entry.word")
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("tweets"))
    )
    polarities = F.array_compact(
        F.array(F.when(F.col("in_pos"), POS), F.when(F.col("in_neg"), NEG))
    )
    verdict = (
        F.when(~F.col("word").rlike(r"\A[a-z]+\z"), "not_plain")
        .when(F.col("tweet_keywords") == "", "stopped")
        .when(F.col("in_pos") & F.col("in_neg"), "conflict")
        .when(F.col("hits") == 0, "unused")
        .otherwise("active")
    )
    return (
        with_keywords(word_lists.polar_words(), word_lists, "word")
        .withColumn("polarity", F.explode(polarities))
        .join(usage, ["polarity", "word"], "left")
        .fillna(0, ["hits", "tweets"])
        .select("polarity", "word", verdict.alias("verdict"), "hits", "tweets")
    )


def compare_without_stop_list(results: DataFrame, word_lists: WordLists) -> DataFrame:
    """Cross-tabulate labels with and without stop word removal, and sum the hits it removes."""
    baseline = F.struct("sentiment", *_HIT_COLUMNS).alias("stopped")
    rescored = with_scores(
        with_hits(results.select("clean_text", baseline), word_lists, "clean_text")
    )
    losses = (
        F.sum(F.col(c) - F.col("stopped")[c]).alias(f"{c}_lost") for c in _HIT_COLUMNS
    )
    grouped = rescored.groupBy(
        "stopped.sentiment", F.col("sentiment").alias("sentiment_unstopped")
    )
    return grouped.agg(F.count("*").alias("tweets"), *losses)


def compare_with_separated_words(
    results: DataFrame, word_lists: WordLists
) -> DataFrame:
    """Cross-tabulate labels with and without splitting words on punctuation and line breaks.

    Cleaning strips punctuation without adding a space, so 'good,bad' becomes one unmatched token.
    """
    baseline = F.struct("sentiment", *_HIT_COLUMNS).alias("glued")
    texts = results.select(baseline, separate_words("tweet_text").alias("tweet_text"))
    rescored = score(texts, word_lists)
    gains = (
        F.sum(F.col(c) - F.col("glued")[c]).alias(f"{c}_gained") for c in _HIT_COLUMNS
    )
    grouped = rescored.groupBy(
        "glued.sentiment", F.col("sentiment").alias("sentiment_separated")
    )
    return grouped.agg(F.count("*").alias("tweets"), *gains)


def measure_edit_impact(
    results: DataFrame, word_lists: WordLists, edits: DataFrame
) -> DataFrame:
    """Count the tweets each added or removed entry matches and the labels it flips in isolation."""
    changes = materialize(get_changed_entries(word_lists, edits))
    entry_keys = ["polarity", "word", "listed"]
    occurrences = F.size("tokens") - F.size(F.array_remove("tokens", F.col("word")))
    increases_net_hits = F.col("listed") == (F.col("polarity") == POS)
    delta = F.when(increases_net_hits, occurrences).otherwise(-occurrences)
    is_positive_after_edit = (
        F.col("positive_hits") - F.col("negative_hits") + delta >= 0
    )
    impact = (
        TokenTable.load(changes, "word")
        .attach(results, F.col("tokens"), "changes")
        .select("tokens", "sentiment", *_HIT_COLUMNS, F.inline("changes"))
        .groupBy(*entry_keys)
        .agg(
            F.count("*").alias("tweets"),
            F.count_if(is_positive_after_edit != is_positive()).alias("labels_turned"),
        )
    )
    edit_kind = F.when(F.col("listed"), "add").otherwise("remove").alias("edit_kind")
    all_changes = changes.join(impact, entry_keys, "left").fillna(0)
    return all_changes.select("polarity", "word", edit_kind, "tweets", "labels_turned")


def summarize_daily_label_evidence(scores: DataFrame) -> DataFrame:
    """Count labels decided by a majority of hits versus assigned by default, per UTC day."""
    positive_hits = F.col("positive_hits")
    negative_hits = F.col("negative_hits")
    evidence = (
        F.when(F.col("n_tokens") == 0, "no_tokens")
        .when(positive_hits + negative_hits == 0, "no_hits")
        .when(positive_hits == negative_hits, "tie")
        .when(positive_hits > negative_hits, "more_positive")
        .otherwise("more_negative")
    )
    day = utc_day("created_at").alias("tweet_day")
    return (
        scores.groupBy(day, evidence.alias("evidence"), "sentiment")
        .agg(F.count("*").alias("tweets"))
        .withColumn("share", share_of_group("tweets", "tweet_day"))
    )


def count_words(results: DataFrame) -> DataFrame:
    """Return each keyword's occurrences, tweet counts by sentiment and share of all tweets."""
    per_tweet = value_counts(
        words_with_doc_count_token("tweet_keywords"), "word", "occurrences"
    )
    counts = materialize(
        results.select("sentiment", F.inline(per_tweet))
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_if(is_positive()).alias("positive_tweets"),
            F.count_if(is_negative()).alias("negative_tweets"),
        )
    )
    total_tweets = (
        counts.filter(F.col("word") == DOC_COUNT_TOKEN).select("occurrences").scalar()
    )
    share = safe_divide(
        F.col("positive_tweets") + F.col("negative_tweets"), total_tweets
    )
    return counts.filter(F.col("word") != DOC_COUNT_TOKEN).withColumn(
        "tweet_share", share
    )


def suggest_entries(
    results: DataFrame, word_lists: WordLists, min_tweets: int = 5
) -> DataFrame:
    """Return unlisted words with their odds ratio in positive vs. negative tweets, ignoring ties."""
    net_hits = F.col("positive_hits") - F.col("negative_hits")
    distinct_words = F.array_distinct(words_with_doc_count_token("tweet_keywords"))
    counts = materialize(
        results.filter(net_hits != 0)
        .withColumn("word", F.explode(distinct_words))
        .groupBy("word")
        .agg(
            F.count_if(net_hits > 0).alias("positive_tweets"),
            F.count_if(net_hits < 0).alias("negative_tweets"),
        )
    )
    pos = F.col("positive_tweets")
    neg = F.col("negative_tweets")
    totals = counts.filter(F.col("word") == DOC_COUNT_TOKEN).select(pos, neg).first()
    total_pos, total_neg = totals or (0, 0)
    odds_ratio = ((pos + 0.5) / (total_pos - pos + 0.5)) / (
        (neg + 0.5) / (total_neg - neg + 0.5)
    )
    # Cast to decimal because the product of two counts can overflow a 64-bit integer.
    skews_positive = (
        pos.cast("decimal(19)") * total_neg >= neg.cast("decimal(19)") * total_pos
    )
    return (
        counts.filter((F.col("word") != DOC_COUNT_TOKEN) & (pos + neg >= min_tweets))
        .join(word_lists.words(POS, NEG), "word", "left_anti")
        .withColumn("odds_ratio", odds_ratio)
        .withColumn("suggested", F.when(skews_positive, POS).otherwise(NEG))
    )


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three word lists, failing if one is empty, and return their distinct entries."""
    return get_distinct_entries(Tables(spark, data_dir).word_lists)


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unmatchable, conflicting and unused list entries, and count the hits of the rest."""
    tables = Tables(spark, data_dir)
    return audit_entries(archive_results(tables), tables.word_lists)


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many labels the stop list flips, since it also removes some sentiment words."""
    tables = Tables(spark, data_dir)
    return compare_without_stop_list(archive_results(tables), tables.word_lists)


def word_boundary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hits lost and labels flipped because cleaning concatenates adjacent words."""
    tables = Tables(spark, data_dir)
    return compare_with_separated_words(archive_results(tables), tables.word_lists)


def lexicon_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each word list edit would affect the labels, before rescoring."""
    tables = Tables(spark, data_dir)
    edits = tables.read("lexicon_edits")
    return measure_edit_impact(archive_results(tables), tables.word_lists, edits)


def label_evidence_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate labels decided by word list hits from ties and texts without hits."""
    return summarize_daily_label_evidence(archive_scores(Tables(spark, data_dir)))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after stop word removal, for word clouds and stop list maintenance."""
    return count_words(archive_results(Tables(spark, data_dir)))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new list entries: unlisted words that are associated with one sentiment."""
    tables = Tables(spark, data_dir)
    return suggest_entries(archive_results(tables), tables.word_lists)
