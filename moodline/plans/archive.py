"""Batch scoring of the tweet archive or any other table with a text column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.text import words
from moodline.operators.results import compute_latest_results, compute_latest_scores
from moodline.operators.scoring import (
    RESULT_COLUMNS,
    SCORE_COLUMNS,
    filter_scorable,
    score,
    with_keywords,
)
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists

# The word lists for the vocabulary of the `documents` table.
DOCUMENT_POSITIVE = ("thor", "ed", "ing", "work", "ble", "tion")
DOCUMENT_NEGATIVE = ("er", "ntble", "hehely", "en", "st", "a")
DOCUMENT_STOP = tuple("the of and is by on in it that this with co co.".split())


def archive_results(tables: Tables) -> DataFrame:
    """Return each archived tweet's latest result, with its text, words and archive columns."""
    return compute_latest_results(tables.read("tweets"), tables.word_lists)


def archive_scores(tables: Tables, predicate: Column | None = None) -> DataFrame:
    """Return the `archive_results` rows matching `predicate`, omitting text to reduce cost."""
    return compute_latest_scores(
        tables.read_spread("tweets"), tables.word_lists, predicate
    )


def score_texts(
    df: DataFrame,
    word_lists: WordLists,
    id_column: str,
    text_column: str,
    lang_column: str,
) -> DataFrame:
    """Return the id, token count, scores and sentiment for English texts of any length."""
    scored = score(
        filter_scorable(df, text_column, lang_column), word_lists, text_column
    )
    return scored.select(id_column, "n_tokens", *SCORE_COLUMNS)


def score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every English delivery in the archive by its positive and negative word ratios."""
    tables = Tables(spark, data_dir)
    english = filter_scorable(tables.read_spread("tweets")).withColumnRenamed(
        "text", "tweet_text"
    )
    return score(english, tables.word_lists).select(*RESULT_COLUMNS)


def text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English delivery's normalized text before and after stop word removal."""
    tables = Tables(spark, data_dir)
    removed_count = F.size(words("clean_text")) - F.size(words("tweet_keywords"))
    return with_keywords(
        filter_scorable(tables.read_spread("tweets")), tables.stop_list, "text"
    ).select(
        "tweet_id",
        "received_at",
        "clean_text",
        "tweet_keywords",
        removed_count.cast("long").alias("removed_words"),
    )


def lexicon_match_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each tweet's label with its token counts and word list matches."""
    empty_tokens = F.col("n_tokens") - F.size(F.array_remove("tokens", ""))
    return archive_results(Tables(spark, data_dir)).select(
        "tweet_id",
        "n_tokens",
        empty_tokens.alias("empty_tokens"),
        "positive_hits",
        "negative_hits",
        "positive_words",
        "negative_words",
    )


def score_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the long texts in `documents` using that table's own word lists."""
    word_lists = WordLists.from_words(
        spark, DOCUMENT_POSITIVE, DOCUMENT_NEGATIVE, DOCUMENT_STOP
    )
    documents = Tables(spark, data_dir).read_spread("documents")
    return score_texts(documents, word_lists, "doc_id", "text", "lang")
