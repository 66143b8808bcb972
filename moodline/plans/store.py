"""Backfill the sentiment table from the archive, look up results by ID, and rescore them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.list_edits import apply_edits
from moodline.operators.results import compute_latest_results
from moodline.operators.scoring import (
    SCORE_COLUMNS,
    with_hits,
    with_keywords,
    with_scores,
)
from moodline.sources.tables import Tables, require_columns
from moodline.sources.word_lists import WordLists
from moodline.storage.sentiment import SentimentTable
from moodline.workspace import materialize, new_output_path

ARCHIVE_COLUMNS = ("tweet_id", "received_at", "lang", "text")


def backfill(
    spark: SparkSession, archive_path: str, word_lists: WordLists, target_path: str
) -> SentimentTable:
    """Score the Parquet archive and upsert the results into the sentiment table at `target_path`.

    The load is atomic and idempotent. It never overwrites a result from the live stream.
    """
    tweets = spark.read.parquet(archive_path)
    require_columns(tweets, ARCHIVE_COLUMNS, f"the archive {archive_path}")
    table = SentimentTable(spark, target_path)
    table.upsert_archived(
        compute_latest_results(tweets.select(*ARCHIVE_COLUMNS), word_lists)
    )
    return table


def rescore(
    table: SentimentTable, word_lists: WordLists, same_stop_list: bool = False
) -> DataFrame:
    """Rescore the table with updated word lists and return the changed rows.

    With `same_stop_list`, the stored keywords are reused, which saves most of the work. Only changed
    rows are upserted. They keep their version so that a later delivery still takes precedence.
    """
    stored = table.read()
    outcome = F.struct("tweet_keywords", "positive_hits", "negative_hits")
    previous = stored.withColumns(
        {"old_outcome": outcome, "old_sentiment": F.col("sentiment")}
    )
    cleaned = previous if same_stop_list else with_keywords(previous, word_lists)
    updates = with_scores(with_hits(cleaned, word_lists)).filter(
        outcome != F.col("old_outcome")
    )
    changed = materialize(updates.select(*stored.columns, "old_sentiment"))
    table.upsert(changed, unique=True)
    return changed


def revise_lists(
    word_lists: WordLists, edits: DataFrame, target_path: str
) -> WordLists:
    """Apply all edits and write the revised word lists as a new Parquet table at `target_path`."""
    apply_edits(word_lists, edits).write.parquet(target_path)
    return WordLists.load(edits.sparkSession, target_path)


def open_backfilled_table(
    tables: Tables, target_path: str | None = None
) -> SentimentTable:
    """Open the sentiment table at `target_path` (a new path by default), backfilling it if empty."""
    table = SentimentTable(
        tables.spark, target_path or new_output_path(tables.spark, "sentiment")
    )
    if not table.segments():
        backfill(tables.spark, tables.path("tweets"), tables.word_lists, table.path)
    return table


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyed sentiment table from the full archive and return its results."""
    return open_backfilled_table(Tables(spark, data_dir)).results()


def store_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored result for each hand-labelled tweet, flagging IDs that are not found."""
    tables = Tables(spark, data_dir)
    return open_backfilled_table(tables).lookup(tables.read("tweet_labels"))


def rescore_after_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lexicon edits, rescore the sentiment table and return the affected tweets."""
    tables = Tables(spark, data_dir)
    edits = tables.read("lexicon_edits")
    revised_lists = revise_lists(
        tables.word_lists, edits, new_output_path(spark, "word-lists")
    )
    changed = rescore(open_backfilled_table(tables), revised_lists, same_stop_list=True)
    return changed.select("tweet_id", "old_sentiment", *SCORE_COLUMNS)
