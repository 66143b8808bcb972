"""Streaming jobs that apply updates and deletions to the sentiment table and its hourly summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import utc_hour
from moodline.operators.picking import last_per_key
from moodline.operators.scoring import COUNT_COLUMNS, RESULT_COLUMNS, score
from moodline.operators.statuses import (
    DELETION_NOTICE,
    accepted,
    is_accepted,
    parse_statuses,
)
from moodline.plans.store import open_backfilled_table
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable
from moodline.storage.manifest import Batch
from moodline.storage.sentiment import SentimentTable
from moodline.streaming.job import LiveTable
from moodline.workspace import cached


class FeedTableSync(LiveTable):
    """Applies the feed's English statuses and its deletion notices to a sentiment table.

    A deletion is stored as a tombstone that overrides every result, so the tweet cannot reappear.
    """

    source = "feed_lines"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        word_lists: WordLists,
        table: SentimentTable,
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.table = table

    @classmethod
    def open(cls, tables: Tables, folder: str) -> FeedTableSync:
        table = open_backfilled_table(tables, f"{folder}/table")
        return cls(tables.spark, folder, tables.word_lists, table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        def build_change_record(tweet_id: Column, text: Column) -> Column:
            return F.struct(tweet_id.alias("tweet_id"), text.alias("tweet_text"))

        status = build_change_record(
            F.when(is_accepted(), F.col("tweet_id")), F.col("tweet_text")
        )
        deletion = build_change_record(
            F.col("json.delete.status.id"), F.lit(None).cast("string")
        )
        return (
            parse_statuses(stream, "raw_line", DELETION_NOTICE)
            .select(
                F.col("line_no").alias("msg_offset"),
                F.inline(F.array(status, deletion)),
            )
            .dropna(subset="tweet_id")
            .withColumn("deleted", F.col("tweet_text").isNull())
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.upsert_live(score(batch_df, self.lists), batch, order=["msg_offset"])

    def read(self) -> DataFrame:
        return self.table.results()


class HourlySummary(LiveTable):
    """Maintains a sentiment table and its counts by hour of arrival.

    Each batch adds its results to the counts and retracts the results that they replace.
    """

    def __init__(self, spark: SparkSession, folder: str, word_lists: WordLists):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.table = SentimentTable(spark, f"{folder}/table")
        self.summary = AggregateTable(
            spark,
            f"{folder}/summary",
            """hour_start timestamp, sentiment string,
            tweets bigint, positive_hits bigint, negative_hits bigint""",
            ["hour_start", "sentiment"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(*ARRIVAL_ORDER, "tweet_id", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        latest_df = score(
            last_per_key(batch_df, ["tweet_id"], ARRIVAL_ORDER), self.lists
        )
        with cached(
            latest_df.select(*ARRIVAL_ORDER, *RESULT_COLUMNS, *COUNT_COLUMNS)
        ) as updates_df:
            existing_df = self.table.read_matching(updates_df, "tweet_id")
            self.summary.append(_compute_summary_deltas(updates_df, existing_df), batch)
            self.table.upsert_live(updates_df, batch)

    def read(self) -> DataFrame:
        return self.summary.read().filter(F.col("tweets") > 0)


def _compute_summary_deltas(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    def to_signed_deltas(df: DataFrame, alias: str, sign: int) -> DataFrame:
        delta = F.struct(
            utc_hour("arrived_at").alias("hour_start"),
            "sentiment",
            F.lit(sign).alias("tweets"),
            (sign * F.col("positive_hits")).alias("positive_hits"),
            (sign * F.col("negative_hits")).alias("negative_hits"),
        )
        arrival_order = F.struct(*ARRIVAL_ORDER).alias(f"{alias}_at")
        return df.select("tweet_id", arrival_order, delta.alias(alias))

    return (
        to_signed_deltas(updates_df, "new", 1)
        .join(to_signed_deltas(existing_df, "old", -1), "tweet_id", "left")
        .filter(F.col("old").isNull() | (F.col("new_at") > F.col("old_at")))
        .select(F.inline(F.array("new", "old")))
        .dropna(subset="tweets")
    )


def store_apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the backfilled table, treating deletions as permanent."""
    return FeedTableSync.replay(Tables(spark, data_dir))


def hourly_summary_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep an hourly dashboard table in sync with the upserted sentiment table."""
    return HourlySummary.replay(Tables(spark, data_dir))
