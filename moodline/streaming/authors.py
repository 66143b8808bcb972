"""Streaming jobs that track sentiment per author."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import MICROS, MINUTE, period_index
from moodline.functions.measures import is_negative
from moodline.operators.runs import number_rows, number_runs
from moodline.operators.scoring import filter_scorable
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import UpsertTable
from moodline.storage.segments import SegmentedTable, PendingWrite
from moodline.streaming.held_batch import CachedBatch, fail_out_of_order
from moodline.streaming.new_tweets import DeduplicatedTweetsJob

_DELIVERY_COLUMNS = ("tweet_id", "received_at", "user_id", "lang", "text")
_SESSION_BOUNDARY_TYPE = (
    "struct<created_at: timestamp, tweet_id: bigint, sentiment: string>"
)


class AuthorSessions(DeduplicatedTweetsJob):
    """Sessionizes tweets by author. Late tweets are always counted and may merge two sessions."""

    decisive = ("user_id", "created_at", "sentiment")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lists: WordLists,
        gap_seconds: int = 30 * MINUTE,
    ):
        super().__init__(spark, folder, lists)
        self.gap_seconds = gap_seconds
        # Cluster sessions by end time, since each batch reads only recent sessions.
        schema = f"""
            last_micros bigint, user_id bigint, first_at timestamp,
            first {_SESSION_BOUNDARY_TYPE}, last {_SESSION_BOUNDARY_TYPE}, tweets bigint, negative bigint"""
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", schema, ["user_id", "first_at"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_scorable(stream).select(*_DELIVERY_COLUMNS, "created_at")

    def lookup_keys(self) -> dict[str, Column]:
        return {"user_id": F.col("user_id"), "created": F.unix_micros("created_at")}

    def changes(self, tweets: DataFrame, batch: CachedBatch) -> list[PendingWrite]:
        # Tweets in the same gap-sized period always share a session. Pre-aggregating them leaves
        # at most one row per author and period, regardless of tweet volume.
        boundary = F.struct("created_at", "tweet_id", "sentiment")
        period = period_index("created_at", self.gap_seconds).alias("period")
        partials = tweets.groupBy("user_id", period).agg(
            F.min(boundary).alias("first"),
            F.max(boundary).alias("last"),
            F.count("*").alias("tweets"),
            F.count_if(is_negative()).alias("negative"),
        )
        # Prune sessions that ended more than one gap before the batch's earliest tweet.
        min_created, max_created = batch.bounds("created")
        cutoff = min_created - self.gap_seconds * MICROS
        is_recent = F.col("last_micros") >= cutoff
        stored = self.sessions.read_matching(
            batch.values("user_id"), "user_id", is_recent, cutoff
        )
        intervals = batch.together(
            partials.unionByName(stored, allowMissingColumns=True)
        )
        # If a stored session now starts earlier, write a tombstone for its old key.
        keys = F.array_union(F.array("first.created_at"), "stored_keys")
        changed = self._join_up(intervals).withColumn("first_at", F.explode(keys))
        derived = {
            "last_micros": F.unix_micros("last.created_at"),
            "deleted": F.col("first_at") != F.col("first.created_at"),
        }
        until = max(max_created, self.sessions.latest() or max_created)
        return [
            PendingWrite(
                self.sessions, changed.withColumns(derived), merged=True, until=until
            )
        ]

    def read(self) -> DataFrame:
        return self.sessions.read().select(
            "user_id",
            "first_at",
            F.col("last.created_at").alias("last_at"),
            "tweets",
            "negative",
            F.col("first.sentiment").alias("first_sentiment"),
            F.col("last.sentiment").alias("last_sentiment"),
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge partial and stored sessions at most one gap apart; return those with new tweets."""
        user_window = Window.partitionBy("user_id").orderBy("first")
        preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
        previous_end = F.max("last.created_at").over(preceding_window)
        gap_micros = F.unix_micros("first.created_at") - F.unix_micros(previous_end)
        return (
            intervals.withColumn("after_pause", gap_micros > self.gap_seconds * MICROS)
            .withColumn("session", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("tweets").alias("tweets"),
                F.sum("negative").alias("negative"),
                F.count("period").alias("new_parts"),
                F.collect_list("first_at").alias("stored_keys"),
            )
            .filter(F.col("new_parts") > 0)
        )


class NegativeStreaks(DeduplicatedTweetsJob):
    """Emits one alert per streak, when an author reaches `length` consecutive negative tweets.

    Alerts cannot be retracted, so the job fails if a tweet precedes its author's last seen tweet.
    """

    decisive = ("user_id", "received_at", "sentiment")

    def __init__(
        self, spark: SparkSession, folder: str, lists: WordLists, length: int = 3
    ):
        super().__init__(spark, folder, lists)
        self.length = length
        self.alerts = SegmentedTable(
            spark,
            f"{folder}/alerts",
            """user_id bigint, alert_no bigint, tweet_id bigint, alert_at timestamp,
            first_tweet_id bigint""",
        )
        self.authors = UpsertTable(
            spark,
            f"{folder}/authors",
            """user_id bigint, alerts_so_far bigint, open_length bigint, open_first_id bigint,
            last_seen struct<received_at: timestamp, tweet_id: bigint>""",
            ["user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_scorable(stream).select(*_DELIVERY_COLUMNS)

    def lookup_keys(self) -> dict[str, Column]:
        return {"user_id": F.col("user_id")}

    def changes(self, tweets: DataFrame, batch: CachedBatch) -> list[PendingWrite]:
        streaks = batch.keep(self._streaks(tweets, batch))
        alerting_streaks = streaks.filter(F.col("alert").isNotNull())
        alerts = number_rows(
            alerting_streaks, "user_id", ["run_no"], batch.is_small
        ).select(
            "user_id",
            (F.col("alerts_so_far") + F.col("position")).alias("alert_no"),
            "alert.tweet_id",
            F.col("alert.received_at").alias("alert_at"),
            "first_tweet_id",
        )
        authors = streaks.groupBy("user_id").agg(
            (F.max("alerts_so_far") + F.count("alert")).alias("alerts_so_far"),
            F.max_by("length", "run_no").alias("open_length"),
            F.max_by("first_tweet_id", "run_no").alias("open_first_id"),
            F.max("closing").alias("last_seen"),
        )
        return [
            PendingWrite(self.alerts, alerts),
            PendingWrite(self.authors, authors, merged=True),
        ]

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _streaks(self, tweets: DataFrame, batch: CachedBatch) -> DataFrame:
        """Return the batch's same-sentiment runs. An author's first run extends their open streak.

        Positive runs have `length` 0. `alert` is the tweet at which a streak reaches the threshold.
        """
        order_cols = ["received_at", "tweet_id"]
        leading_tweet = F.when(
            F.col("run_position") <= self.length, F.struct(*order_cols)
        )
        runs = (
            number_runs(tweets, "user_id", order_cols, "sentiment", batch.is_small)
            .groupBy("user_id", "run_no")
            .agg(
                F.count_if(is_negative()).alias("negative"),
                F.sort_array(F.collect_list(leading_tweet)).alias("opening"),
                F.max(F.struct(*order_cols)).alias("closing"),
            )
        )
        negative_count = F.col("negative")
        prior_length = F.zeroifnull(F.when(F.col("run_no") == 1, F.col("open_length")))

        def get_leading_tweet(index: Column | int) -> Column:
            return F.when(negative_count > 0, F.get("opening", index))

        run_first_id = get_leading_tweet(0)["tweet_id"]
        first_id = F.when(prior_length > 0, F.col("open_first_id")).otherwise(
            run_first_id
        )
        alert_index = F.greatest(self.length - 1 - prior_length, F.lit(-1)).cast("int")
        error = fail_out_of_order(
            "later tweets of author %s were already counted", "user_id"
        )
        last_tweet = F.when(F.expr("opening[0] < last_seen"), error).otherwise(
            F.col("closing")
        )
        author_state = self.authors.read_matching(batch.values("user_id"), "user_id")
        return batch.lookup(runs, author_state, "user_id", "left").select(
            "user_id",
            "run_no",
            F.zeroifnull("alerts_so_far").alias("alerts_so_far"),
            F.when(negative_count > 0, prior_length + negative_count)
            .otherwise(0)
            .alias("length"),
            first_id.alias("first_tweet_id"),
            get_leading_tweet(alert_index).alias("alert"),
            last_tweet.alias("closing"),
        )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's tweets as they arrive, and report sentiment changes per session."""
    return AuthorSessions.replay(Tables(spark, data_dir))


def stream_negative_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as an author posts a third consecutive negative tweet."""
    return NegativeStreaks.replay(Tables(spark, data_dir))
