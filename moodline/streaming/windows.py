"""Streaming aggregations by topic partition, 2-second batch, and time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import MICROS, MINUTE, period_start
from moodline.functions.measures import is_negative, is_positive, safe_divide
from moodline.operators import statuses
from moodline.operators.scoring import score
from moodline.operators.tracking import filter_tracked
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER, read_topics, parse_topic_names
from moodline.sources.track_terms import TrackTerms
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable, UpsertTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.storage.sentiment import POSITION_SCHEMA
from moodline.streaming.job import BATCH_SECONDS, LiveTable
from moodline.workspace import cached, new_output_path

SUBSCRIPTION = "tweets.live,tweets.replay,tweets.live, tweets.test"


class ConsumedOffsets(LiveTable):
    """Tracks the offset range consumed from each partition and the number of skipped offsets.

    The aggregate is kept in Spark's state store, and its changed rows are upserted into a table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            topic string, partition_no bigint, messages bigint, accepted bigint,
            first_offset bigint, last_offset bigint, skipped_offsets bigint"""
        self.table = UpsertTable(
            spark, f"{folder}/table", schema, ["topic", "partition_no"]
        )

    @classmethod
    def open(cls, tables: Tables, folder: str) -> ConsumedOffsets:
        return cls(tables.spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        offset_span = F.col("last_offset") - F.col("first_offset") + 1
        return (
            statuses.parse_statuses(stream)
            .groupBy("topic", "partition_no")
            .agg(
                F.count("*").alias("messages"),
                F.count_if(statuses.is_accepted()).alias("accepted"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            .withColumn("skipped_offsets", offset_span - F.col("messages"))
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.holds(batch):
            # The state store advances only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch, unique=True)

    def read(self) -> DataFrame:
        return self.table.read()


class BatchMetrics(LiveTable):
    """Counts messages by outcome for each 2-second arrival interval.

    The counts must include every message, so there is no watermark and intervals never close.
    """

    def __init__(self, spark: SparkSession, folder: str, word_lists: WordLists):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.metrics = AggregateTable(
            spark,
            f"{folder}/metrics",
            """batch_start timestamp, messages bigint, positive bigint, negative bigint,
            quarantined bigint, other_language bigint, payload_bytes bigint""",
            ["batch_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sized_df = stream.withColumn(
            "payload_bytes", F.zeroifnull(F.octet_length("msg_value"))
        )
        return statuses.classify_messages(sized_df).select(
            "arrived_at", "outcome", "tweet_text", "payload_bytes"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        is_accepted = F.col("outcome") == statuses.ACCEPTED
        counts_df = score(batch_df, self.lists).select(
            period_start("arrived_at", BATCH_SECONDS).alias("batch_start"),
            F.lit(1).alias("messages"),
            (is_accepted & is_positive()).alias("positive"),
            (is_accepted & is_negative()).alias("negative"),
            statuses.is_quarantined().alias("quarantined"),
            (F.col("outcome") == statuses.OTHER_LANGUAGE).alias("other_language"),
            "payload_bytes",
        )
        self.metrics.append(counts_df, batch)

    def read(self) -> DataFrame:
        return self.metrics.read()


class SlidingTermSentiment(LiveTable):
    """Computes message counts and negative share per tracked term in 1-hour sliding windows.

    Windows slide every 15 minutes and never close, so messages count regardless of partition lag.
    """

    def __init__(
        self, spark: SparkSession, folder: str, word_lists: WordLists, terms: TrackTerms
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.terms = terms
        self.windows = AggregateTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp, term string, messages bigint, negative bigint",
            ["window_start", "term"],
        )

    @classmethod
    def open(cls, tables: Tables, folder: str) -> SlidingTermSentiment:
        return cls(tables.spark, folder, tables.word_lists, tables.track_terms)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return statuses.accepted(stream).select("arrived_at", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        counts_df = (
            score(filter_tracked(batch_df, self.terms), self.lists)
            .select("arrived_at", "sentiment", F.explode("terms").alias("term"))
            .select(
                F.window("arrived_at", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
                "term",
                F.lit(1).alias("messages"),
                is_negative().alias("negative"),
            )
        )
        self.windows.append(counts_df, batch)

    def read(self) -> DataFrame:
        counts_df = self.windows.read().select(
            "term", "window_start", "messages", "negative"
        )
        return counts_df.withColumn(
            "negative_share", safe_divide("negative", "messages")
        )


class EventTimeWindows(LiveTable):
    """Counts sentiment in event-time windows and routes late messages to a separate table.

    A watermark would silently drop late messages at a threshold that depends on batch boundaries.
    Instead, lateness is computed per message, and each batch can update windows of any age.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        word_lists: WordLists,
        window_seconds: int = 5 * MINUTE,
        late_after_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.window_seconds = window_seconds
        self.late_after_seconds = late_after_seconds
        self.windows = AggregateTable(
            spark,
            f"{folder}/windows",
            "window_start timestamp, positive bigint, negative bigint, late bigint",
            ["window_start"],
        )
        self.late_messages = SegmentedTable(
            spark,
            f"{folder}/late",
            f"""{POSITION_SCHEMA}, arrived_at timestamp, written_at timestamp,
            tweet_id bigint, tweet_text string, sentiment string""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        written_at = F.coalesce(statuses.created_at(), "arrived_at").alias("written_at")
        accepted_df = statuses.accepted(stream, members=statuses.CREATED_AT)
        return accepted_df.select(*ARRIVAL_ORDER, written_at, "tweet_id", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("written_at")
        is_late = delay_micros > self.late_after_seconds * MICROS
        scored_df = score(batch_df, self.lists).select(*batch_df.columns, "sentiment")
        with cached(
            scored_df.withColumn("tweet_text", F.when(is_late, F.col("tweet_text")))
        ) as cached_df:
            counts_df = cached_df.select(
                period_start("written_at", self.window_seconds).alias("window_start"),
                (~is_late & is_positive()).alias("positive"),
                (~is_late & is_negative()).alias("negative"),
                is_late.alias("late"),
            )
            self.windows.append(counts_df, batch)
            self.late_messages.append(cached_df.filter(is_late), batch)

    def read(self) -> DataFrame:
        return self.windows.read()


def topic_subscription(
    spark: SparkSession, data_dir: str, topics: str = SUBSCRIPTION
) -> DataFrame:
    """Subscribe to comma-separated topics and report the offsets consumed from each partition."""
    source_path = Tables(spark, data_dir).path("topic_messages")
    job = ConsumedOffsets(spark, new_output_path(spark, "offsets"))
    return job.catch_up(
        read_topics(
            spark, source_path, parse_topic_names(topics), options=job.reader_options()
        )
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each 2-second batch's messages by outcome: scored, other language or quarantined."""
    return BatchMetrics.replay(Tables(spark, data_dir))


def stream_sliding_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per tracked term in 1-hour windows that slide every 15 minutes."""
    return SlidingTermSentiment.replay(Tables(spark, data_dir))


def stream_window_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment in 5-minute event-time windows, storing late messages separately."""
    return EventTimeWindows.replay(Tables(spark, data_dir))
