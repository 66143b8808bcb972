"""The producer: read the raw feed, then display and publish statuses that match a tracked term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.statuses import SCREEN_NAME, statuses
from moodline.operators.tracking import filter_tracked
from moodline.settings import BY_OFFSET, ProducerSettings
from moodline.sources.feed import feed_lines, stream_feed
from moodline.sources.tables import SCHEMAS, Tables, with_batch_size_limit
from moodline.sources.track_terms import TrackTerms
from moodline.storage.manifest import Batch
from moodline.storage.publishing import ParquetSink, open_topic_sink
from moodline.streaming.analyzer import Analyzer, replay_settings
from moodline.streaming.job import StreamJob, await_all
from moodline.workspace import new_output_path

DISPLAY_SCHEMA = "line_no bigint, display string"


def to_messages(feed: DataFrame, terms: TrackTerms, topic: str) -> DataFrame:
    """Build one message per tracked status, with a null key and the raw line as its value.

    In a topic folder, each feed connection is a partition and the line number is the offset.
    """
    return filter_tracked(statuses(feed, "raw_line"), terms).select(
        F.lit(topic).alias("topic"),
        F.col("connection_id").alias("partition_no"),
        F.col("line_no").alias("msg_offset"),
        F.col("received_at").alias("arrived_at"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("raw_line").alias("msg_value"),
    )


def to_display_lines(feed: DataFrame, terms: TrackTerms) -> DataFrame:
    """Format each tracked status as 'author: text', using 'null' for a missing author."""
    author = F.coalesce("json.user.screen_name", F.lit("null"))
    return filter_tracked(statuses(feed, "raw_line", SCREEN_NAME), terms).select(
        "line_no", F.concat(author, F.lit(": "), "tweet_text").alias("display")
    )


class _PublishJob(StreamJob):
    def __init__(
        self, spark: SparkSession, settings: ProducerSettings, terms: TrackTerms
    ):
        super().__init__(spark, f"{settings.checkpoint}/publish")
        self.terms = terms
        self.topic = settings.topic
        self.target = open_topic_sink(spark, settings.target, settings.target_options)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.target.publish(
            to_messages(feed_lines(batch_df), self.terms, self.topic), batch
        )


class _DisplayJob(StreamJob):
    """Writes display lines to the log if configured, or prints them one partition at a time."""

    def __init__(
        self, spark: SparkSession, settings: ProducerSettings, terms: TrackTerms
    ):
        super().__init__(spark, f"{settings.checkpoint}/display")
        self.terms = terms
        log_path = settings.display_log
        self.log = ParquetSink(spark, log_path, DISPLAY_SCHEMA) if log_path else None

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        lines = to_display_lines(feed_lines(batch_df), self.terms)
        if self.log is not None:
            self.log.publish(lines, batch)
        else:
            for line in lines.select("display").toLocalIterator():
                print(line.display)


class Producer:
    """Runs one query per enabled output, each with its own checkpoint.

    A slow console therefore never blocks publishing, and data read in a display-only run can still
    be published later. Terms are matched per batch, where a list of any size can be joined.
    """

    def __init__(self, spark: SparkSession, settings: ProducerSettings):
        self.spark = spark
        self.settings = settings
        if settings.keyword_table:
            terms = TrackTerms.from_table(spark.read.parquet(settings.keyword_table))
        else:
            terms = TrackTerms.from_entries(spark, settings.keywords.split(","))
        job_flags = {
            _PublishJob: settings.publish,
            _DisplayJob: settings.print_statuses,
        }
        self.outputs = [
            job_cls(spark, settings, terms)
            for job_cls, enabled in job_flags.items()
            if enabled
        ]

    def launch(self, drain: bool = False) -> list[StreamingQuery]:
        """Start or resume on the configured source. With `drain`, stop after the available data."""
        settings = self.settings
        options = with_batch_size_limit(self.spark, settings.source_options)
        feed = stream_feed(self.spark, settings.source, settings.source_format, options)
        interval = None if drain else settings.batch_interval
        return [output.start(feed, interval) for output in self.outputs]

    def run(self, drain: bool = False) -> None:
        """Call `launch` and block until the queries terminate. A source error stops them all."""
        await_all(self.launch(drain))


def feed_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> ProducerSettings:
    """Return default settings for the feed and terms in `data_dir`, with new output paths."""
    tables = Tables(spark, data_dir)
    folder = new_output_path(spark, "producer")
    defaults = {
        "source": tables.path("feed_lines"),
        "source_format": "parquet",
        "keyword_table": tables.path("track_terms"),
        **{
            name: f"{folder}/{name}" for name in ("checkpoint", "display_log", "target")
        },
    }
    return ProducerSettings.load(**defaults | overrides)


def producer_stream_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's tracked statuses to a topic folder and read the messages back."""
    settings = feed_settings(spark, data_dir, publish=True, print_statuses=False)
    Producer(spark, settings).run(drain=True)
    published = spark.read.schema(SCHEMAS["topic_messages"]).parquet(settings.target)
    return published.select(
        F.col("msg_offset").alias("line_no"), "topic", "msg_key", "msg_value"
    )


def author_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer with its default flags: log 'author: text' without publishing."""
    settings = feed_settings(spark, data_dir)
    Producer(spark, settings).run(drain=True)
    return spark.read.schema(DISPLAY_SCHEMA).parquet(settings.display_log)


def feed_to_store_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the producer, a topic and the analyzer into the sentiment table."""
    producer_settings = feed_settings(
        spark, data_dir, publish=True, print_statuses=False
    )
    analyzer_settings = replay_settings(
        spark,
        data_dir,
        source=producer_settings.target,
        topics=producer_settings.topic,
        newest_by=BY_OFFSET,
        persist=True,
        print_results=False,
    )
    analyzer = Analyzer(spark, analyzer_settings)
    Producer(spark, producer_settings).run(drain=True)
    analyzer.run(drain=True)
    return analyzer.table.results()
