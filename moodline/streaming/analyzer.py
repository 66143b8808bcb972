"""The analyzer: read raw messages, score English statuses, and write to the enabled sinks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.picking import last_per_key
from moodline.operators.scoring import COUNT_COLUMNS, RESULT_COLUMNS, score
from moodline.operators.statuses import ACCEPTED, quarantined, classify_messages
from moodline.plans.store import open_backfilled_table
from moodline.settings import BY_ARRIVAL, AnalyzerSettings
from moodline.sources.tables import Tables, with_batch_size_limit
from moodline.sources.topics import (
    ARRIVAL_ORDER,
    EARLIEST,
    LATEST,
    is_kafka,
    read_topics,
    parse_topic_names,
)
from moodline.sources.word_lists import WordLists
from moodline.storage.manifest import Batch
from moodline.storage.sentiment import Quarantine, ResultLog, SentimentTable
from moodline.streaming.job import StreamJob, await_all, skip_backlog
from moodline.workspace import cached, new_output_path

PREVIEW_ROWS = 10


class Analyzer(StreamJob):
    """Parses and scores each message once, regardless of how many sinks are enabled.

    `table`, `log` and `quarantine` are None when disabled in the settings.
    """

    def __init__(self, spark: SparkSession, settings: AnalyzerSettings):
        super().__init__(spark, settings.checkpoint)
        self.settings = settings
        self.lists = WordLists.load(spark, settings.word_lists)
        self.table = SentimentTable(spark, settings.table) if settings.persist else None
        self.log = ResultLog(spark, settings.log) if settings.write_log else None
        self.quarantine = (
            Quarantine(spark, settings.quarantine)
            if settings.write_quarantine
            else None
        )
        self._versions = self.table or SentimentTable(
            spark, f"{settings.checkpoint}/forwarded"
        )

    def launch(self, drain: bool = False) -> StreamingQuery:
        """Start or resume the query. With `drain`, stop after processing all available input."""
        settings = self.settings
        topics = None if settings.topics is None else parse_topic_names(settings.topics)
        options = with_batch_size_limit(self.spark, settings.source_options)
        messages = read_topics(
            self.spark, settings.source, topics, settings.start_position, options
        )
        if settings.start_position == LATEST and not is_kafka(settings.source):
            skip_backlog(messages, self.checkpoint)
        return self.start(messages, None if drain else settings.batch_interval)

    def run(self, drain: bool = False) -> None:
        """Launch the query and block until it terminates or fails."""
        await_all([self.launch(drain)])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_messages(stream.select(*ARRIVAL_ORDER, "msg_value"))

    def process(self, df: DataFrame, batch: Batch) -> None:
        settings = self.settings
        order_cols = (
            ARRIVAL_ORDER if settings.newest_by == BY_ARRIVAL else ["msg_offset"]
        )
        scored = score(df, self.lists).select(
            *ARRIVAL_ORDER, "outcome", "msg_value", *RESULT_COLUMNS, *COUNT_COLUMNS
        )
        with (
            cached(scored)
            if settings.outputs_on > 1 or settings.forward
            else nullcontext()
        ):
            results = scored.filter(F.col("outcome") == ACCEPTED)
            if self.table is not None:
                self.table.upsert_live(results, batch, order_cols)
            if self.log is not None:
                self.log.append(results, batch)
            if self.quarantine is not None:
                self.quarantine.append(quarantined(scored), batch)
            if settings.forward:
                self._forward(results, batch, order_cols)
            if settings.print_results:
                print(f"Batch {batch.number}")
                results.select(*RESULT_COLUMNS).show(PREVIEW_ROWS, truncate=60)

    def _forward(
        self, results: DataFrame, batch: Batch, order_cols: Sequence[str]
    ) -> None:
        """Forward only each tweet's current version, so late data never overwrites a newer result.

        If the sentiment table is disabled, a copy without text is maintained under the checkpoint.
        """
        if self.table is None:
            null_text_cols = dict.fromkeys(
                ("tweet_text", "tweet_keywords"), F.lit(None)
            )
            self._versions.upsert_live(
                results.withColumns(null_text_cols), batch, order_cols
            )
        current = self._versions.read_matching(results, "tweet_id")
        latest = last_per_key(results, ["tweet_id"], order_cols)
        latest = latest.join(current, ["tweet_id", *order_cols], "left_semi")
        writer = latest.select(*RESULT_COLUMNS).write.format(
            self.settings.forward_format
        )
        writer.options(**self.settings.forward_options).mode("append").save()


def replay_settings(
    spark: SparkSession, data_dir: str, **overrides: object
) -> AnalyzerSettings:
    """Build default settings that replay all retained messages in `data_dir` to new outputs."""
    tables = Tables(spark, data_dir)
    folder = new_output_path(spark, "analyzer")
    settings = {
        "source": tables.path("topic_messages"),
        "topics": None,
        "start_position": EARLIEST,
        "word_lists": tables.path("lexicon"),
        **{
            name: f"{folder}/{name}"
            for name in ("checkpoint", "table", "log", "quarantine")
        },
    }
    return AnalyzerSettings.load(**settings | overrides)


def classify_upsert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each result in `after` with how live upserts changed it since the backfill."""
    old_text = F.col("old_text")
    change = (
        F.when(F.col("msg_offset").isNull(), "untouched")
        .when(old_text.isNull(), "inserted")
        .when(old_text == F.col("tweet_text"), "rewritten")
        .otherwise("updated")
    )
    old = before.select("tweet_id", F.col("tweet_text").alias("old_text"))
    return after.join(old, "tweet_id", "left").select(
        *RESULT_COLUMNS, change.alias("change_kind")
    )


def analyzer_stream_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a table keyed by tweet id, quarantining invalid ones."""
    settings = replay_settings(spark, data_dir, persist=True, write_quarantine=True)
    analyzer = Analyzer(spark, settings)
    analyzer.run(drain=True)
    return analyzer.table.results()


def analyzer_sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer once with all three tables enabled, and count rows by sink and outcome."""
    settings = replay_settings(
        spark, data_dir, persist=True, write_log=True, write_quarantine=True
    )
    analyzer = Analyzer(spark, settings)
    analyzer.run(drain=True)
    outcomes = (
        output.read().select(F.lit(sink).alias("sink"), F.col(column).alias("outcome"))
        for sink, output, column in (
            ("table", analyzer.table, "sentiment"),
            ("log", analyzer.log, "sentiment"),
            ("quarantine", analyzer.quarantine, "reason"),
        )
    )
    all_outcomes = reduce(DataFrame.union, outcomes)
    return all_outcomes.groupBy("sink", "outcome").agg(F.count("*").alias("n_rows"))


def backfill_then_live_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed messages into a table backfilled from the archive, and report the changes."""
    tables = Tables(spark, data_dir)
    table = open_backfilled_table(tables)
    before = table.read()
    settings = replay_settings(
        spark, data_dir, persist=True, table=table.path, print_results=False
    )
    Analyzer(spark, settings).run(drain=True)
    return classify_upsert_changes(before, table.read())
