"""Views that group the stream into 2-second batches by arrival time.

Batches are assigned by arrival timestamp rather than by the trigger that reads the message, so a
replay or a catch-up after downtime produces the same rows as a live run.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import period_index, period_start_from_index
from moodline.operators.picking import top_per_group
from moodline.operators.scoring import RESULT_COLUMNS, score
from moodline.operators.statuses import accepted
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.storage.sentiment import POSITION_SCHEMA, RESULT_SCHEMA
from moodline.streaming.analyzer import PREVIEW_ROWS
from moodline.streaming.job import BATCH_SECONDS, LiveTable
from moodline.workspace import cached

# Maximum number of copies of a row that one task generates at a time.
COPIES_PER_CHUNK = 10_000


def _batch_no() -> Column:
    return period_index("arrived_at", BATCH_SECONDS).alias("batch_no")


def _batch_start() -> Column:
    return period_start_from_index(F.col("batch_no"), BATCH_SECONDS).alias(
        "batch_start"
    )


class BatchPreview(LiveTable):
    """Prints the first ten results of every batch. No other message is scored or stored.

    A late message from a lagging partition is printed when read if it ranks in the first ten.
    """

    def __init__(self, spark: SparkSession, folder: str, lists: WordLists):
        super().__init__(spark, folder)
        self.lists = lists
        self.shown = SegmentedTable(
            spark,
            f"{folder}/shown",
            f"batch_no bigint, arrived_at timestamp, {POSITION_SCHEMA}, {RESULT_SCHEMA}",
        )
        self.sizes = AggregateTable(
            spark,
            f"{folder}/sizes",
            "batch_no bigint, batch_results bigint",
            ["batch_no"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(
            _batch_no(), *ARRIVAL_ORDER, "tweet_id", "tweet_text"
        )

    def process(self, df: DataFrame, batch: Batch) -> None:
        with cached(df):
            if not self.shown.holds(batch):
                with cached(self._preview(df)) as preview:
                    _print_preview(preview)
                    self.shown.append(preview, batch)
            self.sizes.append(df.withColumn("batch_results", F.lit(1)), batch)

    def read(self) -> DataFrame:
        return (
            _take_first_rows_per_batch(self.shown.read())
            .join(self.sizes.read(), "batch_no")
            .select(_batch_start(), "preview_no", "batch_results", *RESULT_COLUMNS)
        )

    def _preview(self, df: DataFrame) -> DataFrame:
        """Return the new rows to print, ranked per batch against those from earlier triggers."""
        previous = self.shown.read_matching(df, "batch_no").select(
            *df.columns, F.lit(False)
        )
        top_rows = _take_first_rows_per_batch(
            df.withColumn("is_new", F.lit(True)).union(previous)
        )
        scored = score(top_rows.filter("is_new"), self.lists)
        return scored.select("preview_no", *self.shown.schema.names)


def _take_first_rows_per_batch(df: DataFrame) -> DataFrame:
    top_rows = top_per_group(df, ["batch_no"], ARRIVAL_ORDER, PREVIEW_ROWS)
    return top_rows.withColumnRenamed("place", "preview_no")


def _print_preview(preview: DataFrame) -> None:
    """Print one block per batch in chronological order, fetching one partition at a time."""
    line = F.struct("preview_no", F.to_json(F.struct(*RESULT_COLUMNS)).alias("json"))
    blocks = (
        preview.groupBy("batch_no")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
        .orderBy("batch_no")
        .select("batch_no", F.array_join("lines.json", "\n"))
    )
    for batch_no, block in blocks.toLocalIterator(prefetchPartitions=True):
        print(
            f"Batch of {datetime.fromtimestamp(batch_no * BATCH_SECONDS, UTC)}\n{block}"
        )


class PairedScores(LiveTable):
    """The inner join of a batch's positive-score records with its negative-score records.

    Both records come from the same message, so k deliveries of a text produce k * k duplicate rows.
    Only k is stored; the rows are expanded on read.
    """

    def __init__(self, spark: SparkSession, folder: str, lists: WordLists):
        super().__init__(spark, folder)
        self.lists = lists
        self.deliveries = AggregateTable(
            spark,
            f"{folder}/deliveries",
            f"batch_no bigint, {RESULT_SCHEMA}, deliveries bigint",
            ["batch_no", *RESULT_COLUMNS],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(_batch_no(), "tweet_id", "tweet_text")

    def process(self, df: DataFrame, batch: Batch) -> None:
        delivery_counts = df.groupBy(*df.columns).agg(F.count("*").alias("deliveries"))
        self.deliveries.append(score(delivery_counts, self.lists), batch, merged=True)

    def read(self) -> DataFrame:
        pairs = repeat_rows(
            self.deliveries.read(), F.col("deliveries") * F.col("deliveries")
        )
        return pairs.select(_batch_start(), *RESULT_COLUMNS)


def repeat_rows(
    df: DataFrame, count: Column, piece_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count` times, distributing large counts across tasks in chunks."""

    def chunk(large_df: DataFrame, max_size: int) -> DataFrame:
        offsets = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(max_size)))
        return (
            large_df.withColumn("_start", offsets)
            .repartition(df.sparkSession.sparkContext.defaultParallelism)
            .withColumn(
                "_copies", F.least(F.col("_copies") - F.col("_start"), F.lit(max_size))
            )
            .drop("_start")
        )

    # Chunk in two passes so that each row's array of chunk offsets also stays small.
    rows = df.withColumn("_copies", count)
    is_large = F.col("_copies") > piece_size
    rows = rows.filter(~is_large).union(
        chunk(chunk(rows.filter(is_large), piece_size**2), piece_size)
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int")))
    return rows.withColumn("_copy", copies).select(*df.columns)


def analyzer_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print ten results of every 2-second batch, and write no sentiment table."""
    return BatchPreview.replay(Tables(spark, data_dir))


def score_join_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair positive and negative scores within each batch, preserving inner join cardinality."""
    return PairedScores.replay(Tables(spark, data_dir))
