"""Deduplicate scored messages that were redelivered by producer retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import MICROS, MINUTE, period_index
from moodline.functions.text import digest
from moodline.operators.scoring import score
from moodline.operators.statuses import accepted
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable, PendingWrite, append_together
from moodline.storage.sentiment import POSITION_SCHEMA
from moodline.streaming.held_batch import CachedBatch, OutOfOrderError, hold
from moodline.streaming.job import LiveTable

_DEDUP_KEY = ["tweet_id", "text_digest"]
_PERIOD_KEY = [*_DEDUP_KEY, "period"]


class RedeliveryFilter(LiveTable):
    """Drops a message if the same tweet with the same text arrived within the last `gap_seconds`.

    Edits are kept. Each duplicate resets the gap, which `dropDuplicatesWithinWatermark` cannot
    express. A partition may lag by up to `max_lag_seconds`. If it delivers an earlier copy of an
    emitted message, the emitted message is retracted via `withdrawn`. A longer lag fails the job,
    because the required state has expired.
    """

    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        word_lists: WordLists,
        gap_seconds: int = 10 * MINUTE,
        max_lag_seconds: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.gap_seconds = gap_seconds
        self.max_lag_seconds = max_lag_seconds
        self.output = SegmentedTable(
            spark,
            f"{folder}/output",
            f"{POSITION_SCHEMA}, arrived_at timestamp, tweet_id bigint, sentiment string",
        )
        self.withdrawn = SegmentedTable(spark, f"{folder}/withdrawn", POSITION_SCHEMA)
        self.recent = AggregateTable(
            spark,
            f"{folder}/recent",
            f"""tweet_id bigint, text_digest binary, period bigint, last_micros bigint,
            first struct<arrived_at timestamp, {POSITION_SCHEMA}, sentiment string>""",
            _PERIOD_KEY,
            {"first": F.min, "last_micros": F.max},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(*ARRIVAL_ORDER, "tweet_id", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        deliveries = score(batch_df, self.lists).select(
            "tweet_id",
            digest("tweet_text").alias("text_digest"),
            period_index("arrived_at", self.gap_seconds).alias("period"),
            F.unix_micros("arrived_at").alias("last_micros"),
            F.struct(*ARRIVAL_ORDER, "sentiment").alias("first"),
        )
        with hold(
            deliveries, tweet_id=F.col("tweet_id"), arrived=F.col("last_micros")
        ) as cached_batch:
            if not cached_batch.is_empty and not self.recent.holds(batch):
                append_together(batch, *self._changes(cached_batch))

    def read(self) -> DataFrame:
        return self.output.read().join(
            self.withdrawn.read(), list(POSITION_COLUMNS), "left_anti"
        )

    def _changes(self, cached_batch: CachedBatch) -> list[PendingWrite]:
        (min_arrival, max_arrival), high_watermark = (
            cached_batch.bounds("arrived"),
            self.recent.latest(),
        )
        has_late_data = high_watermark is not None and min_arrival <= high_watermark
        if (
            has_late_data
            and high_watermark - min_arrival > self.max_lag_seconds * MICROS
        ):
            raise OutOfOrderError(
                f"a message is {(high_watermark - min_arrival) // MICROS} seconds behind"
            )

        # Only the first delivery in a period of `gap_seconds` can be emitted, so any number of
        # duplicates can be pre-aggregated into one row before the shuffle.
        periods = self.recent.merge(cached_batch.rows)
        changed = self._verdicts(periods, cached_batch).filter("NOT passes <=> passed")
        to_emit = changed.filter("passes IS NOT NULL").select("tweet_id", "passes.*")
        to_retract = changed.filter("passed IS NOT NULL").select("passed.*")

        new_high_watermark = (
            max(max_arrival, high_watermark) if has_late_data else max_arrival
        )
        retention_cutoff = (
            new_high_watermark - (self.gap_seconds + self.max_lag_seconds) * MICROS
        )
        retained = periods.filter(F.col("last_micros") >= retention_cutoff)
        return [
            PendingWrite(self.output, to_emit),
            *([PendingWrite(self.withdrawn, to_retract)] if has_late_data else []),
            PendingWrite(
                self.recent,
                retained,
                merged=True,
                until=new_high_watermark,
                forget_before=retention_cutoff,
            ),
        ]

    def _verdicts(self, periods: DataFrame, cached_batch: CachedBatch) -> DataFrame:
        """Return each period's emitted row before (`passed`) and after (`passes`) this batch."""
        stored = self.recent.read_matching(cached_batch.values("tweet_id"), "tweet_id")
        stored = stored.withColumns(
            {"old_first": F.col("first"), "old_last": F.col("last_micros")}
        )
        combined = cached_batch.together(
            stored.unionByName(periods, allowMissingColumns=True)
        )
        agg_fns = {
            "first": F.min,
            "last_micros": F.max,
            "old_first": F.min,
            "old_last": F.max,
        }
        merged = combined.groupBy(*_PERIOD_KEY).agg(
            *(fn(name).alias(name) for name, fn in agg_fns.items())
        )
        window = Window.partitionBy(*_DEDUP_KEY).orderBy("period")

        def get_emitted_delivery(first_col: str, last_col: str) -> Column:
            gap_micros = F.unix_micros(f"{first_col}.arrived_at") - F.lag(
                last_col
            ).over(window)
            return F.when(gap_micros <= self.gap_seconds * MICROS, None).otherwise(
                F.col(first_col)
            )

        current = get_emitted_delivery("first", "last_micros")
        previous = get_emitted_delivery("old_first", "old_last")
        return merged.select(
            "tweet_id", current.alias("passes"), previous.alias("passed")
        )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit scored tweets, dropping duplicates seen in the last ten minutes but keeping edits."""
    return RedeliveryFilter.replay(Tables(spark, data_dir))
