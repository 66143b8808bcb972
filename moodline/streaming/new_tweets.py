"""Base class for jobs that deduplicate the decoded tweet stream so each tweet counts once."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.picking import get_earliest_deliveries
from moodline.operators.scoring import label_if_english
from moodline.sources.word_lists import WordLists
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable, PendingWrite, append_together
from moodline.streaming.held_batch import CachedBatch, fail_out_of_order, hold
from moodline.streaming.job import LiveTable


class DeduplicatedTweetsJob(LiveTable):
    """Deduplicates tweets and passes the first delivery of each to `changes`.

    The job fails if an earlier delivery arrives late and would have changed the result.
    State is stored in tables and updated with joins: a stateful function keyed by author would send
    all of a high-volume author's tweets to one task, and duplicates can arrive arbitrarily late.
    """

    source = "tweets"
    needs_order = True
    # The delivery columns that affect the result.
    decisive: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, word_lists: WordLists):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.seen = SegmentedTable(
            spark,
            f"{folder}/seen",
            "tweet_id bigint, received_at timestamp, effect bigint",
        )

    @abstractmethod
    def lookup_keys(self) -> dict[str, Column]:
        """Return the batch lookup keys that `changes` needs in addition to `tweet_id`."""

    @abstractmethod
    def changes(
        self, tweets: DataFrame, cached_batch: CachedBatch
    ) -> list[PendingWrite]:
        """Return the writes for new tweets, which have `sentiment` instead of `lang` and `text`."""

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        labelled = label_if_english(batch_df, self.lists).drop("lang", "text")
        with hold(
            labelled, tweet_id=F.col("tweet_id"), **self.lookup_keys()
        ) as cached_batch:
            if not cached_batch.is_empty:
                tweets = cached_batch.keep(self._unseen(cached_batch))
                append_together(
                    batch,
                    *self.changes(tweets, cached_batch),
                    PendingWrite(self.seen, tweets),
                )

    def _unseen(self, cached_batch: CachedBatch) -> DataFrame:
        earliest = get_earliest_deliveries(cached_batch.rows).withColumn(
            "effect", F.xxhash64(*self.decisive)
        )
        seen = self.seen.read_matching(cached_batch.values("tweet_id"), "tweet_id")
        counted = seen.toDF("tweet_id", "counted_at", "counted_effect")
        is_late_conflict = F.expr(
            "received_at < counted_at AND effect != counted_effect"
        )
        order_error = fail_out_of_order(
            "tweet %s was counted by a later delivery", "tweet_id"
        )
        is_new = F.when(is_late_conflict, order_error).otherwise(
            F.isnull("counted_effect")
        )
        return (
            earliest.join(counted, "tweet_id", "left")
            .filter(is_new)
            .select(*earliest.columns)
        )
