"""Track the most frequent words per sentiment in space independent of vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.text import words
from moodline.operators.picking import MAX_TOP_N, top_per_group
from moodline.operators.scoring import score
from moodline.operators.statuses import accepted
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.streaming.job import LiveTable
from moodline.workspace import cached


class FrequentKeywords(LiveTable):
    """Tracks the most frequent words per sentiment in a Misra-Gries summary.

    Each batch is merged into the summary as in Agarwal et al., "Mergeable Summaries" (2012).
    For N total words, counts are underestimated by at most N / `num_counters`. Words whose count
    reaches that threshold are reported, so any word occurring at least twice as often is included.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        word_lists: WordLists,
        num_counters: int = MAX_TOP_N,
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.counters = num_counters
        self.summary = SegmentedTable(
            spark,
            f"{folder}/summary",
            "sentiment string, word string, occurrences bigint, total_words bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select("tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        new_words = score(batch_df, self.lists).select(
            "sentiment",
            F.explode(words("tweet_keywords")).alias("word"),
            F.lit(1).alias("occurrences"),
        )
        merged = (
            new_words.unionByName(self.summary.read(), allowMissingColumns=True)
            .groupBy("sentiment", "word")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.count_if(F.col("total_words").isNull()).alias("new_words"),
                F.max("total_words").alias("earlier_words"),
            )
        )
        with cached(merged):
            total_words = F.sum("new_words") + F.zeroifnull(F.max("earlier_words"))
            totals = merged.groupBy("sentiment").agg(total_words.alias("total_words"))
            order_by = [F.desc("occurrences"), "word"]
            top_words = top_per_group(merged, ["sentiment"], order_by, self.counters)
            kth_count = F.when(
                F.col("place") == self.counters, F.col("occurrences")
            ).otherwise(0)
            decremented = F.col("occurrences") - F.max(kth_count).over(
                Window.partitionBy("sentiment")
            )
            summary = top_words.withColumn("occurrences", decremented).join(
                totals, "sentiment"
            )
            self.summary.replace(summary, batch=batch)

    def read(self) -> DataFrame:
        is_frequent = F.col("occurrences") * self.counters >= F.col("total_words")
        return self.summary.read().filter(is_frequent)


def stream_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent words in positive and negative tweets in bounded space."""
    return FrequentKeywords.replay(Tables(spark, data_dir))
