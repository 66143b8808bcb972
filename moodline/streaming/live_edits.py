"""Apply word list edits to a running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators.list_edits import score_as_of
from moodline.operators.statuses import accepted
from moodline.sources.tables import SCHEMAS, Tables
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.sources.word_lists import WordLists
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable
from moodline.storage.sentiment import POSITION_SCHEMA
from moodline.streaming.job import LiveTable


class LiveEditScoring(LiveTable):
    """Scores each message using the word lists as of its arrival time.

    The Parquet table at `edits_path` is reloaded for every batch, so edits need no restart.
    """

    def __init__(
        self, spark: SparkSession, folder: str, word_lists: WordLists, edits_path: str
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.edits_path = edits_path
        self.output = SegmentedTable(
            spark,
            f"{folder}/output",
            f"""{POSITION_SCHEMA}, tweet_id bigint,
            positive_score float, negative_score float, sentiment string""",
        )

    @classmethod
    def open(cls, tables: Tables, folder: str) -> LiveEditScoring:
        return cls(
            tables.spark, folder, tables.word_lists, tables.path("lexicon_edits")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(*ARRIVAL_ORDER, "tweet_id", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        edits = self.spark.read.schema(SCHEMAS["lexicon_edits"]).parquet(
            self.edits_path
        )
        self.output.append(score_as_of(batch_df, self.lists, edits), batch)

    def read(self) -> DataFrame:
        return self.output.read()


def stream_live_lexicon_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream, applying each word list edit from its effective time."""
    return LiveEditScoring.replay(Tables(spark, data_dir))
