"""Join negative tweets to their replies to identify unanswered complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, within
from moodline.functions.measures import is_negative
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable
from moodline.storage.segments import SegmentedTable, PendingWrite
from moodline.streaming.held_batch import CachedBatch
from moodline.streaming.new_tweets import DeduplicatedTweetsJob

_COMPLAINT_COLUMNS = ["tweet_id", "user_id", "created_at"]


class ComplaintResponses(DeduplicatedTweetsJob):
    """Counts replies from other users within `answer_seconds` of each negative tweet.

    Either side may arrive first with unbounded delay, which a watermarked stream-stream join cannot
    support. Each pair is counted in the batch where its second record arrives.
    """

    decisive = ("user_id", "created_at", "reply_to_id", "sentiment")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lists: WordLists,
        answer_seconds: int = HOUR,
    ):
        super().__init__(spark, folder, lists)
        self.answer_seconds = answer_seconds
        self.complaints = AggregateTable(
            spark,
            f"{folder}/complaints",
            """tweet_id bigint, user_id bigint, created_at timestamp,
            responses bigint, first_response_at timestamp""",
            _COMPLAINT_COLUMNS,
            {"first_response_at": F.min},
        )
        self.replies = SegmentedTable(
            spark,
            f"{folder}/replies",
            "tweet_id bigint, replier_id bigint, replied_at timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A retweet does not count as a complaint by the retweeter, so skip scoring its text.
        own_text = F.when(F.col("retweet_of_id").isNull(), F.col("text")).alias("text")
        return stream.select(
            *_COMPLAINT_COLUMNS, "received_at", "reply_to_id", "lang", own_text
        )

    def lookup_keys(self) -> dict[str, Column]:
        return {"reply_to_id": F.col("reply_to_id")}

    def changes(self, tweets: DataFrame, batch: CachedBatch) -> list[PendingWrite]:
        def union_with_flag(
            new_df: DataFrame, stored_df: DataFrame, flag_col: str
        ) -> DataFrame:
            existing_df = stored_df.select(*new_df.columns, F.lit(False))
            return new_df.withColumn(flag_col, F.lit(True)).union(existing_df)

        new_complaints = tweets.filter(is_negative()).select(*_COMPLAINT_COLUMNS)
        new_replies = (
            tweets.dropna(subset="reply_to_id")
            .select("reply_to_id", "user_id", "created_at")
            .toDF(*self.replies.schema.names)
        )
        parents = self.complaints.read_matching(
            batch.values("reply_to_id", "tweet_id"), "tweet_id"
        )
        early_replies = self.replies.read_matching(batch.values("tweet_id"), "tweet_id")
        replies = union_with_flag(new_replies, early_replies, "new_reply")
        complaints = union_with_flag(new_complaints, parents, "new_complaint")
        responses = (
            batch.lookup(replies, complaints, "tweet_id", "inner")
            .filter("(new_reply OR new_complaint) AND replier_id != user_id")
            .filter(within("created_at", "replied_at", self.answer_seconds))
            .select(*_COMPLAINT_COLUMNS, F.lit(1), "replied_at")
        )
        changes = responses.union(
            new_complaints.select(*_COMPLAINT_COLUMNS, F.lit(0), F.lit(None))
        )
        changes = changes.toDF(*self.complaints.schema.names)
        return [
            PendingWrite(self.complaints, changes),
            PendingWrite(self.replies, new_replies),
        ]

    def read(self) -> DataFrame:
        return self.complaints.read()


def stream_negative_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of negative tweets and how many replies each received within an hour."""
    return ComplaintResponses.replay(Tables(spark, data_dir))
