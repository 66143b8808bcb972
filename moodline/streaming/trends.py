"""Track the fastest-growing hashtags per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.arrays import once
from moodline.functions.clock import HOUR, period_index, period_start_from_index
from moodline.functions.measures import is_negative
from moodline.functions.text import ascii_lower
from moodline.operators.picking import top_per_group
from moodline.operators.scoring import score
from moodline.operators.statuses import HASHTAGS, accepted, hashtags
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable, UpsertTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import PendingWrite, append_together
from moodline.streaming.held_batch import CachedBatch, hold
from moodline.streaming.job import LiveTable

_HASHTAG_USE_KEY = ["tweet_id", "hour_no", "hashtag"]
_RANKING_COLUMNS = ("place", "hashtag", "tweets", "negative", "growth")


class TrendingHashtags(LiveTable):
    """Ranks each hour's hashtags by hour-over-hour growth in distinct tweets.

    Each batch adds only unseen hashtag uses to the counts and re-ranks only the affected hours.
    """

    def __init__(
        self, spark: SparkSession, folder: str, word_lists: WordLists, top_n: int = 5
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.places = top_n
        self.uses = AggregateTable(
            spark,
            f"{folder}/uses",
            "tweet_id bigint, hour_no bigint, hashtag string, negative boolean",
            _HASHTAG_USE_KEY,
            {"negative": F.max},
        )
        self.counts = AggregateTable(
            spark,
            f"{folder}/counts",
            "hour_no bigint, hashtag string, tweets bigint, negative bigint",
            ["hour_no", "hashtag"],
        )
        self.trends = UpsertTable(
            spark,
            f"{folder}/trends",
            """hour_no bigint, leaders array<struct<
                place: int, hashtag: string, tweets: bigint, negative: bigint, growth: bigint>>""",
            ["hour_no"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        tags = F.array_remove(
            F.array_distinct(F.transform(hashtags(), ascii_lower)), ""
        )
        hour_no = period_index("arrived_at", HOUR).alias("hour_no")
        return (
            accepted(stream, members=HASHTAGS)
            .select(hour_no, "tweet_id", "tweet_text", once(tags).alias("tags"))
            .filter(F.size("tags") > 0)
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        scored = score(batch_df, self.lists).select(
            "tweet_id", "hour_no", "tags", "sentiment"
        )
        with hold(
            scored, tweet_id=F.col("tweet_id"), hour_no=F.col("hour_no")
        ) as cached_batch:
            if cached_batch.is_empty:
                return
            first_hour, last_hour = cached_batch.bounds("hour_no")
            hashtag_uses = cached_batch.keep(self._uses(cached_batch, first_hour))
            deltas = hashtag_uses.select(
                "hour_no", "hashtag", "tweets", "newly_negative"
            )
            deltas = deltas.toDF(*self.counts.schema.names)
            append_together(
                batch,
                PendingWrite(
                    self.trends,
                    self._leaders(deltas, first_hour, last_hour),
                    merged=True,
                ),
                PendingWrite(self.counts, deltas, until=last_hour),
                PendingWrite(self.uses, hashtag_uses, merged=True, until=last_hour),
            )

    def read(self) -> DataFrame:
        hour_start = period_start_from_index(F.col("hour_no"), HOUR).alias("hour_start")
        return self.trends.read().select(hour_start, F.inline("leaders"))

    def _uses(self, cached_batch: CachedBatch, first_hour: int) -> DataFrame:
        """Return the batch's hashtag uses with deltas for the total and negative tweet counts."""
        stored = self.uses.read_matching(
            cached_batch.values("tweet_id"), "tweet_id", since=first_hour
        )
        was_negative = F.col("was_negative")
        delta_cols = {
            "tweets": was_negative.isNull().cast("long"),
            "newly_negative": (F.col("negative") & ~was_negative.eqNullSafe(True)).cast(
                "long"
            ),
        }
        return (
            cached_batch.rows.withColumn("hashtag", F.explode("tags"))
            .groupBy(*_HASHTAG_USE_KEY)
            .agg(F.max(is_negative()).alias("negative"))
            .join(
                stored.toDF(*_HASHTAG_USE_KEY, "was_negative"), _HASHTAG_USE_KEY, "left"
            )
            .withColumns(delta_cols)
        )

    def _leaders(self, deltas: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
        """Rank hashtags for the batch's hours and the next hour, whose growth depends on them."""
        hour_no = F.col("hour_no")
        stored = self.counts.scan(self.counts.segments(since=first_hour - 1))
        counts_in_range = stored.filter(hour_no.between(first_hour - 1, last_hour + 1))
        previous_hour = (
            Window.partitionBy("hashtag").orderBy(hour_no).rangeBetween(-1, -1)
        )
        growth = F.col("tweets") - F.coalesce(
            F.sum("tweets").over(previous_hour), F.lit(0)
        )
        candidates = (
            self.counts.merge(counts_in_range.union(deltas))
            .withColumn("growth", growth)
            .filter(hour_no >= first_hour)
        )
        order_by = [F.desc("growth"), F.desc("tweets"), "hashtag"]
        # An hour with no growing hashtags still gets a row, so the upsert replaces its old ranking.
        ranking_entry = F.when(F.col("growth") > 0, F.struct(*_RANKING_COLUMNS))
        return (
            top_per_group(candidates, ["hour_no"], order_by, self.places)
            .groupBy("hour_no")
            .agg(F.sort_array(F.collect_list(ranking_entry)).alias("leaders"))
        )


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the five fastest-growing hashtags per hour, with their sentiment."""
    return TrendingHashtags.replay(Tables(spark, data_dir))
