"""The analyzer's three tables: current results by tweet id, the result log and the quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, period_index
from moodline.operators.picking import last_per_key
from moodline.operators.pruning import in_list_predicate_if_small
from moodline.operators.scoring import RESULT_COLUMNS
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.storage.keyed import UpsertTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable

RESULT_SCHEMA = """
    tweet_id bigint, tweet_text string, tweet_keywords string,
    positive_score float, negative_score float, sentiment string"""
POSITION_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"

# Row origins. A higher value takes precedence, regardless of timestamps.
_ARCHIVE, _LIVE, _DELETION = range(3)


class SentimentTable(UpsertTable):
    """Stores the current result for each tweet.

    Rows are versioned by their source position, and the latest takes precedence. The table's
    contents are therefore independent of batch boundaries and write order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""
            {RESULT_SCHEMA}, n_tokens bigint, positive_hits bigint, negative_hits bigint,
            origin int, arrived_at timestamp, {POSITION_SCHEMA}"""
        super().__init__(spark, path, schema, ["tweet_id"], ["origin", *ARRIVAL_ORDER])

    def upsert_archived(self, results: DataFrame) -> None:
        """Upsert results from the archive. Expects one row per tweet, with `received_at`."""
        version = _version(F.lit(_ARCHIVE), []) | {"arrived_at": F.col("received_at")}
        self.upsert(results.withColumns(version), unique=True)

    def upsert_live(
        self,
        results: DataFrame,
        batch: Batch | None = None,
        order: Sequence[str] = ARRIVAL_ORDER,
    ) -> None:
        """Upsert scored messages, versioned by the arrival-order columns listed in `order`.

        A row whose optional `deleted` column is true permanently deletes its tweet.
        """
        deleted = F.col("deleted") if "deleted" in results.columns else F.lit(False)
        origin = F.when(deleted, _DELETION).otherwise(_LIVE)
        self.upsert(results.withColumns(_version(origin, order)), batch)

    def results(self) -> DataFrame:
        return self.read().select(*RESULT_COLUMNS)

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Return one row per distinct requested `tweet_id`, with its result and a `found` flag.

        The table is filtered to the requested ids first, so small lookups avoid a full shuffle.
        """
        id_filter = in_list_predicate_if_small(requests, "tweet_id")
        stored = self.read_matching(requests, "tweet_id", id_filter).select(
            *RESULT_COLUMNS
        )
        joined = requests.select("tweet_id").distinct().join(stored, "tweet_id", "left")
        return joined.withColumn("found", F.col("sentiment").isNotNull())


def _version(origin: Column, order: Sequence[str]) -> dict[str, Column]:
    return {
        "origin": origin,
        **{name: F.lit(None) for name in ARRIVAL_ORDER if name not in order},
    }


class ResultLog(SegmentedTable):
    """Stores one result per accepted message, including duplicate tweets."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{POSITION_SCHEMA}, arrived_at timestamp, {RESULT_SCHEMA}"
        )

    def load_by_hour(self, results: DataFrame) -> None:
        """Replace the log with scored messages, writing one segment per UTC arrival hour."""
        hourly = results.withColumn("hour_no", period_index("arrived_at", HOUR))
        self.replace_parts(hourly.hint("rebalance", "hour_no"), F.col("hour_no"))

    def drop_superseded(self, cutoff: datetime) -> None:
        """Deduplicate the results that arrived before `cutoff`, keeping the latest per tweet.

        Segments containing such results are rewritten as one; the others are left untouched.
        """
        segments = self.segments()
        if not segments:
            return
        is_old = F.col("arrived_at") < F.lit(cutoff)
        folder = F.regexp_extract("_metadata.file_path", r".*/(data/.+)/[^/]+", 1)
        folders = self.scan(segments).filter(is_old).select(folder).distinct()
        affected_folders = {name for (name,) in folders.collect()}
        old_segments = [
            segment for segment in segments if segment.folder in affected_folders
        ]
        if old_segments:
            df = self.scan(old_segments)
            deduplicated = last_per_key(df.filter(is_old), ["tweet_id"], ARRIVAL_ORDER)
            self.replace(
                deduplicated.union(df.filter(~is_old)).hint("rebalance"), old_segments
            )


class Quarantine(SegmentedTable):
    """Stores messages that could not be scored, with the rejection reason and raw payload."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{POSITION_SCHEMA}, reason string, msg_value string"
        )
