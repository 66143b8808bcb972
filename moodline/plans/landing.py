"""Score a landing directory of JSON Lines files by day, so that any day can be reprocessed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from moodline.operators.scoring import RESULT_COLUMNS, score
from moodline.operators.statuses import ACCEPTED, quarantined, classify_messages
from moodline.sources.feed import read_landing
from moodline.sources.word_lists import WordLists
from moodline.storage.segments import SegmentedTable
from moodline.storage.sentiment import RESULT_SCHEMA
from moodline.workspace import cached


class DailyOutput:
    """The `results` and `rejects` tables for a landing directory, each partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.results = SegmentedTable(
            spark, f"{path}/results", f"landing_day date, {RESULT_SCHEMA}"
        )
        self.rejects = SegmentedTable(
            spark, f"{path}/rejects", "landing_day date, reason string, raw_line string"
        )


def replay_landing(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    word_lists: WordLists,
    days: Sequence[date] | None = None,
) -> DailyOutput:
    """Score the lines for `days` (all by default) and overwrite only those output partitions."""
    output = DailyOutput(spark, output_path)
    landing_day = F.col("landing_day")
    partitions = None if days is None else [day.isoformat() for day in days]
    with cached(
        classify_messages(read_landing(spark, landing_path, days), "raw_line")
    ) as lines:
        scored = score(lines.filter(F.col("outcome") == ACCEPTED), word_lists)
        output.results.replace_parts(
            scored.select(landing_day, *RESULT_COLUMNS), landing_day, partitions
        )
        output.rejects.replace_parts(quarantined(lines), landing_day, partitions)
    return output
