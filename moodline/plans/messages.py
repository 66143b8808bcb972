"""Batch jobs over retained topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.text import digest
from moodline.operators.runs import number_runs
from moodline.operators.scoring import score
from moodline.operators.statuses import accepted, quarantined, classify_messages
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS
from moodline.storage.segments import SegmentedTable
from moodline.storage.sentiment import Quarantine
from moodline.workspace import materialize, new_output_path

HISTORY_SCHEMA = """
    tweet_id bigint, version_no int, valid_from timestamp, valid_to timestamp,
    deliveries bigint, sentiment string, flipped boolean"""


def build_text_history(scored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a tweet's messages with the same text.

    A version is valid until the next arrives. `flipped` marks a label change from the previous one.
    """
    text_digest = digest("tweet_text").alias("text")
    projected = scored.select("tweet_id", *ARRIVAL_ORDER, "sentiment", text_digest)
    numbered = number_runs(materialize(projected), "tweet_id", ARRIVAL_ORDER, "text")
    # Replicate each version's first message to both adjacent versions to avoid a per-tweet window.
    version_offsets = F.when(F.col("run_position") == 1, F.lit([-1, 0, 1])).otherwise(
        F.lit([0])
    )
    version_offset = F.col("step")
    versions = (
        numbered.withColumn("step", F.explode(version_offsets))
        .withColumn("version_no", (F.col("run_no") + version_offset).cast("int"))
        .filter(F.col("version_no") > 0)
        .groupBy("tweet_id", "version_no")
        .agg(
            F.min(F.when(version_offset == 0, F.col("arrived_at"))).alias("valid_from"),
            F.min(F.when(version_offset == -1, F.col("arrived_at"))).alias("valid_to"),
            F.count_if(version_offset == 0).alias("deliveries"),
            F.min(F.when(version_offset == 0, F.col("sentiment"))).alias("sentiment"),
            F.min(F.when(version_offset == 1, F.col("sentiment"))).alias("previous"),
        )
    )
    label_changed = F.coalesce(F.col("sentiment") != F.col("previous"), F.lit(False))
    return (
        versions.filter(F.col("deliveries") > 0)
        .withColumn("flipped", label_changed)
        .drop("previous")
    )


def message_parse_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that are well-formed English statuses, with their tweet id and text."""
    messages = Tables(spark, data_dir).read_spread("topic_messages")
    return accepted(messages).select(
        *POSITION_COLUMNS, "arrived_at", "tweet_id", "tweet_text"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table, with the rejection reason."""
    table = Quarantine(spark, new_output_path(spark, "quarantine"))
    table.replace(
        quarantined(
            classify_messages(Tables(spark, data_dir).read_spread("topic_messages"))
        )
    )
    return table.read()


def sentiment_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tweet's text versions and labels, preserving history that upserts overwrite."""
    tables = Tables(spark, data_dir)
    scored = score(accepted(tables.read_spread("topic_messages")), tables.word_lists)
    history = SegmentedTable(spark, new_output_path(spark, "history"), HISTORY_SCHEMA)
    history.replace(build_text_history(scored))
    return history.read()
