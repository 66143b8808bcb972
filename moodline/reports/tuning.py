"""Reports for tuning the producer and analyzer: keywords, connections and the batch interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import MICROS, floor_div, period_index
from moodline.functions.strict_json import INTEGER, may_contain_keys, with_parsed_object
from moodline.operators.statuses import is_accepted, statuses
from moodline.operators.tracking import filter_tracked
from moodline.sources.tables import Tables
from moodline.sources.track_terms import TrackTerms

INTERVAL_CHOICES = (1, 2, 5, 10, 30, 60)

# A healthy connection sends at least a keep-alive line within this many seconds.
STALL_SECONDS = 90

_CONNECTION_NOTICES = {
    "warning": {"percent_full": INTEGER},
    "disconnect": {"code": INTEGER},
}


def audit_terms(feed: DataFrame, terms: TrackTerms) -> DataFrame:
    """Count the statuses each term matches, and those no other term matches (`sole_statuses`).

    A 'redundant' term has no exclusive matches. Remove such terms one at a time, since two may be
    redundant only because they overlap each other.
    """
    matches = filter_tracked(statuses(feed, "raw_line"), terms).select(
        F.explode("terms").alias("term"),
        is_accepted().alias("is_english"),
        (F.size("terms") == 1).alias("is_sole"),
        F.octet_length("raw_line").alias("bytes"),
    )
    traffic = matches.groupBy("term").agg(
        F.count("*").alias("statuses"),
        F.count_if("is_english").alias("english_statuses"),
        F.count_if("is_sole").alias("sole_statuses"),
        F.sum("bytes").alias("payload_bytes"),
    )
    verdict = (
        F.when(F.col("statuses") == 0, "unused")
        .when(F.col("sole_statuses") == 0, "redundant")
        .otherwise("needed")
    )
    all_terms = terms.table.select("term").distinct()
    return (
        all_terms.join(traffic, "term", "left").fillna(0).withColumn("verdict", verdict)
    )


def summarize_connections(
    feed: DataFrame, stall_seconds: int = STALL_SECONDS
) -> DataFrame:
    """Return each connection's time range, stalls, peak server queue usage and disconnect code."""
    line = F.col("raw_line")
    candidates = feed.withColumn(
        "notice", F.when(may_contain_keys(line, *_CONNECTION_NOTICES), line)
    )
    code = F.col("json.disconnect.code")
    # Pre-aggregate into buckets of `stall_seconds`, since a stall always crosses a bucket boundary.
    # The window's sort then scales with connection duration rather than traffic.
    buckets = (
        with_parsed_object(candidates, "notice", _CONNECTION_NOTICES, "json")
        .groupBy("connection_id", period_index("received_at", stall_seconds))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("lines"),
            F.max("json.warning.percent_full").alias("percent_full"),
            F.max(F.when(code.isNotNull(), F.struct("line_no", code))).alias(
                "disconnect"
            ),
        )
    )
    prev_last_at = F.lag("last_at").over(
        Window.partitionBy("connection_id").orderBy("first_at")
    )
    gap_micros = F.unix_micros("first_at") - F.unix_micros(prev_last_at)
    return (
        buckets.withColumn(
            "stall", F.when(gap_micros >= stall_seconds * MICROS, gap_micros)
        )
        .groupBy("connection_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("lines").alias("lines"),
            F.count("stall").alias("stalls"),
            (F.max("stall") / MICROS).alias("longest_stall_seconds"),
            F.max("percent_full").alias("peak_percent_full"),
            F.max("disconnect")["code"].alias("disconnect_code"),
        )
    )


def compute_batch_sizes(
    messages: DataFrame, intervals: Sequence[int] = INTERVAL_CHOICES
) -> DataFrame:
    """Return the mean and peak size of non-empty batches for each batch interval.

    Each task reads one topic partition, so `peak_partition_messages` is the largest task input.
    """
    partition_cols = ("topic", "partition_no")
    sum_exprs = [F.sum(name).alias(name) for name in ("messages", "bytes")]
    per_second = messages.groupBy(
        *partition_cols, period_index("arrived_at", 1).alias("second")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("bytes"),
    )
    return (
        per_second.withColumn(
            "interval_seconds", F.explode(F.lit(sorted(set(intervals))))
        )
        .withColumn("batch_no", floor_div(F.col("second"), F.col("interval_seconds")))
        .groupBy("interval_seconds", "batch_no", *partition_cols)
        .agg(*sum_exprs)
        .groupBy("interval_seconds", "batch_no")
        .agg(*sum_exprs, F.max("messages").alias("fullest"))
        .groupBy("interval_seconds")
        .agg(
            F.count("*").alias("batches"),
            F.avg("messages").alias("mean_messages"),
            F.max("messages").alias("peak_messages"),
            F.max("fullest").alias("peak_partition_messages"),
            F.max("bytes").alias("peak_bytes"),
        )
    )


def track_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the traffic matched by each tracked keyword, and which keywords could be dropped."""
    tables = Tables(spark, data_dir)
    return audit_terms(tables.read_spread("feed_lines"), tables.track_terms)


def feed_connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed connection stalled, lagged or was disconnected."""
    return summarize_connections(Tables(spark, data_dir).read("feed_lines"))


def batch_interval_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the analyzer's expected batch sizes for several batch intervals."""
    return compute_batch_sizes(Tables(spark, data_dir).read("topic_messages"))
