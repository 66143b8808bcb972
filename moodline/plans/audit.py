"""Reconcile a dump of a wide-column sentiment store with its sources and generate repairs."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.binary import long_to_bytes
from moodline.functions.text import digest
from moodline.operators.picking import last_per_key
from moodline.operators.scoring import RESULT_COLUMNS, filter_scorable, score
from moodline.operators.statuses import DELETION_NOTICE, accepted, parse_statuses
from moodline.plans.cells import FAMILY, QUALIFIERS, to_cells
from moodline.sources.tables import Tables
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.workspace import materialize, new_output_path

PUT = "put"
DELETE = "delete"

# Version timestamp for repairs, unless the store holds a later cell for the same tweet.
REPAIR_TIME = datetime(2024, 3, 20, tzinfo=UTC)


def build_expected_rows(tables: Tables) -> DataFrame:
    """Build the expected store contents: a result or a `deleted` flag for each tweet.

    Regardless of timestamps, deletion notices override messages, and both override the archive.
    """
    archived = filter_scorable(tables.read("tweets")).select(
        "tweet_id",
        F.col("text").alias("tweet_text"),
        F.col("received_at").alias("arrived_at"),
    )
    messages = accepted(tables.read_spread("topic_messages"))
    deletions = parse_statuses(
        tables.read_spread("feed_lines"), "raw_line", DELETION_NOTICE
    )
    messages = messages.selectExpr(
        "tweet_id", "tweet_text", *ARRIVAL_ORDER, "true AS live"
    )
    deletions = deletions.selectExpr(
        "json.delete.status.id AS tweet_id", "true AS deleted"
    ).dropna()
    inputs = archived.unionByName(messages, allowMissingColumns=True)
    inputs = inputs.unionByName(deletions, allowMissingColumns=True)
    current = last_per_key(inputs, ["tweet_id"], ["deleted", "live", *ARRIVAL_ORDER])
    return score(current, tables.word_lists).select(*RESULT_COLUMNS, "deleted")


def resolve_stored_rows(cells: DataFrame) -> DataFrame:
    """Resolve versioned cells into one row per tweet. Text is shuffled only as a digest.

    A tombstone masks the cells in its row written at or before it. `last_written_at` is null if
    all are masked, and `last_touched_at` is the timestamp of the row's latest cell of any kind.
    """
    written_at = F.col("written_at")
    value = F.col("cell_value")
    is_put = F.col("cell_kind") == PUT
    deleted_at = F.max(F.when(F.col("cell_kind") == DELETE, written_at))

    def null_if_deleted(timestamp: Column, expr: Column) -> Column:
        return F.when(deleted_at.isNull() | (timestamp > deleted_at), expr)

    def latest_visible(qualifier: str, expr: Column) -> Column:
        version = F.when(is_put & (F.col("qualifier") == qualifier), written_at)
        return null_if_deleted(F.max(version), F.max_by(expr, version))

    num_populated = sum(
        latest_visible(name, F.length(value)).isNotNull().cast("int")
        for name in QUALIFIERS
    )
    last_put_at = F.max(F.when(is_put, written_at))
    return (
        cells.filter(F.col("family") == FAMILY)
        .groupBy(F.col("row_key").alias("tweet_id"))
        .agg(
            latest_visible("tweet_text", digest(value)).alias("stored_digest"),
            latest_visible("sentiment", value).alias("stored_sentiment"),
            (num_populated == len(QUALIFIERS)).alias("complete"),
            null_if_deleted(last_put_at, last_put_at).alias("last_written_at"),
            F.max(written_at).alias("last_touched_at"),
        )
    )


def find_discrepancies(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return mismatched tweets with the columns from both sides and the most severe `finding`."""
    is_stored = F.col("last_written_at").isNotNull()
    is_expected = F.col("tweet_text").isNotNull()
    finding = (
        F.when(~is_stored, F.when(is_expected, "missing"))
        .when(F.col("deleted"), "undeleted")
        .when(~is_expected, "orphan")
        .when(~F.col("complete"), "incomplete")
        .when(F.col("stored_digest") != digest("tweet_text"), "stale_text")
        .when(F.col("stored_sentiment") != F.col("sentiment"), "stale_label")
    )
    compared = expected.join(stored, "tweet_id", "full").withColumn("finding", finding)
    return compared.dropna(subset="finding").withColumn(
        "expected_sentiment", F.when(is_expected, F.col("sentiment"))
    )


def repairs(findings: DataFrame, run_time: datetime = REPAIR_TIME) -> DataFrame:
    """The cells, as bytes, that clear the findings. Orphans may be another writer's, and stay."""
    next_version = F.col("last_touched_at") + F.lit(timedelta(milliseconds=1))
    to_repair = materialize(
        findings.filter(F.col("finding") != "orphan").select(
            *RESULT_COLUMNS,
            F.greatest(F.lit(run_time), next_version).alias("written_at"),
            F.when(F.col("finding") == "undeleted", DELETE)
            .otherwise(PUT)
            .alias("cell_kind"),
        )
    )
    tombstones = to_repair.filter(F.col("cell_kind") == DELETE).select(
        long_to_bytes(F.col("tweet_id")).alias("row_key"),
        F.lit(FAMILY).alias("family"),
        F.lit("").alias("qualifier"),
        "written_at",
        "cell_kind",
    )
    puts = to_cells(
        to_repair.filter(F.col("cell_kind") == PUT), keep=["written_at", "cell_kind"]
    )
    return tombstones.unionByName(puts, allowMissingColumns=True)


def _run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return find_discrepancies(
        build_expected_rows(tables), resolve_stored_rows(tables.read("store_cells"))
    )


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, stale, incomplete, undeleted and orphaned rows in a store dump."""
    return _run_audit(spark, data_dir).select(
        "tweet_id",
        "finding",
        "stored_sentiment",
        "expected_sentiment",
        "last_written_at",
    )


def store_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = REPAIR_TIME
) -> DataFrame:
    """Export the puts and tombstones that repair a store, and return them hex-encoded."""
    mutations = repairs(_run_audit(spark, data_dir), run_time)
    output_path = new_output_path(spark, "repairs")
    mutations.orderBy("row_key", "qualifier").write.parquet(output_path)
    exported = spark.read.schema(mutations.schema).parquet(output_path)
    return exported.withColumns(
        {name: F.hex(name) for name in ("row_key", "cell_value")}
    )
