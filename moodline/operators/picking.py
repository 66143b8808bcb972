"""Deduplication and top-N per group. Each operator reduces its input before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Up to this rank, Spark applies the window group limit map-side, before the shuffle.
MAX_TOP_N = 1_000


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. The remaining columns break ties."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)


def get_latest_deliveries(tweets: DataFrame) -> DataFrame:
    """Deduplicate by `tweet_id`, keeping the row with the latest `received_at`."""
    return _deduplicate_deliveries(tweets, "max_by")


def get_earliest_deliveries(tweets: DataFrame) -> DataFrame:
    """Deduplicate by `tweet_id`, keeping the row with the earliest `received_at`."""
    return _deduplicate_deliveries(tweets, "min_by")


def _deduplicate_deliveries(tweets: DataFrame, agg_func: str) -> DataFrame:
    # Tied rows are exact duplicates, so each column can be aggregated independently. Spark can
    # then prune unused columns, and use hash aggregation if the rest are fixed-width.
    other_columns = (name for name in tweets.columns if name != "tweet_id")
    aggs = (
        F.expr(f"{agg_func}(`{name}`, received_at) AS `{name}`")
        for name in other_columns
    )
    return tweets.groupBy("tweet_id").agg(*aggs)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the top `places` rows per group, with their 1-based rank in the `place` column."""
    if not 1 <= places <= MAX_TOP_N:
        raise ValueError(f"places must be from 1 to {MAX_TOP_N}")
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= places)
