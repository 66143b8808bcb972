"""Pre-join filters that avoid scanning or shuffling rows whose join keys cannot match.

Each filter allows false positives but no false negatives, and has a bounded size regardless of
the number of keys.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_VALUES = 500

# Caps a Bloom filter at 2**20 rows of 16 bytes. The false positive rate is 5% at ten million keys.
_BLOOM_ADDRESS_BITS = 20


def in_list_predicate(
    values: Collection[int], column: str, one_by_one: bool = False
) -> Column:
    """Build a predicate that matches a short list of integers.

    Parquet page skipping uses only the min and max of an IN list, but every value of an OR chain.
    `one_by_one` builds an OR chain, which is slower to compile and only pays off on large tables.
    """
    if not values:
        return F.lit(False)
    if one_by_one:
        return F.expr(
            " OR ".join(f"`{column}` = {value:d}L" for value in sorted(values))
        )
    return F.expr(f"`{column}` IN ({', '.join(f'{value:d}L' for value in values)})")


def in_list_predicate_if_small(keys_df: DataFrame, column: str) -> Column:
    """Build an IN predicate for the keys, or an always-true predicate if there are too many."""
    values = [value for (value,) in keys_df.select(column).take(MAX_IN_LIST_VALUES + 1)]
    return (
        F.col(column).isin(values) if len(values) <= MAX_IN_LIST_VALUES else F.lit(True)
    )


def range_predicate(keys_df: DataFrame, column: str, num_buckets: int) -> Column:
    """Split the integer keys into equal-width buckets and match each bucket's min/max range."""
    bounds = (F.min(column), F.max(column))
    min_key, max_key = keys_df.select(*bounds).first()
    if num_buckets == 1 or min_key is None:
        return F.col(column).between(min_key, max_key)
    bucket_id = F.expr(f"`{column}` div {(max_key - min_key) // num_buckets + 1}")
    ranges = keys_df.dropna(subset=column).groupBy(bucket_id).agg(*bounds).collect()
    clauses = (
        f"(`{column}` >= {low} AND `{column}` <= {high})"
        for _, low, high in sorted(ranges)
    )
    return F.expr(" OR ".join(clauses))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter rows with a broadcast Bloom filter of the keys, stored as 64-bit blocks."""
    hashed = f"xxhash64(`{column}`)"
    block_id = F.expr(f"shiftrightunsigned({hashed}, {64 - _BLOOM_ADDRESS_BITS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hashed} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    blocks = keys_df.groupBy(block_id.alias("_cell")).agg(
        F.bit_or(mask).alias("_marked")
    )
    probed = df.withColumn("_cell", block_id).join(F.broadcast(blocks), "_cell")
    return probed.filter(F.col("_marked").bitwiseAND(mask) == mask).drop(
        "_cell", "_marked"
    )
