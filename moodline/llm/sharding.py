"""Shard a corpus with best-fit-decreasing bin packing, keeping each document group together.

Bin packing is sequential, but it needs only a histogram of group sizes, which is all that is
collected to the driver. Since n distinct sizes total at least n^2/2 bytes, the histogram grows at
worst roughly as the square root of the corpus size. The resulting plan maps each range of equally
sized groups to a shard, and documents are joined to their range by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.best_fit import best_fit_decreasing, capacity_for
from moodline.llm.columns import content_hash, text_or_empty, row_struct
from moodline.operators.joins import lookup
from moodline.operators.runs import number_rows
from moodline.workspace import materialize

# Documents are joined to the plan in buckets of this many ranks, so no size becomes a hot join key.
_RANK_BUCKET_SIZE = 256
_PLAN_COLUMNS = ("bytes", "rows", "first", "last", "shard", "first_slot")


def pack_shards(docs: DataFrame, capacity: int, group_col: str = "text") -> DataFrame:
    """Assign (doc_id, text) rows to shards of `capacity` bytes using best fit decreasing.

    Returns a manifest with one row per input row: (doc_id, key, size, text_crc32, shard, slot).
    `size` is the UTF-8 byte length of the text plus one for a separator. Shards, and the slots
    within each, are numbered consecutively from 0. Rows with the same `group_col` value get
    adjacent slots in one shard; a group that exceeds the capacity gets its own shard. Ties between
    shards go to the first one, and equally sized groups are ordered by hash.

    A null text or group is treated as the empty string. Duplicate rows and null ids get slots like
    any other row. Other columns are ignored, and empty input returns an empty manifest.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _pack(docs, group_col, lambda histogram: capacity)


def balance_shards(
    docs: DataFrame, n_shards: int, group_col: str = "text"
) -> DataFrame:
    """Balance shard sizes by packing as in `pack_shards` with just enough capacity for `n_shards`."""
    if n_shards < 1:
        raise ValueError("shards must be positive")
    return _pack(docs, group_col, lambda histogram: capacity_for(histogram, n_shards))


def write_shards(docs: DataFrame, manifest: DataFrame, output_dir: str) -> None:
    """Write the documents to a new `output_dir` as Parquet, partitioned by shard.

    Each file holds a sorted range of slots, so multiple tasks can write one shard. Input columns
    named `shard` or `slot` are replaced. Rows with the same id and text are treated as identical.
    """
    rows = docs.drop("shard", "slot")
    keyed_rows = rows.select(
        content_hash(F.col("doc_id"), text_or_empty()).alias("key"), row_struct()
    )
    (
        manifest.join(keyed_rows.dropDuplicates(["key"]), "key")
        .select("row.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def _pack(
    docs: DataFrame,
    group_col: str,
    choose_capacity: Callable[[Sequence[tuple[int, int]]], int],
) -> DataFrame:
    text = text_or_empty()
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            content_hash(F.col("doc_id"), text).alias("key"),
            content_hash(F.coalesce(F.col(group_col).cast("string"), F.lit(""))).alias(
                "group"
            ),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    group_size = F.struct(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    ).alias("extent")
    multi_row_groups = materialize(
        doc_sizes.groupBy("group").agg(group_size).filter(F.col("extent.rows") > 1)
    )
    singleton_size = F.struct(
        F.col("size").alias("bytes"), F.lit(1).cast("long").alias("rows")
    )
    with_group_size = lookup(doc_sizes, multi_row_groups, "group").withColumn(
        "extent", F.coalesce("extent", singleton_size)
    )
    ranked = number_rows(
        with_group_size, "extent", ["group", "doc_id", "key", "row_no"]
    )

    rank = F.col("position") - 1
    first = F.col("first")
    last = F.col("last")
    rank_buckets = F.sequence(
        F.floor(first / _RANK_BUCKET_SIZE), F.floor(last / _RANK_BUCKET_SIZE)
    )
    plan = _plan_shards(ranked, choose_capacity).withColumn(
        "stretch", F.explode(rank_buckets)
    )
    return (
        ranked.select(
            "*", "extent.*", F.floor(rank / _RANK_BUCKET_SIZE).alias("stretch")
        )
        .join(plan, ["bytes", "rows", "stretch"])
        .filter(rank.between(first, last))
        .withColumns(
            {
                "shard": F.col("shard").cast("int"),
                "slot": rank - first + plan.first_slot,
            }
        )
        .select("doc_id", "key", "size", "text_crc32", "shard", "slot")
    )


def _plan_shards(
    ranked: DataFrame, choose_capacity: Callable[[Sequence[tuple[int, int]]], int]
) -> DataFrame:
    """Map rank ranges [first, last] within each (bytes, rows) group size to a shard and first slot."""
    size_counts = ranked.groupBy("extent.bytes", "extent.rows").count().toArrow()
    size_counts = size_counts.sort_by([("bytes", "descending"), ("rows", "ascending")])
    sizes, group_rows, doc_counts = (
        column.to_numpy() for column in size_counts.columns
    )
    histogram = list(zip(sizes.tolist(), (doc_counts // group_rows).tolist()))

    ranges, next_slot = [], Counter()
    for idx, first_group, n_groups, shard in best_fit_decreasing(
        histogram, choose_capacity(histogram)
    ):
        start = first_group * group_rows[idx]
        length = n_groups * group_rows[idx]
        ranges.append(
            (
                sizes[idx],
                group_rows[idx],
                start,
                start + length - 1,
                shard,
                next_slot[shard],
            )
        )
        next_slot[shard] += length
    columns = np.array(ranges, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T
    return ranked.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLAN_COLUMNS, columns)))
    )
