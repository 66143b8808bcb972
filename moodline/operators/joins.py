"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.files import SharedPath
from moodline.workspace import materialize

# Session config: the maximum Parquet size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES_SETTING = "spark.moodline.broadcastBytes"
BROADCAST_BYTES = 8 * 2**20

# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
SPLITS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the files that `stored` is read from are small enough to send to every executor."""
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))
    files = df.inputFiles()
    sizes = (SharedPath(spark, unquote(file)).size() for file in files)
    return bool(files) and all(total <= limit for total in accumulate(sizes))


class SkewJoiner:
    """Joins on a possibly skewed key. Reuse an instance in loops to detect hot keys only once."""

    def __init__(self, df: DataFrame, key: str):
        self._rows = df
        self._key = key

    def join(self, table: DataFrame, how: str, broadcast: bool) -> DataFrame:
        """Join a table with few rows per key, using a salted join unless `broadcast` is set."""
        if broadcast:
            return self._rows.join(F.broadcast(table), self._key, how)
        hot_keys = F.broadcast(self._hot_keys)
        num_salts = F.coalesce("_salts", F.lit(1))
        # Salting by input partition ID spreads even identical rows and is stable across retries.
        salt = F.spark_partition_id() % num_salts
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        salted = (
            self._rows.join(hot_keys, self._key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        replicated = (
            table.join(hot_keys, self._key, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted.join(replicated, [self._key, "_salt"], how).drop("_salt")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Keys that exceed one salt bucket, with the number of buckets each needs in `_salts`.

        The number of hot keys and their total extra replicas in the lookup table both stay below
        the shuffle partition count times `SPLITS_PER_PARTITION`, regardless of data size.
        """
        partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = self._rows.groupBy(self._key).agg(F.count("*").alias("_rows"))
        fraction = F.col("_rows") / counts.select(F.sum("_rows")).scalar()
        num_salts = (
            F.ceil(fraction * partitions * SPLITS_PER_PARTITION)
            .cast("int")
            .alias("_salts")
        )
        return materialize(
            counts.select(self._key, num_salts).filter(F.col("_salts") > 1)
        )


def lookup(df: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join `df` to a materialized table with few rows per key. Keys in `df` must be non-null."""
    return SkewJoiner(df, key).join(table, how, fits_broadcast(table))


def lookup_by_key_array(
    df: DataFrame, keys: Column, table: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, an array of all `table` rows whose `key` is in the row's `keys` array.

    Use this for lookup lists that are too large to embed in the query plan.
    """
    if df.isStreaming:
        raise ValueError(
            "a list of this length needs a join: apply it inside foreachBatch"
        )
    with_row_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    exploded_keys = with_row_ids.select(
        "_row", F.explode(F.array_distinct(keys)).alias(key)
    )
    matches = (
        lookup(exploded_keys, materialize(table), key, "inner")
        .groupBy("_row")
        .agg(F.collect_list(F.struct(*table.columns)).alias(output_col))
    )
    joined = with_row_ids.join(matches, "_row", "left").drop("_row")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))
