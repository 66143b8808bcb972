"""Readers for the raw feed landed by a collector, as Parquet or JSON Lines text files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.sources.tables import SCHEMAS, stream_parquet

FEED_FORMATS = ("parquet", "text")


def stream_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the files that land in `path`. Pass each micro-batch through `feed_lines`.

    Each text file is treated as one connection, with its modification time as `received_at`.
    It is read line by line, and split across tasks if it is large.
    """
    if file_format == "parquet":
        return stream_parquet(spark, path, SCHEMAS["feed_lines"], options)
    lines = spark.readStream.options(**(options or {})).text(path)
    return lines.select(
        F.xxhash64("_metadata.file_path").alias("connection_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("raw_line"),
    )


def feed_lines(batch: DataFrame) -> DataFrame:
    """Normalize a `stream_feed` micro-batch to line_no, connection_id, received_at and raw_line.

    The lines of a text file are numbered from 1, regardless of split boundaries: the first pass
    counts the lines per split, and the second offsets each split by the lines that precede it.
    """
    if "line_no" in batch.columns:
        return batch
    split_keys = ["connection_id", "split_start"]
    indexed = batch.withColumn("row_no", F.monotonically_increasing_id())
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(split_keys[0]).orderBy(split_keys[1])
    )
    offsets = indexed.groupBy(*split_keys).agg(
        (running_count - F.max("row_no")).alias("shift")
    )
    # The offsets have one row per split, so they are small enough to broadcast.
    joined = indexed.join(F.broadcast(offsets), split_keys)
    line_no = (F.col("row_no") + F.col("shift")).alias("line_no")
    return joined.select(line_no, "connection_id", "received_at", "raw_line")


def read_landing(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read raw_line and landing_day from text files in `landing_day=YYYY-MM-DD` subfolders."""
    landing = spark.read.schema("raw_line string, landing_day date").option(
        "basePath", path
    )
    landing = landing.text(path)
    return landing if days is None else landing.filter(F.col("landing_day").isin(*days))
