"""The sentiment table as wide-column cells: one row key per tweet, five cells in one family."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.binary import (
    bytes_to_float,
    bytes_to_long,
    float_to_bytes,
    long_to_bytes,
)
from moodline.plans.store import open_backfilled_table
from moodline.sources.tables import Tables
from moodline.storage.sentiment import POSITION_SCHEMA
from moodline.workspace import new_output_path

# The store's column family and its qualifiers.
FAMILY = "tweet"
QUALIFIERS = (
    "tweet_text",
    "tweet_keywords",
    "positive_score",
    "negative_score",
    "sentiment",
)
FLOAT_QUALIFIERS = ("positive_score", "negative_score")

CELL_SCHEMA = "row_key binary, family string, qualifier string, cell_value binary"
DUMP_SCHEMA = f"{CELL_SCHEMA}, version struct<arrived_at timestamp, {POSITION_SCHEMA}>"


def to_cells(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each result into five cells in qualifier order, copying `keep` columns to each."""

    def encode_cell(qualifier: str) -> Column:
        column = F.col(qualifier)
        value = (
            float_to_bytes(column)
            if qualifier in FLOAT_QUALIFIERS
            else column.cast("binary")
        )
        return F.struct(F.lit(qualifier).alias("qualifier"), value.alias("cell_value"))

    return results.select(
        long_to_bytes(F.col("tweet_id")).alias("row_key"),
        F.lit(FAMILY).alias("family"),
        F.inline(F.array(*map(encode_cell, sorted(QUALIFIERS)))),
        *keep,
    )


def from_cells(cells: DataFrame) -> DataFrame:
    """Decode each cell's latest `version` into one result per row key, with a `versions` count."""

    def decode_latest(qualifier: str) -> Column:
        matches_qualifier = F.col("qualifier") == qualifier
        value = F.max_by("cell_value", F.when(matches_qualifier, F.col("version")))
        decoded = (
            bytes_to_float(value)
            if qualifier in FLOAT_QUALIFIERS
            else value.cast("string")
        )
        return decoded.alias(qualifier)

    version_count = F.count_if(F.col("qualifier") == "sentiment").alias("versions")
    grouped = cells.filter(F.col("family") == FAMILY).groupBy("row_key")
    decoded = grouped.agg(*map(decode_latest, QUALIFIERS), version_count)
    tweet_id = bytes_to_long(F.col("row_key")).alias("tweet_id")
    return decoded.select(tweet_id, *QUALIFIERS, "versions")


def export_cells(results: DataFrame, output_path: str) -> DataFrame:
    """Write cells as bulk load files, sorted by row key and qualifier, with disjoint key ranges."""
    # Sort before exploding into cells, so only a fifth as many rows are sorted.
    # Unsigned byte order puts negative ids last.
    to_cells(results.orderBy(F.col("tweet_id") < 0, "tweet_id")).write.parquet(
        output_path
    )
    return results.sparkSession.read.schema(CELL_SCHEMA).parquet(output_path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dump of versioned cells back into typed results."""
    return from_cells(spark.read.schema(DUMP_SCHEMA).parquet(path))


def result_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentiment table as cells for a bulk load, and return them hex-encoded."""
    results = open_backfilled_table(Tables(spark, data_dir)).results()
    cells = export_cells(results, new_output_path(spark, "cells"))
    return cells.withColumns({name: F.hex(name) for name in ("row_key", "cell_value")})
