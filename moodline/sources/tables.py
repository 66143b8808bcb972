"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodline.files import SharedPath
from moodline.sources.track_terms import TrackTerms
from moodline.sources.word_lists import STOP, WordLists

SCHEMAS = {
    "topic_messages": """
        topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp,
        msg_key string, msg_value string""",
    "feed_lines": "line_no bigint, connection_id bigint, received_at timestamp, raw_line string",
    "tweets": """
        tweet_id bigint, received_at timestamp, created_at timestamp, lang string, text string,
        user_id bigint, screen_name string, followers_count bigint, utc_offset int,
        client_app string, reply_to_id bigint, reply_to_user_id bigint, retweet_of_id bigint,
        retweet_of_user_id bigint, hashtags array<string>, mentions array<string>,
        urls array<string>, geo struct<lon: double, lat: double>""",
    "tweet_labels": "tweet_id bigint, annotator_id bigint, label string, labeled_at timestamp",
    "lexicon": "word string, polarity string, line_no bigint",
    "lexicon_edits": """
        edit_no bigint, effective_at timestamp, polarity string, word string, edit_kind string""",
    "track_terms": "term_no bigint, term string",
    "store_cells": """
        row_key bigint, family string, qualifier string, written_at timestamp,
        cell_kind string, cell_value string""",
    "documents": "doc_id bigint, text string, lang string",
}

# Parsing or scoring this many bytes of Parquet outweighs the task startup overhead.
MIN_BYTES_PER_TASK = 512 * 2**10
# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 * 2**20

# Session config for the maximum input bytes per micro-batch. Defaults to one split per core.
BATCH_BYTES_SETTING = "spark.moodline.batchBytes"
BATCH_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True)
class Tables:
    """A data directory with one Parquet file or directory per table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table to parse or score before any shuffle; see `repartition_if_unsplittable`."""
        return repartition_if_unsplittable(self.read(name), self.path(name))

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name], options)

    @cached_property
    def word_lists(self) -> WordLists:
        return WordLists.from_table(self.read("lexicon"))

    @cached_property
    def stop_list(self) -> WordLists:
        """The stop list only, for jobs that do not need the positive and negative lists."""
        return WordLists.from_table(self.read("lexicon"), needed=[STOP])

    @cached_property
    def track_terms(self) -> TrackTerms:
        return TrackTerms.from_table(self.read("track_terms"))


def with_batch_size_limit(
    spark: SparkSession, options: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Add per-trigger limits to the reader options, unless `options` already sets one.

    A backlog is still read in full, but only one batch is cached at a time or retried on failure.
    File sources are limited by bytes, and Kafka by message count, assuming 1 KB per message.
    """
    options = dict(options or {})
    if any(name.lower().endswith("pertrigger") for name in options):
        return options
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    limits = {
        "maxBytesPerTrigger": str(max_bytes),
        "maxOffsetsPerTrigger": str(1 + max_bytes // 1_000),
    }
    return limits | options


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, or a single Parquet file."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if not SharedPath(spark, path).is_file():
        return reader.parquet(path)
    # The file stream source requires a directory or a glob, so wrap the file name in a glob.
    parent, sep, name = path.rpartition("/")
    return repartition_if_unsplittable(reader.parquet(f"{parent}{sep}{{{name}}}"), path)


def repartition_if_unsplittable(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single-file input if doing so at least doubles its parallelism.

    Directories and large files with many row groups are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    file = SharedPath(spark, path)
    size_bytes = file.size() if file.is_file() else 0
    num_tasks = min(
        size_bytes // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if num_tasks < 2:
        return df
    max_splits = 1 + size_bytes // MIN_SPLIT_BYTES
    too_few_splits = (
        num_tasks >= 2 * max_splits
        or num_tasks >= 2 * _count_nonempty_splits(spark, path)
    )
    return df.repartition(num_tasks) if too_few_splits else df


def _count_nonempty_splits(spark: SparkSession, path: str) -> int:
    return (
        spark.read.parquet(path).select("_metadata.file_block_start").distinct().count()
    )


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")
