"""A Parquet table that supports exactly-once writes from `foreachBatch`; see `storage.manifest`.

Files are never overwritten or deleted. `Manifest.unused_paths` lists what is safe to clean up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodline.files import SharedPath
from moodline.operators.pruning import in_list_predicate, range_predicate
from moodline.storage.manifest import Batch, Manifest, Segment, new_segment_folder

# A stream compacts its segments once this many are at the same compaction level. Segment count and
# write amplification then grow only logarithmically with the number of batches.
MERGE_FAN_IN = 16
# Inline compaction blocks the stream, so anything larger is left to a separate `compact` call.
MAX_STREAM_MERGE_BYTES = 64 * 2**20

# Lookups in large tables use multiple key ranges, so one old key does not force a full scan.
BYTES_PER_KEY_SLICE = 128 * 2**20
MAX_KEY_SLICES = 64

# Up to this size, scanning in a single task is faster than scheduling several.
ONE_TASK_BYTES = 16 * 2**20
# Each point lookup reads one Parquet page of a sorted file, so keep pages small.
PAGE_ROWS = 2_000


class PendingWrite(NamedTuple):
    """A write for `append_together`: the target table, the rows and the append options."""

    table: SegmentedTable
    rows: DataFrame
    merged: bool = False
    until: int | None = None
    forget_before: int | None = None


def append_together(batch: Batch, *writes: PendingWrite) -> None:
    """Stage writes to multiple tables concurrently, then commit them in the given order."""
    pending = [write for write in writes if not write.table.holds(batch)]
    with ThreadPoolExecutor(len(writes)) as pool:
        staged = [
            pool.submit(inheritable_thread_target(w.table.spark)(_stage), w)
            for w in pending
        ]
    for write, future in zip(pending, staged):
        write.table.commit(future.result(), batch, write.forget_before)


def _stage(write: PendingWrite) -> Segment:
    return write.table.stage(write.rows, write.merged, write.until)


class SegmentedTable:
    """An append-only table. Subclasses override `merge` to combine rows across writes.

    The first column of the schema should be the lookup key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.manifest = Manifest(spark, path)
        self._folder = SharedPath(spark, path)

    def merge(self, df: DataFrame) -> DataFrame:
        return df

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._visible(self._current(self.segments()))

    def read_matching(
        self,
        keys: DataFrame | Collection[int],
        key_col: str,
        predicate: Column | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Return the rows whose value in `key_col`, an integer key column, is in `keys`.

        The key filter is pushed down: as individual values for a short list, or as ranges for a
        DataFrame. Tweet ids and hours increase over time, so recent keys skip older row groups.
        `predicate` is also pushed down, and segments whose `until` is before `since` are pruned.
        Once either filter matches a key, it must also match all later writes of that key.
        """
        segments = self.segments(since)
        size = sum(segment.size for segment in segments)
        df = (
            self.scan(segments)
            if predicate is None
            else self.scan(segments).filter(predicate)
        )
        if segments and isinstance(keys, DataFrame):
            num_slices = min(1 + size // BYTES_PER_KEY_SLICE, MAX_KEY_SLICES)
            df = df.filter(range_predicate(keys, key_col, num_slices))
            df = df.join(keys.select(key_col).distinct(), key_col, "left_semi")
        elif segments:
            df = df.filter(
                in_list_predicate(keys, key_col, one_by_one=size > ONE_TASK_BYTES)
            )
            df = df if size > ONE_TASK_BYTES else df.coalesce(1)
        return self._visible(self.merge(df) if len(segments) > 1 else df)

    def latest(self) -> int | None:
        """Return the maximum `until` across all segments."""
        return _max_end_time(self.segments())

    def append(
        self, df: DataFrame, batch: Batch | None = None, merged: bool = False
    ) -> None:
        """Append rows, skipping the write if `batch` is already committed.

        Set `merged` to skip `merge` and its shuffle, but only if it would leave `df` unchanged.
        """
        if not self.holds(batch):
            self.commit(self.stage(df, merged), batch)

    def stage(
        self, df: DataFrame, merged: bool = False, until: int | None = None
    ) -> Segment:
        """Write a segment that is not yet visible to readers (phase one of `append`)."""
        df = self._conform(df)
        return self._write(df if merged else self.merge(df))._replace(until=until)

    def commit(
        self, staged: Segment, batch: Batch | None, forget_before: int | None = None
    ) -> None:
        """Commit `staged` (phase two of `append`); expire segments older than `forget_before`."""
        expired = [
            segment
            for segment in self.segments()
            if _ends_before(segment, forget_before)
        ]
        self.manifest.commit([staged], expired, batch)
        if batch is not None:
            self._merge_small_segments()

    def replace(
        self,
        df: DataFrame,
        segments: Sequence[Segment] | None = None,
        batch: Batch | None = None,
        until: int | None = None,
    ) -> None:
        """Atomically replace the given segments, or the whole table, with `df`."""
        if self.holds(batch):
            return
        old_segments = self.segments() if segments is None else segments
        level = max((segment.merges + 1 for segment in old_segments), default=0)
        new_segment = self._write(self._conform(df), level)._replace(until=until)
        self.manifest.commit([new_segment], old_segments, batch)

    def replace_parts(
        self, df: DataFrame, part: Column, parts: Iterable[str] | None = None
    ) -> None:
        """Replace the partitions in `parts` (default: all) with one segment per value of `part`."""
        targets = None if parts is None else set(parts)
        old_segments = [
            seg for seg in self.segments() if targets is None or seg.part in targets
        ]
        folder = new_segment_folder()
        output_df = self._conform(df.withColumn("part", part.cast("string")), "part")
        output_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        new_segments = [
            self._segment(f"{folder}/{name}", part=name.removeprefix("part="))
            for name in (self._folder / folder).names()
            if name.startswith("part=")
        ]
        self.manifest.commit(new_segments, old_segments)

    def compact(self, segments: Sequence[Segment] | None = None) -> None:
        """Compact `segments` (default: all) into one with few files. Read results are unchanged.

        Each file is sorted by the first column, so that `read_matching` can skip most of it.
        """
        old_segments = self.segments() if segments is None else segments
        if len(old_segments) > 1:
            rebalanced_df = self._current(old_segments).hint("rebalance")
            sorted_df = rebalanced_df.sortWithinPartitions(self.schema.names[0])
            self.replace(sorted_df, old_segments, until=_max_end_time(old_segments))

    def compact_large(self) -> None:
        """Compact segments too large for inline compaction. Safe while the stream is running."""
        self.compact(
            [seg for seg in self.segments() if _is_large(seg) and seg.part is None]
        )

    def segments(self, since: int | None = None) -> list[Segment]:
        return [
            seg
            for seg in self.manifest.newest().segments
            if not _ends_before(seg, since)
        ]

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the raw, unmerged rows of the given segments."""
        if not segments:
            nulls = (f"NULL AS `{name}`" for name in self.schema.names)
            return self._conform(self.spark.range(0).selectExpr(*nulls)).limit(0)
        paths = (f"{self.path}/{segment.folder}" for segment in segments)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.manifest.holds(batch)

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        """Read and merge the given segments. A single segment was already merged on write."""
        df = self.scan(segments)
        return self.merge(df) if len(segments) > 1 else df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        casts = (
            f"CAST(`{col.name}` AS {col.dataType.simpleString()})"
            for col in self.schema
        )
        return df.selectExpr(*casts, *extra_cols)

    def _write(self, df: DataFrame, level: int = 0) -> Segment:
        folder = new_segment_folder()
        writer = df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(f"{self.path}/{folder}")
        return self._segment(folder, level)

    def _segment(self, folder: str, level: int = 0, part: str | None = None) -> Segment:
        return Segment(folder, (self._folder / folder).size(), level, part)

    def _merge_small_segments(self) -> None:
        by_level = defaultdict(list)
        for segment in self.segments():
            if segment.part is None and not _is_large(segment):
                by_level[segment.merges].append(segment)
        for level_segments in by_level.values():
            if len(level_segments) >= MERGE_FAN_IN:
                self.compact(level_segments)


def _is_large(segment: Segment) -> bool:
    return segment.size * MERGE_FAN_IN > MAX_STREAM_MERGE_BYTES


def _ends_before(segment: Segment, cutoff: int | None) -> bool:
    return None not in (segment.until, cutoff) and segment.until < cutoff


def _max_end_time(segments: Sequence[Segment]) -> int | None:
    return max(
        (segment.until for segment in segments if segment.until is not None),
        default=None,
    )
