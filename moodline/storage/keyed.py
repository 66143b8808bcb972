"""Merge-on-read tables with one row per key. Write cost depends only on the rows written."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.operators.picking import last_per_key
from moodline.storage.manifest import Batch, Segment
from moodline.storage.segments import SegmentedTable

# Avoid a full merge when one segment is at least this many times the size of all others combined.
BULK_RATIO = 10


class UpsertTable(SegmentedTable):
    """Keeps the row with the highest `version` per key, breaking ties by the latest write.

    The optional `deleted` column marks tombstones. A key is hidden while its current row is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, deleted boolean, write_no bigint")
        self.key = list(key)
        self.version = list(version)

    def upsert(
        self, df: DataFrame, batch: Batch | None = None, unique: bool = False
    ) -> None:
        """Insert or replace rows. Set `unique` only if `df` has no duplicate keys."""
        self.append(df, batch, unique)

    def stage(
        self, df: DataFrame, merged: bool = False, until: int | None = None
    ) -> Segment:
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        write_no = F.lit(self.manifest.newest().number)
        return super().stage(df.withColumn("write_no", write_no), merged, until)

    def merge(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.key, (*self.version, "write_no"))

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        """Return the current rows. After a bulk load and small upserts, merge only changed keys.

        If there are few changed keys, Spark broadcasts them and does not shuffle the bulk segment.
        """
        by_size = sorted(segments, key=lambda segment: segment.size, reverse=True)
        if len(by_size) < 2 or by_size[0].size < BULK_RATIO * sum(
            s.size for s in by_size[1:]
        ):
            return super()._current(segments)
        base = self.scan(by_size[:1])
        changes = self.scan(by_size[1:])
        changed_keys = changes.select(*self.key)
        to_merge = base.join(changed_keys, self.key, "left_semi").unionByName(changes)
        return base.join(changed_keys, self.key, "left_anti").unionByName(
            self.merge(to_merge)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("deleted")).drop("deleted", "write_no")


class AggregateTable(SegmentedTable):
    """Aggregates rows by key, so each batch writes only its own partial aggregates.

    Columns are summed unless `combine` specifies another associative aggregate, such as `F.min`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = tuple(key)
        self._combine = {
            name: F.sum for name in self.schema.names if name not in self.key
        }
        self._combine.update(combine or {})

    def merge(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._combine.items()
        )
        return df.groupBy(*self.key).agg(*agg_exprs).select(*self.schema.names)
