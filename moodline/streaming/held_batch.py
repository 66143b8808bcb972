"""Micro-batch caching for state table lookups, and errors for out-of-order batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodline.operators.joins import lookup
from moodline.workspace import cached, materialize

# Up to this many rows, stage and task scheduling overhead exceeds the processing time.
SMALL_BATCH_ROWS = 2_000

_RECOVERY_HINT = "Replay the source into a new folder, with batches that follow time or as one batch."


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains late rows that would change finalized results."""

    def __init__(self, reason: str):
        super().__init__(f"Batches are out of order: {reason}. {_RECOVERY_HINT}")


def fail_out_of_order(reason: str, *format_args: Column | str) -> Column:
    """Return an expression that fails the query with an `OutOfOrderError` message.

    Each %s placeholder in `reason` is filled from `format_args`.
    """
    return F.raise_error(F.format_string(str(OutOfOrderError(reason)), *format_args))


class CachedBatch:
    """A cached micro-batch and the values of its integer lookup `keys`.

    Live batches are small: their keys are collected so lookups become scan filters, and their rows
    are coalesced to one partition to avoid shuffles. Backlogs use distributed joins and scratch
    tables. Jobs use the same code and produce the same rows in both cases.
    """

    def __init__(
        self, rows: DataFrame, keys: Mapping[str, Column], exit_stack: ExitStack
    ):
        self._cleanup = exit_stack
        rows = exit_stack.enter_context(cached(rows))
        self._keys = rows.select(*(key.alias(name) for name, key in keys.items()))
        self._head = self._keys.take(SMALL_BATCH_ROWS + 1)
        self.is_empty, self.is_small = (
            not self._head,
            len(self._head) <= SMALL_BATCH_ROWS,
        )
        self.rows = self.together(rows)

    def values(self, key: str, column: str | None = None) -> DataFrame | set[int]:
        """Return the non-null values of `key` for `SegmentedTable.read_matching` on `column`."""
        if self.is_small:
            return {row[key] for row in self._head} - {None}
        return self._keys.select(F.col(key).alias(column or key)).dropna()

    def bounds(self, key: str) -> tuple[int, int]:
        """Return the minimum and maximum values of `key`."""
        values = self.values(key) if self.is_small else self._extremes[key]
        return min(values), max(values)

    def together(self, rows: DataFrame) -> DataFrame:
        """Coalesce `rows` to one partition for a small batch. Use only for batch-sized data."""
        return rows.coalesce(1) if self.is_small else rows

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache batch-sized `rows` for reuse, or materialize them if the batch is large."""
        if self.is_small:
            return self._cleanup.enter_context(cached(rows)).coalesce(1)
        return materialize(rows)

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Join `rows` on a possibly skewed key to a lookup table no larger than the batch."""
        if self.is_small:
            return rows.join(F.broadcast(lookup_df), key, how)
        return lookup(rows, materialize(lookup_df), key, how)

    @cached_property
    def _extremes(self) -> Row:
        bounds = (
            F.array(F.min(name), F.max(name)).alias(name) for name in self._keys.columns
        )
        return self._keys.select(*bounds).first()


@contextmanager
def hold(rows: DataFrame, **keys: Column) -> Iterator[CachedBatch]:
    """Yield a `CachedBatch` and unpersist its cached data on exit."""
    with ExitStack() as exit_stack:
        yield CachedBatch(rows, keys, exit_stack)
