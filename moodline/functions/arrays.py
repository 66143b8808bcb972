"""Helpers for array columns and for evaluating an expensive expression only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Wrap `value` in a single-row generator, for use in `select` or `withColumn`.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    does not inline a generator's output, so expensive parsing runs once per row, while filters on
    other columns are still pushed down to the scan.
    """
    return F.explode_outer(F.array(value))


def named_struct(**fields: Column) -> Column:
    """Build a struct whose field names, unlike `F.struct` aliases, are preserved in a lambda."""
    args = (arg for name, value in fields.items() for arg in (F.lit(name), value))
    return F.named_struct(*args)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def value_counts(values: Column, value_name: str, count_name: str) -> Column:
    """Count the occurrences of each distinct array element, without a shuffle."""

    def count_runs(arr: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(arr, lambda v, i: F.when(~v.eqNullSafe(F.get(arr, i + 1)), i))
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(arr, ends, end, i)
            ),
        )

    def encode_run(arr: Column, run_ends: Column, end: Column, i: Column) -> Column:
        run_length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        return named_struct(**{value_name: F.get(arr, end), count_name: run_length})

    return let(F.sort_array(values), count_runs)
