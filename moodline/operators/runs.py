"""Skew-tolerant numbering of rows and runs of equal values (gaps and islands) within a key.

A window partitioned by key would process all rows of a hot key, such as a prolific author, in one
task. Instead, rows are range-partitioned evenly, which spreads a hot key over many partitions. Each
partition is numbered independently, then offsets are added for keys that began in an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.workspace import materialize


def number_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    is_small: bool = False,
) -> DataFrame:
    """Add three 1-based counters. `order_by` must be unique within a key.

    `position` is the row number within the key. `run_no` numbers the key's maximal runs of equal
    `value_column`, and `run_position` is the row number within the run. Set `is_small` to skip
    range partitioning for inputs known to be small.
    """
    if is_small:
        return _number_within_window(df, [key], order_by, value_column)
    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    locally_numbered = materialize(
        _number_within_window(partitioned, ["_slice", key], order_by, value_column)
    )
    is_first_run = F.col("run_no") == 1
    global_counters = {
        "position": F.col("position") + F.zeroifnull("_rows_before"),
        "run_no": F.col("run_no") + F.zeroifnull("_runs_before"),
        "run_position": F.col("run_position")
        + F.zeroifnull(F.when(is_first_run, F.col("_open_run"))),
    }
    # Safe to broadcast: there are at most two offset rows per shuffle partition.
    offsets = F.broadcast(_slice_offsets(locally_numbered, key, value_column))
    numbered = locally_numbered.join(offsets, ["_slice", key], "left").withColumns(
        global_counters
    )
    return numbered.select(*df.columns, *global_counters)


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[str], is_small: bool = False
) -> DataFrame:
    """Add `position`, the 1-based row number within each key."""
    numbered = number_runs(
        df.withColumn("_same", F.lit(True)), key, order_by, "_same", is_small
    )
    return numbered.select(*df.columns, "position")


def _number_within_window(
    df: DataFrame, partition_by: list[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.row_number().over(window).cast("long")
    starts_run = (position == 1) | ~F.col(value_column).eqNullSafe(
        F.lag(value_column).over(window)
    )
    run_start = F.max(F.when(F.col("_starts_run"), F.col("position"))).over(
        running_window
    )
    return (
        df.withColumns({"position": position, "_starts_run": starts_run})
        .withColumns(
            {
                "run_no": F.count_if("_starts_run").over(running_window),
                "run_position": F.col("position") - run_start + 1,
            }
        )
        .drop("_starts_run")
    )


def _slice_offsets(
    locally_numbered: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Compute each key's counter offsets from earlier partitions.

    Only the first and last key of a partition can span a partition boundary.
    """
    state = F.struct(
        key, "position", "run_no", "run_position", F.col(value_column).alias("_value")
    )
    boundaries = (
        locally_numbered.groupBy("_slice")
        .agg(F.array(F.min(state), F.max(state)).alias("ends"))
        .select("_slice", F.inline("ends"))
        .groupBy("_slice", key)
        .agg(
            F.min_by("_value", "position").alias("first_value"),
            F.max_by("_value", "position").alias("last_value"),
            F.max("position").alias("n_rows"),
            F.max("run_no").alias("n_runs"),
            F.max_by("run_position", "position").alias("last_run"),
        )
    )
    window = Window.partitionBy(key).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    same_value = F.col("first_value").eqNullSafe(F.lag("last_value").over(window))
    linked = boundaries.withColumns(
        {
            "continues": (F.row_number().over(window) > 1) & same_value,
            "_rows_before": F.zeroifnull(F.sum("n_rows").over(preceding_window)),
        }
    )
    continued_runs = F.col("continues").cast("long")
    new_runs = F.col("n_runs") - continued_runs
    rows_before_last_run = F.col("_rows_before") + F.col("n_rows") - F.col("last_run")
    rows_before_open_run = F.max(F.when(new_runs > 0, rows_before_last_run)).over(
        preceding_window
    )
    return linked.select(
        "_slice",
        key,
        "_rows_before",
        (F.sum(new_runs).over(preceding_window) - continued_runs).alias("_runs_before"),
        F.when(F.col("continues"), F.col("_rows_before") - rows_before_open_run).alias(
            "_open_run"
        ),
    )
