"""Baseline forecast of hourly tweet volume per sentiment."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import HOUR, period_index, period_start_from_index
from moodline.functions.measures import SENTIMENTS
from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables

TRAINING_START = datetime(2024, 3, 4, tzinfo=UTC)

# Counts more than this many Poisson standard deviations above the median are treated as bursts.
BURST_DEVIATIONS = 3


def forecast_volume(
    scores: DataFrame, start: datetime, training_days: int = 12, forecast_days: int = 2
) -> DataFrame:
    """Return the `forecast` and `actual` counts per sentiment and hour after the training period.

    The forecast is the training mean for the same hour of day. Bursts are capped first, so that
    one viral hour does not inflate the forecast for every later day.
    """
    start_hour = int(start.timestamp()) // HOUR
    cutoff_hour = start_hour + 24 * training_days
    hour_no = F.col("hour_no")
    hour_spine = (
        scores.sparkSession.range(start_hour, cutoff_hour + 24 * forecast_days)
        .toDF("hour_no")
        .withColumn("sentiment", F.explode(F.lit(list(SENTIMENTS))))
    )
    counts = scores.groupBy(
        period_index("created_at", HOUR).alias("hour_no"), "sentiment"
    ).count()

    hour_of_day_window = Window.partitionBy("sentiment", F.pmod(hour_no, F.lit(24)))
    training_count = F.when(hour_no < cutoff_hour, F.col("count"))
    median = F.col("median")
    cap = median + BURST_DEVIATIONS * F.sqrt(median + 1)
    return (
        hour_spine.join(counts, ["hour_no", "sentiment"], "left")
        .fillna(0)
        .withColumn("median", F.median(training_count).over(hour_of_day_window))
        .withColumn(
            "damped", F.when(training_count > cap, cap).otherwise(training_count)
        )
        .withColumn("forecast", F.avg("damped").over(hour_of_day_window))
        .filter(hour_no >= cutoff_hour)
        .select(
            "sentiment",
            period_start_from_index(hour_no, HOUR).alias("hour_start"),
            F.col("count").alias("actual"),
            "forecast",
        )
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, training_start: datetime = TRAINING_START
) -> DataFrame:
    """Forecast two days of hourly positive and negative volume from the preceding twelve days."""
    return forecast_volume(archive_scores(Tables(spark, data_dir)), training_start)
