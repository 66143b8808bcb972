"""Sentiment labels and the ratios that reports compute from them."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
SENTIMENTS = (POSITIVE, NEGATIVE)

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def label(positive_condition: Column) -> Column:
    return F.when(positive_condition, POSITIVE).otherwise(NEGATIVE)


def is_positive(column: str = "sentiment") -> Column:
    return F.col(column) == POSITIVE


def is_negative(column: str = "sentiment") -> Column:
    return F.col(column) == NEGATIVE


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated rows."""
    return safe_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
