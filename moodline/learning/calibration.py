"""Calibration of the two word-list scores to the probability of a positive human label."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.files import SharedPath
from moodline.functions.measures import is_positive, logistic
from moodline.learning.gold import with_gold_labels
from moodline.operators.scoring import SCORE_COLUMNS
from moodline.plans.archive import archive_scores
from moodline.sources.tables import Tables
from moodline.workspace import materialize, new_output_path


@dataclass(frozen=True)
class Calibration:
    """A logistic regression model over the positive and negative scores."""

    intercept: float
    positive_weight: float
    negative_weight: float

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Calibration | None:
        """Fit an L2-regularized logistic regression, or return None if a class is missing.

        The objective is the summed log loss plus half the squared weights. Scores are ratios of
        small integers, so the training data aggregates to a few distinct, weighted rows.
        """
        train_df = materialize(
            labelled_df.filter(F.col("n_tokens") > 0)
            .withColumn("label", is_positive("gold").cast("double"))
            .groupBy("positive_score", "negative_score", "label")
            .count()
        )
        n_classes, n_samples = train_df.select(
            F.count_distinct("label"), F.sum("count")
        ).first()
        if n_classes < 2:
            return None
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / n_samples,
            standardization=False,
            tol=1e-10,
            maxIter=200,
        )
        features = array_to_vector(F.array("positive_score", "negative_score"))
        model = regression.fit(train_df.withColumn("features", features))
        return cls(model.intercept, *map(float, model.coefficients))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        return cls(**json.loads(SharedPath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, path).create_text(json.dumps(asdict(self)))

    def probability(self) -> Column:
        """Return a scored row's positive-class probability, or null if it has no tokens."""
        log_odds = (
            self.intercept
            + self.positive_weight * F.col("positive_score")
            + self.negative_weight * F.col("negative_score")
        )
        return F.when(F.col("n_tokens") > 0, logistic(log_odds))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration model on the gold labels, save it, and predict each tweet's probability."""
    tables = Tables(spark, data_dir)
    scores_df = materialize(
        archive_scores(tables).select("tweet_id", "n_tokens", *SCORE_COLUMNS)
    )
    calibration = Calibration.fit(
        with_gold_labels(scores_df, tables.read("tweet_labels"))
    )
    if calibration is None:
        scores_df = scores_df.limit(0)
        probability = F.lit(None).cast("double")
    else:
        calibration.save(
            spark, f"{new_output_path(spark, 'calibration')}/coefficients.json"
        )
        probability = calibration.probability()
    return scores_df.select("tweet_id", "sentiment", probability.alias("p_positive"))
