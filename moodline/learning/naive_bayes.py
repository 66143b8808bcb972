"""Multinomial naive Bayes over keywords. The model is a table, so its vocabulary is unbounded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodline.functions.measures import (
    SENTIMENTS,
    is_negative,
    is_positive,
    label,
    logistic,
)
from moodline.functions.text import DOC_COUNT_TOKEN, words_with_doc_count_token
from moodline.learning.gold import HOLDOUT_START, is_held_out, with_gold_labels
from moodline.operators.joins import SkewJoiner, fits_broadcast
from moodline.operators.results import get_latest_tweets
from moodline.operators.scoring import with_keywords
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from moodline.storage.segments import SegmentedTable
from moodline.workspace import materialize, new_output_path

# Log probabilities within this tolerance are tied. Ties are labelled positive.
TIE_MARGIN = 1e-9


def word_counts(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count words by class, weighting each row by its `positive` and `negative` example counts.

    The `DOC_COUNT_TOKEN` row holds the number of examples in each class.
    """
    occurrences = examples.withColumn(
        "word", F.explode(words_with_doc_count_token("tweet_keywords"))
    )
    return occurrences.groupBy(*by, "word").agg(
        *(F.sum(name).alias(name) for name in SENTIMENTS)
    )


def class_totals() -> list[Column]:
    """Return the `<class>_examples` and `<class>_words` aggregates over `word_counts` output."""
    is_word = F.col("word") != DOC_COUNT_TOKEN
    return [
        F.sum(F.when(condition, F.col(sentiment)).otherwise(0)).alias(
            f"{sentiment}_{unit}"
        )
        for sentiment in SENTIMENTS
        for unit, condition in (("examples", ~is_word), ("words", is_word))
    ]


def log_weight(sentiment: str) -> Column:
    """Return a word's smoothed log likelihood in a class, or the log prior for `DOC_COUNT_TOKEN`.

    Requires the word's counts, the `class_totals` columns, and the vocabulary size in `vocabulary`.
    """
    n_examples = F.col("positive_examples") + F.col("negative_examples")
    likelihood = (F.col(sentiment) + 1) / (
        F.col(f"{sentiment}_words") + F.col("vocabulary")
    )
    return F.log(
        F.when(
            F.col("word") == DOC_COUNT_TOKEN, F.col(sentiment) / n_examples
        ).otherwise(likelihood)
    )


def _model_table(spark: SparkSession, path: str) -> SegmentedTable:
    return SegmentedTable(spark, path, "word string, positive bigint, negative bigint")


@dataclass(frozen=True)
class NaiveBayes:
    """A persisted model. Retraining replaces it atomically, so readers never see a partial one."""

    counts: DataFrame
    totals: Row

    @classmethod
    def train(cls, examples: DataFrame, label_column: str, path: str) -> NaiveBayes:
        """Fit a model on the `tweet_keywords` of labelled rows and save it to `path`."""
        class_indicators = {
            "positive": is_positive(label_column).cast("long"),
            "negative": is_negative(label_column).cast("long"),
        }
        spark = examples.sparkSession
        _model_table(spark, path).replace(
            word_counts(examples.withColumns(class_indicators))
        )
        return cls.load(spark, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(_model_table(spark, path).segments())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"there is no model at {path}")
        counts = _model_table(spark, path).read()
        vocabulary_size = F.count_if(F.col("word") != DOC_COUNT_TOKEN).alias(
            "vocabulary"
        )
        return cls(
            counts, counts.select(*class_totals(), vocabulary_size).fillna(0).first()
        )

    @property
    def has_both_classes(self) -> bool:
        return self.totals.positive_examples > 0 and self.totals.negative_examples > 0

    def predict(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return `key_columns`, the log probability of each class, and the `predicted` label.

        `key_columns` must uniquely identify a row. Out-of-vocabulary words are ignored.
        `predicted` is null unless the training data contained both classes.
        """
        totals = {
            name: F.lit(n).cast("long") for name, n in self.totals.asDict().items()
        }
        weights = self.counts.withColumns(totals).select(
            "word", *(log_weight(name).alias(f"log_{name}") for name in SENTIMENTS)
        )
        texts = df.select(*key_columns, "tweet_keywords")
        can_broadcast = fits_broadcast(self.counts)
        if not can_broadcast:
            # A salted join reads its input twice; materialize it to parse and clean only once.
            texts = materialize(texts)
        word = F.explode(words_with_doc_count_token("tweet_keywords")).alias("word")
        log_probs = (
            SkewJoiner(texts.select(*key_columns, word), "word")
            .join(weights, "left", can_broadcast)
            .groupBy(*key_columns)
            .agg(*(F.sum(f"log_{name}").alias(f"log_{name}") for name in SENTIMENTS))
        )
        predicted = label(F.col("log_positive") >= F.col("log_negative") - TIE_MARGIN)
        return log_probs.withColumn(
            "predicted", F.when(F.lit(self.has_both_classes), predicted)
        )


def label_by_emoticons(
    tweets: DataFrame, word_lists: WordLists, model_path: str
) -> DataFrame:
    """Train on tweets with only happy or only sad emoticons, and predict the remaining tweets.

    Only the stop list is used from `word_lists`. Training examples are deduplicated by keywords
    and label, so that a viral tweet counts once.
    """
    has_happy, has_sad = (
        F.col("tweet_text").rlike(pattern) for pattern in (r":-?\)", r":-?\(")
    )
    noisy_label = F.when(has_happy != has_sad, label(has_happy)).alias("emoticon")
    cleaned = with_keywords(tweets, word_lists)
    df = materialize(cleaned.select("tweet_id", "tweet_keywords", noisy_label))
    examples = df.select("tweet_keywords", "emoticon").dropna().distinct()
    model = NaiveBayes.train(examples, "emoticon", model_path)
    predictions = model.predict(df.filter(F.col("emoticon").isNull()), ["tweet_id"])
    # Floating-point sums are order-dependent; round so identical texts get the same probability.
    p_positive = F.round(logistic(F.col("log_positive") - F.col("log_negative")), 9)
    return predictions.dropna(subset="predicted").select(
        "tweet_id",
        p_positive.alias("p_positive"),
        label(p_positive >= 0.5).alias("predicted"),
    )


def naive_bayes_sentiment(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train naive Bayes on labelled tweets before `holdout_start` and predict later tweets."""
    tables = Tables(spark, data_dir)
    stop_list = tables.stop_list
    tweets = get_latest_tweets(tables.read("tweets"))
    held_out = is_held_out(holdout_start)
    examples = with_keywords(
        with_gold_labels(tweets.filter(~held_out), tables.read("tweet_labels")),
        stop_list,
    )
    model = NaiveBayes.train(examples, "gold", new_output_path(spark, "naive-bayes"))
    test_set = with_keywords(tweets.filter(held_out), stop_list)
    return model.predict(test_set, ["tweet_id"]).dropna(subset="predicted")


def emoticon_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier without gold labels, using emoticons as noisy labels."""
    tables = Tables(spark, data_dir)
    tweets = get_latest_tweets(tables.read("tweets"))
    return label_by_emoticons(
        tweets, tables.stop_list, new_output_path(spark, "emoticon-model")
    )
