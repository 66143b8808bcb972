"""Logistic regression sentiment classifier, an alternative to word-list scoring.

Features are a tweet's keywords, emoticons and emoji, word-list matches, and the word preceding each
match. The preceding word captures negation, which word lists miss because negators are stop words.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.measures import is_positive, label
from moodline.functions.text import words
from moodline.learning.gold import HOLDOUT_START, is_held_out, with_gold_labels
from moodline.operators.results import get_latest_tweets
from moodline.operators.scoring import build_membership_condition, score
from moodline.sources.tables import Tables
from moodline.sources.word_lists import NEG, POS, WordLists
from moodline.workspace import materialize, new_output_path

HASH_BUCKETS = 2**17

# Target rows per task. Each task returns a full gradient per iteration, so small tasks are costly.
EXAMPLES_PER_TASK = 50_000

# Emoticons, exclamation and question marks, and symbols such as emoji.
_EMOTICON_AND_SYMBOL_PATTERN = r"[:;]-?[()DP]|[!?]|\p{So}"


def with_features(tweets: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add a `terms` column of feature strings. Requires the columns added by `with_keywords`."""
    symbols = F.regexp_extract_all("tweet_text", F.lit(_EMOTICON_AND_SYMBOL_PATTERN), 0)
    term_arrays = [F.array_union(words("tweet_keywords"), symbols)]
    df = tweets.withColumn("all_words", words("clean_text"))
    for polarity in (POS, NEG):
        df, is_listed = build_membership_condition(
            df, F.col("all_words"), word_lists, polarity
        )
        tag = polarity.upper()
        context_sql = f"array('{tag}', concat_ws(' ', get(all_words, i - 1), '>{tag}'))"
        terms_sql = (
            f"transform(all_words, (w, i) -> if({is_listed}, {context_sql}, array()))"
        )
        term_arrays.append(F.flatten(F.expr(terms_sql)))
    return df.select(*tweets.columns, F.concat(*term_arrays).alias("terms"))


@dataclass(frozen=True)
class SentimentClassifier:
    """Logistic regression over the hashed `terms` column added by `with_features`."""

    model: PipelineModel

    @classmethod
    def train(
        cls, examples: DataFrame, l2_penalty: float = 2.0
    ) -> SentimentClassifier | None:
        """Fit a model to the `gold` labels. Return None if either class has no examples."""
        n_positive, n_total = examples.select(
            F.count_if(is_positive("gold")), F.count("*")
        ).first()
        if not 0 < n_positive < n_total:
            return None
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS
        )
        # Spark's regParam is relative to the mean loss, but `l2_penalty` is relative to the sum.
        regression = LogisticRegression(
            regParam=l2_penalty / n_total, standardization=False, maxIter=40, tol=1e-4
        )
        labelled = examples.withColumn("label", is_positive("gold").cast("double"))
        training = hashing_tf.transform(labelled).coalesce(
            1 + n_total // EXAMPLES_PER_TASK
        )
        return cls(PipelineModel([hashing_tf, regression.fit(training)]))

    @classmethod
    def load(cls, path: str) -> SentimentClassifier:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the positive-class probability `p_positive` and the `predicted` label."""
        p_positive = vector_to_array(F.col("probability"))[1].alias("p_positive")
        predictions = self.model.transform(df).select(*df.columns, p_positive)
        return predictions.withColumn("predicted", label(F.col("p_positive") >= 0.5))


def compute_accuracies(predictions: DataFrame) -> DataFrame:
    """Compute model and word-list accuracy over the rows that have a `gold` label."""

    def accuracy(column: str) -> Column:
        return F.avg((F.col(column) == F.col("gold")).cast("int"))

    return predictions.dropna(subset="gold").select(
        F.count("*").alias("labelled_tweets"),
        accuracy("predicted").alias("model_accuracy"),
        accuracy("lexicon_sentiment").alias("word_list_accuracy"),
    )


def train_and_test(
    tweets: DataFrame,
    word_lists: WordLists,
    votes: DataFrame,
    held_out: Column,
    output_dir: str,
) -> DataFrame:
    """Train on labelled tweets outside the holdout set and predict all `held_out` tweets.

    Saves the model to `output_dir`/model, prints its accuracy and saves that to
    `output_dir`/accuracy. Accuracy excludes retweets, since they can duplicate training texts.
    """
    eligible = with_gold_labels(tweets, votes, "left").filter(
        held_out | F.col("gold").isNotNull()
    )
    features = materialize(
        with_features(score(eligible, word_lists), word_lists).select(
            "tweet_id",
            "retweet_of_id",
            "gold",
            held_out.alias("held_out"),
            F.col("sentiment").alias("lexicon_sentiment"),
            "terms",
        )
    )
    test_set = features.filter("held_out")
    classifier = SentimentClassifier.train(features.filter(~F.col("held_out")))
    if classifier is None:
        predictions = test_set.limit(0).withColumns(
            {
                "p_positive": F.lit(None).cast("double"),
                "predicted": F.lit(None).cast("string"),
            }
        )
    else:
        classifier.save(f"{output_dir}/model")
        predictions = classifier.predict(test_set)
        originals = predictions.filter(F.col("retweet_of_id").isNull())
        compute_accuracies(originals).write.parquet(f"{output_dir}/accuracy")
        tweets.sparkSession.read.parquet(f"{output_dir}/accuracy").show()
    return predictions.select(
        "tweet_id", "lexicon_sentiment", "p_positive", "predicted"
    )


def learned_sentiment_classifier(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on labelled tweets before `holdout_start` and test it on later tweets."""
    tables = Tables(spark, data_dir)
    tweets = get_latest_tweets(tables.read("tweets"))
    votes = tables.read("tweet_labels")
    output_dir = new_output_path(spark, "classifier")
    return train_and_test(
        tweets, tables.word_lists, votes, is_held_out(holdout_start), output_dir
    )
