"""Streaming Naive Bayes: model serving and online learning from annotator votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.clock import DAY, period_index
from moodline.functions.measures import SENTIMENTS, is_negative, is_positive
from moodline.functions.text import DOC_COUNT_TOKEN, words_with_doc_count_token
from moodline.learning.gold import labelled_results
from moodline.learning.naive_bayes import (
    TIE_MARGIN,
    NaiveBayes,
    class_totals,
    log_weight,
    word_counts,
)
from moodline.operators.joins import lookup
from moodline.operators.scoring import score
from moodline.operators.statuses import accepted
from moodline.plans.store import open_backfilled_table
from moodline.sources.tables import Tables
from moodline.sources.topics import POSITION_COLUMNS
from moodline.sources.word_lists import WordLists
from moodline.storage.keyed import AggregateTable
from moodline.storage.manifest import Batch
from moodline.storage.segments import SegmentedTable, PendingWrite, append_together
from moodline.storage.sentiment import POSITION_SCHEMA, SentimentTable
from moodline.streaming.held_batch import CachedBatch, OutOfOrderError, hold
from moodline.streaming.job import LiveTable
from moodline.workspace import materialize


class ModelScoring(LiveTable):
    """Labels each message with both a saved model and the word lists. Runs inference only."""

    def __init__(
        self, spark: SparkSession, folder: str, word_lists: WordLists, model_path: str
    ):
        super().__init__(spark, folder)
        self.lists = word_lists
        self.model = NaiveBayes.load(spark, model_path)
        self.output = SegmentedTable(
            spark,
            f"{folder}/output",
            f"{POSITION_SCHEMA}, tweet_id bigint, lexicon_sentiment string, model_sentiment string",
        )

    @classmethod
    def open(cls, tables: Tables, folder: str) -> ModelScoring:
        """Open the job, batch-training a model on all gold-labelled tweets if none is saved."""
        model_path = f"{folder}/model"
        if not NaiveBayes.is_saved(tables.spark, model_path):
            NaiveBayes.train(labelled_results(tables), "gold", model_path)
        return cls(tables.spark, folder, tables.word_lists, model_path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted(stream).select(*POSITION_COLUMNS, "tweet_id", "tweet_text")

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        predictions = self.model.predict(
            score(batch_df, self.lists), [*POSITION_COLUMNS, "tweet_id", "sentiment"]
        )
        column_renames = {
            "sentiment": "lexicon_sentiment",
            "predicted": "model_sentiment",
        }
        self.output.append(predictions.withColumnsRenamed(column_renames), batch)

    def read(self) -> DataFrame:
        return self.output.read()


class OnlineLearning(LiveTable):
    """Evaluates a model on each UTC day's votes before training on them (prequential evaluation).

    A day's first vote finalizes all earlier days. Their counts are converted to `weights` once,
    and the day's remaining batches only look up the words they contain. A batch may span several
    days or part of one, in any order, but a vote for a finalized day fails the job.
    """

    source = "tweet_labels"
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str, results: SentimentTable):
        super().__init__(spark, folder)
        self.results = results
        self.votes = SegmentedTable(
            spark,
            f"{folder}/votes",
            """tweet_id bigint, day_no bigint, annotator_id bigint,
            label string, labeled_at timestamp""",
        )
        self.model = AggregateTable(
            spark,
            f"{folder}/model",
            "day_no bigint, word string, positive bigint, negative bigint",
            ["day_no", "word"],
        )
        self.weights = SegmentedTable(
            spark,
            f"{folder}/weights",
            "day_word string, log_odds double, trained_on bigint",
        )
        self.days = AggregateTable(
            spark,
            f"{folder}/days",
            """day_no bigint, trained_on bigint, examples bigint,
            model_correct bigint, lexicon_correct bigint""",
            ["day_no"],
            {"trained_on": F.max},
        )

    @classmethod
    def open(cls, tables: Tables, folder: str) -> OnlineLearning:
        return cls(
            tables.spark, folder, open_backfilled_table(tables, f"{folder}/results")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_votes = stream.filter(F.col("label").isin(*SENTIMENTS))
        return valid_votes.withColumn("day_no", period_index("labeled_at", DAY))

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        with hold(
            batch_df, tweet_id=F.col("tweet_id"), day_no=F.col("day_no")
        ) as cached_batch:
            if cached_batch.is_empty:
                return
            (first_day, last_day), tweet_ids = cached_batch.bounds(
                "day_no"
            ), cached_batch.values("tweet_id")
            seen_votes = self.votes.read_matching(
                tweet_ids, "tweet_id", since=first_day
            )
            new_votes = cached_batch.keep(
                cached_batch.rows.distinct().join(
                    seen_votes, batch_df.columns, "left_anti"
                )
            )
            results = self.results.read_matching(tweet_ids, "tweet_id")
            examples = cached_batch.keep(_build_examples(new_votes, results))
            counts = word_counts(examples, by=["day_no"])
            if not self.weights.holds(batch):
                self._open_days(counts, first_day, last_day, batch)
            append_together(
                batch,
                PendingWrite(
                    self.days,
                    _evaluate_predictions(examples, self.weights.read(), cached_batch),
                ),
                PendingWrite(self.model, counts, merged=True),
                PendingWrite(
                    self.votes, new_votes, until=last_day, forget_before=last_day
                ),
            )

    def read(self) -> DataFrame:
        daily_metrics = self.days.read()
        label_day = F.date_from_unix_date(F.col("day_no").cast("int")).alias(
            "label_day"
        )
        return daily_metrics.select(label_day, *daily_metrics.columns[1:])

    def _open_days(
        self, counts: DataFrame, first_day: int, last_day: int, batch: Batch
    ) -> None:
        """If the batch starts a new day, store that day's weights for the full vocabulary."""
        current_day = self.weights.latest()
        if current_day is not None and first_day < current_day:
            raise OutOfOrderError(
                f"a vote is for a day that lies {current_day - first_day} back"
            )
        if last_day != current_day:
            clamped_day = F.greatest("day_no", F.lit(first_day - 1))
            all_counts = (
                self.model.read().withColumn("day_no", clamped_day).union(counts)
            )
            placeholders = all_counts.select(
                F.lit(last_day), "word", F.lit(0), F.lit(0)
            )
            history = materialize(self.model.merge(all_counts.union(placeholders)))
            weights = _compute_daily_weights(history, first_day, last_day)
            self.weights.replace(weights, batch=batch, until=last_day)


def _build_examples(votes: DataFrame, results: DataFrame) -> DataFrame:
    return (
        votes.groupBy("day_no", "tweet_id")
        .agg(
            F.count_if(is_positive("label")).alias("positive"),
            F.count_if(is_negative("label")).alias("negative"),
        )
        .join(results.select("tweet_id", "tweet_keywords", "sentiment"), "tweet_id")
    )


def _compute_daily_weights(
    counts: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Compute log odds for the words of each day in the range, using counts from all prior days."""
    day_no = F.col("day_no")
    prior_days = (
        Window.partitionBy("word")
        .orderBy(day_no)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = {
        f"{name}_before": F.sum(name).over(prior_days) for name in SENTIMENTS
    }
    history = counts.withColumns(prior_counts)
    is_known = F.col("positive_before").isNotNull()

    new_words = F.count_if(~is_known & (F.col("word") != DOC_COUNT_TOKEN)).alias(
        "vocabulary"
    )
    daily_totals = (
        history.filter(day_no < last_day)
        .groupBy(day_no)
        .agg(*class_totals(), new_words)
    )
    later_days = F.sequence(F.greatest(day_no + 1, F.lit(first_day)), F.lit(last_day))
    cumulative_totals = (
        daily_totals.withColumn("day_no", F.explode(later_days))
        .groupBy(day_no)
        .agg(*(F.sum(name).alias(name) for name in daily_totals.columns[1:]))
    )
    has_both_classes = (F.col("positive_examples") > 0) & (
        F.col("negative_examples") > 0
    )
    log_odds = F.when(has_both_classes, log_weight("positive") - log_weight("negative"))
    known_words = history.filter(is_known).select(day_no, "word", *prior_counts)
    known_words = known_words.toDF("day_no", "word", *SENTIMENTS)
    # Safe to broadcast: the totals have one row per calendar day in the batch.
    return known_words.join(F.broadcast(cumulative_totals), "day_no").select(
        F.concat_ws(" ", day_no, "word").alias("day_word"),
        log_odds.alias("log_odds"),
        (F.col("positive_examples") + F.col("negative_examples")).alias("trained_on"),
    )


def _evaluate_predictions(
    examples: DataFrame, weights: DataFrame, cached_batch: CachedBatch
) -> DataFrame:
    """Count the votes that match the model and lexicon predictions, per tweet and day."""
    group_cols = ["day_no", "tweet_id", "sentiment", *SENTIMENTS]
    word = F.explode(words_with_doc_count_token("tweet_keywords")).alias("word")
    day_word = F.concat_ws(" ", "day_no", "word")
    occurrences = examples.select(*group_cols, word).withColumn("day_word", day_word)
    if cached_batch.is_small:
        batch_weights = weights.join(
            F.broadcast(occurrences.select("day_word")), "day_word", "left_semi"
        )
        weighted = occurrences.join(F.broadcast(batch_weights), "day_word", "left")
    else:
        weighted = lookup(occurrences, weights, "day_word")
    scored = (
        weighted.groupBy(*group_cols)
        .agg(
            F.sum("log_odds").alias("log_odds"), F.max("trained_on").alias("trained_on")
        )
        .fillna(0)
    )
    positive = F.col("positive")
    negative = F.col("negative")

    def count_matching_votes(predicts_positive: Column) -> Column:
        return F.when(predicts_positive, positive).otherwise(negative)

    return scored.select(
        "day_no",
        "trained_on",
        (positive + negative).alias("examples"),
        count_matching_votes(F.col("log_odds") >= -TIE_MARGIN).alias("model_correct"),
        count_matching_votes(is_positive()).alias("lexicon_correct"),
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all gold labels, then score the stream with it and the lexicon."""
    return ModelScoring.replay(Tables(spark, data_dir))


def stream_online_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a model daily from manual labels, evaluating on each day before training on it."""
    return OnlineLearning.replay(Tables(spark, data_dir))
