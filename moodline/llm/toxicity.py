"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.blocks import BLOCK_BYTES, block_slices, invert_permutation
from moodline.llm.columns import (
    apply_arrow_udf,
    content_hash,
    text_or_empty,
    row_struct,
)
from moodline.llm.text_cnn import CnnSettings, TextCnn
from moodline.operators.joins import lookup
from moodline.workspace import materialize

THRESHOLD = 0.7
MAX_TEXTS = 10_000
MAX_BYTES = 24 * 2**20

# Thresholds are searched in increments of 1 / _STEPS.
_STEPS = 1_000
_CALIBRATION_FOLDS = 3
_SCORING_BATCH_BYTES = 2 * 2**20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
) -> TextCnn:
    """Train the classifier on (doc_id, text) rows that have a (doc_id, toxic) label.

    Distinct, untruncated texts are sampled by hash, up to `max_texts` and `max_bytes`, with half of
    each limit allotted to each class. Null IDs and null labels are ignored. Conflicting labels for
    the same ID or text resolve to toxic. Without labels, every score is 0.5.
    """
    return _fit_model(
        _build_training_sample(docs, labels, max_texts, max_bytes), settings
    )


def toxicity_score(text: Column, model: TextCnn) -> Column:
    """Return a score in [0, 1] based only on the full text. Null text is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_score_in_blocks(texts, model))

    return apply_arrow_udf(score_batch, "double", F.coalesce(text, F.lit("")))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Return the (lang, threshold) that maximizes F1 over all labelled (doc_id, lang, score) rows.

    Ties go to the threshold closest to `THRESHOLD`. Languages with fewer than `min_per_class` rows
    in either class are omitted. A null language is treated as the empty string.
    """
    score_bin, toxic = F.col("step"), F.col("toxic")
    binned = scored.select(
        "doc_id",
        text_or_empty("lang").alias("lang"),
        F.floor(_STEPS * F.col("score")).alias("step"),
    )
    histogram = (
        _join_labels(binned, labels)
        .groupBy("lang", "step")
        .agg(F.sum(toxic).alias("toxic"), F.count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(score_bin.desc())
    total_toxic = F.sum(toxic).over(lang_window)
    total_rows = F.sum("rows").over(lang_window)
    f1 = (
        2
        * F.sum(toxic).over(desc_window)
        / (F.sum("rows").over(desc_window) + total_toxic)
    )
    # All thresholds above the next lower occupied bin, up to this bin, flag the same rows.
    min_bin = F.coalesce(F.lead(score_bin).over(desc_window) + 1, F.lit(0))
    threshold = F.least(
        F.greatest(F.lit(THRESHOLD), min_bin / _STEPS), score_bin / _STEPS
    )
    sort_key = F.struct("f1", -F.abs(F.col("threshold") - THRESHOLD), "threshold")
    return materialize(
        histogram.select(
            "lang",
            f1.alias("f1"),
            threshold.alias("threshold"),
            F.least(total_toxic, total_rows - total_toxic).alias("rarer_class"),
        )
        .filter(F.col("rarer_class") >= min_per_class)
        .groupBy("lang")
        .agg(F.max_by("threshold", sort_key).alias("threshold"))
    )


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace the per-language `threshold` and `flagged` (`score >= threshold`) columns."""
    base = scored.drop("threshold", "flagged")
    keyed = base.select(row_struct(), text_or_empty("lang").alias("lang"))
    joined = lookup(keyed, thresholds, "lang")
    threshold = F.coalesce("threshold", F.lit(THRESHOLD))
    flagged = F.col("row.score") >= threshold
    return joined.select(
        "row.*", threshold.alias("threshold"), flagged.alias("flagged")
    )


def rate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    max_texts: int = MAX_TEXTS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Train, score and calibrate, returning (doc_id, lang, score, threshold, flagged) per document.

    Training works as in `train_classifier`. Thresholds are calibrated on all labelled rows. Texts
    in the training sample use out-of-fold scores for calibration, because a model is overconfident
    on its own training data.

    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    sample = _build_training_sample(docs, labels, max_texts, max_bytes)
    key = content_hash(text_or_empty()).alias("key")
    score = toxicity_score(F.col("text"), _fit_model(sample, settings)).alias("score")
    scored = materialize(docs.select("doc_id", "lang", key, score))

    oof_scores = docs.sparkSession.createDataFrame(
        _out_of_fold_scores(sample, settings)
    )
    calibration_set = scored.join(F.broadcast(oof_scores), "key", "left")
    calibration_set = calibration_set.withColumn(
        "score", F.coalesce("unseen_score", "score")
    )
    return flag_by_language(
        scored.drop("key"), calibrate_thresholds(calibration_set, labels)
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect a deduplicated sample of (key, text, toxic), sorted by content hash."""
    key = content_hash(text_or_empty()).alias("key")
    doc_sizes = docs.select(
        "doc_id", key, F.octet_length(text_or_empty()).alias("bytes")
    )
    candidates = materialize(
        _join_labels(doc_sizes, labels)
        .groupBy("key", "bytes")
        .agg(F.max("toxic").alias("toxic"))
        .filter(F.col("bytes") <= max_bytes // 2)
    )
    non_toxic, toxic = (
        candidates.filter(F.col("toxic") == label).orderBy("key").limit(max_texts // 2)
        for label in (0, 1)
    )
    cum_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("key"))
    sampled = (
        non_toxic.union(toxic)
        .withColumn("fits", cum_bytes <= max_bytes // 2)
        .filter("fits")
    )
    return (
        docs.select(key, text_or_empty().alias("text"))
        .join(F.broadcast(sampled.select("key", "toxic")), "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )


def _fit_model(sample: pa.Table, settings: CnnSettings) -> TextCnn:
    return TextCnn.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def _out_of_fold_scores(sample: pa.Table, settings: CnnSettings) -> pa.Table:
    """Return (key, unseen_score) for each sampled text, using stratified cross-validation."""
    folds = (
        invert_permutation(np.argsort(sample["toxic"].to_numpy(), kind="stable"))
        % _CALIBRATION_FOLDS
    )
    scores = np.empty(len(sample))
    for fold in np.unique(folds):
        model = _fit_model(sample.filter(folds != fold), settings)
        texts = sample["text"].filter(folds == fold).combine_chunks()
        scores[folds == fold] = _score_in_blocks(texts, model, _SCORING_BATCH_BYTES)
    return pa.table({"key": sample["key"], "unseen_score": scores})


def _score_in_blocks(
    texts: pa.Array, model: TextCnn, block_bytes: int = BLOCK_BYTES
) -> np.ndarray:
    return np.concatenate(
        [model.score(texts[block]) for block in block_slices(texts, block_bytes)]
    )


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    doc_labels = valid.groupBy("doc_id").agg(
        F.max(F.col("toxic") != 0).cast("int").alias("toxic")
    )
    return lookup(
        df.filter(F.col("doc_id").isNotNull()),
        materialize(doc_labels),
        "doc_id",
        "inner",
    )
