"""Test ML jobs against held-out tweets or an exact reference solution."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodline.functions.text import words
from moodline.learning import embeddings
from moodline.learning.audience import author_segments
from moodline.learning.calibration import Calibration, score_calibration
from moodline.learning.classifier import (
    SentimentClassifier,
    learned_sentiment_classifier,
    train_and_test,
    with_features,
)
from moodline.learning.forecast import (
    TRAINING_START,
    forecast_volume,
    hourly_volume_forecast,
)
from moodline.learning.gold import labelled_results
from moodline.learning.naive_bayes import (
    emoticon_trained_classifier,
    label_by_emoticons,
)
from moodline.learning.themes import complaint_themes, complaint_topics
from moodline.learning.word_lists import (
    learn_word_lists,
    learned_word_lists,
    write_list_files,
)
from moodline.operators.results import compute_latest_results
from moodline.sources.tables import Tables
from moodline.sources.word_lists import WordLists
from tests import plain
from tests.compare import assert_same_rows, query_rows, collect_tuples
from tests.rows import START, add_rows, create_df, tweet, make_vote

HOLDOUT_FILTER = "created_at >= '2024-03-14'"


def load_evaluation_examples(data_dir, condition):
    """Return the ID, keywords and gold label of each tweet in the evaluation set."""
    sql = f"""
        SELECT tweet_id, tweet_keywords, gold FROM results JOIN gold_labels USING (tweet_id)
        WHERE retweet_of_id IS NULL AND {condition}"""
    return query_rows(sql, data_dir)


def ids(data_dir, condition):
    return query_rows(f"SELECT tweet_id FROM results WHERE {condition}", data_dir)


def accuracy(predictions, examples):
    predicted = dict(collect_tuples(predictions.select("tweet_id", "predicted")))
    return mean(predicted[tweet_id] == gold for tweet_id, _, gold in examples)


def score_texts(spark, lists, texts):
    tweets = [tweet(n, text) for n, text in enumerate(texts)]
    return compute_latest_results(create_df(spark, "tweets", tweets), lists)


def test_classifier_outperforms_lexicon_on_holdout_set(spark, awkward_dir):
    predictions = learned_sentiment_classifier(spark, awkward_dir)

    examples = load_evaluation_examples(awkward_dir, HOLDOUT_FILTER)
    baseline = predictions.withColumn("predicted", F.col("lexicon_sentiment"))
    assert_same_rows(predictions.select("tweet_id"), ids(awkward_dir, HOLDOUT_FILTER))
    assert accuracy(predictions, examples) > max(0.65, accuracy(baseline, examples))


def test_classifier_learns_negation_without_label_leakage(spark, lists, tmp_path):
    labels = {
        "good": "positive",
        "not good": "negative",
        "bad": "negative",
        "not bad": "positive",
    }
    texts = [*labels] * 30 + [*labels, "", "the is"]
    votes = [make_vote(n, 1, labels[text]) for n, text in enumerate(texts[:120])]
    noisy_votes = [make_vote(n, 1, "negative") for n in range(120, 126)]
    results = score_texts(spark, lists, texts)
    held_out = F.col("tweet_id") >= 120

    tweets = results.select("tweet_id", "tweet_text", "retweet_of_id")
    predictions = train_and_test(
        tweets,
        lists,
        create_df(spark, "tweet_labels", votes + noisy_votes),
        held_out,
        str(tmp_path),
    )

    assert [row.predicted for row in sorted(predictions.collect())][:4] == list(
        labels.values()
    )
    loaded_model = SentimentClassifier.load(f"{tmp_path}/model")
    reloaded_predictions = loaded_model.predict(
        with_features(results.filter(held_out), lists)
    )
    columns = ["tweet_id", "p_positive"]
    assert_same_rows(
        reloaded_predictions.select(*columns), predictions.select(*columns)
    )
    assert spark.read.parquet(f"{tmp_path}/accuracy").first().labelled_tweets == 6


def test_emoticon_classifier_generalizes_to_unlabelled_tweets(spark, awkward_dir):
    unlabelled = (
        r"regexp_matches(tweet_text, ':-?\)') = regexp_matches(tweet_text, ':-?\(')"
    )

    predictions = emoticon_trained_classifier(spark, awkward_dir)

    assert_same_rows(predictions.select("tweet_id"), ids(awkward_dir, unlabelled))
    assert (
        accuracy(predictions, load_evaluation_examples(awkward_dir, unlabelled)) >= 0.58
    )


def test_emoticon_classifier_handles_edge_cases_and_single_class(
    spark, lists, tmp_path
):
    texts = ["sun :)", "rain :-(", "Sun!", "sun", "rain :) :(", ""]
    tweets = create_df(spark, "tweet_id bigint, tweet_text string", enumerate(texts))

    predictions = label_by_emoticons(tweets, lists, f"{tmp_path}/both")

    expected = {2: 2 / 3, 3: 2 / 3, 4: 1 / 3, 5: 1 / 2}
    assert dict(collect_tuples(predictions.drop("predicted"))) == pytest.approx(
        expected
    )
    assert label_by_emoticons(
        tweets.filter("tweet_id <> 1"), lists, f"{tmp_path}/one"
    ).isEmpty()


def test_learned_word_lists_generalize_to_holdout_set(spark, awkward_dir):
    entries = learned_word_lists(spark, awkward_dir).collect()

    positive, negative = (
        {r.word for r in entries if r.polarity == p} for p in ("pos", "neg")
    )
    assert (
        len(positive | negative) == len(entries)
        and max(len(positive), len(negative)) <= 500
    )
    is_correct = [
        plain.score(keywords, positive, negative, stop=()).sentiment == gold
        for _, keywords, gold in load_evaluation_examples(awkward_dir, HOLDOUT_FILTER)
    ]
    assert mean(is_correct) >= 0.58


def test_learns_word_lists_when_lexicon_has_only_stop_words(spark, tmp_path):
    labels = {"sunny": "positive", "rainy": "negative"}
    examples = list(
        enumerate((word, letter) for word in labels for letter in "abcdefgh")
    )
    add_rows(tmp_path, "lexicon", [{"word": "the", "polarity": "stop", "line_no": 1}])
    add_rows(
        tmp_path,
        "tweets",
        [tweet(n, f"the {word} {extra}") for n, (word, extra) in examples],
    )
    add_rows(
        tmp_path,
        "tweet_labels",
        [make_vote(n, 1, labels[word]) for n, (word, _) in examples],
    )

    learned = learned_word_lists(spark, str(tmp_path))

    assert_same_rows(
        learned.select("word", "polarity"), [("sunny", "pos"), ("rainy", "neg")]
    )


def test_learned_word_lists_round_trip_through_files(spark, tmp_path):
    examples = [
        (f"{word} common {'x' * (n + 1)}", gold)
        for word, gold in (("sun", "positive"), ("rain", "negative"))
        for n in range(9)
    ]
    labelled = create_df(
        spark, "tweet_keywords string, gold string", [*examples, ("", "positive")]
    )
    (tmp_path / "stop.txt").write_text("the")

    write_list_files(learn_word_lists(labelled), str(tmp_path))

    loaded = WordLists.load(spark, str(tmp_path)).inline
    assert (loaded["pos"], loaded["neg"]) == ({"sun"}, {"rain"})
    assert learn_word_lists(labelled.filter("gold = 'positive'")).isEmpty()


def exact_coefficients(examples):
    """Fit L2-regularized logistic regression using Newton's method.

    Minimizes the summed log loss plus half the squared weights, excluding the intercept.
    """
    features = np.array([(1, *scores) for *scores, _ in examples])
    labels = np.array([gold == "positive" for *_, gold in examples])
    penalty = np.diag([0.0, 1.0, 1.0])
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (p - labels) + penalty @ weights
        )
    return weights


def test_calibration_converges_to_exact_optimum(spark, awkward_dir):
    scores_sql = "SELECT tweet_id, positive_score, negative_score FROM results"
    training_sql = """
        SELECT positive_score, negative_score, gold FROM results JOIN gold_labels USING (tweet_id)
        WHERE n_tokens > 0"""
    a, b, c = exact_coefficients(query_rows(training_sql, awkward_dir))
    expected = {
        tweet_id: (
            None
            if np.isnan(x)
            else pytest.approx(1 / (1 + np.exp(-a - b * x - c * y)), 1e-4)
        )
        for tweet_id, x, y in query_rows(scores_sql, awkward_dir)
    }

    assert (
        dict(collect_tuples(score_calibration(spark, awkward_dir).drop("sentiment")))
        == expected
    )


def test_calibration_on_separable_data_round_trips_and_requires_both_classes(
    spark, tmp_path
):
    examples = [(0.5, 0.0, "positive")] * 5 + [
        (0.0, 0.0, "negative"),
        (0.25, 0.0, "negative"),
    ]
    schema = "positive_score float, negative_score float, gold string, n_tokens bigint"
    df = create_df(
        spark,
        schema,
        [(*row, 4) for row in examples] + [(np.nan, np.nan, "negative", 0)],
    )

    Calibration.fit(df).save(spark, f"{tmp_path}/curve.json")

    loaded = vars(Calibration.load(spark, f"{tmp_path}/curve.json"))
    assert list(loaded.values()) == pytest.approx(
        exact_coefficients(examples), abs=1e-5
    )
    assert Calibration.fit(df.filter("gold = 'negative'")) is None


def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, awkward_dir):
    sql = "SELECT sentiment, date_trunc('hour', created_at), count(*) FROM results GROUP BY ALL"
    counts = Counter({row[:2]: row[2] for row in query_rows(sql, awkward_dir)})

    rows = collect_tuples(hourly_volume_forecast(spark, awkward_dir))

    def compute_hourly_mean(sentiment, hour):
        hour_starts = (
            TRAINING_START + timedelta(days=day, hours=hour.hour) for day in range(12)
        )
        return mean(counts[sentiment, start] for start in hour_starts)

    assert len({row[:2] for row in rows}) == 96
    assert all(actual == counts[sentiment, hour] for sentiment, hour, actual, _ in rows)
    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert error <= 1.1 * sum(
        abs(row[2] - compute_hourly_mean(*row[:2])) for row in rows
    )


def test_forecast_dampens_spikes_and_uses_only_training_window(spark):
    daily = [
        (START + timedelta(days=day), "negative") for day in range(12) for _ in range(3)
    ]
    spikes = [
        (START + timedelta(days=day), "negative")
        for day in (-1, 5, 12)
        for _ in range(900)
    ]
    scores = create_df(spark, "created_at timestamp, sentiment string", daily + spikes)

    nonzero = (
        forecast_volume(scores, START)
        .filter("forecast > 0")
        .select("actual", "forecast")
    )

    assert_same_rows(nonzero, [(900, 3.5), (0, 3.5)])


def test_author_segments_have_exact_features_and_compact_clusters(spark, awkward_dir):
    sql = """
        SELECT user_id, avg((positive_hits > negative_hits)::INT),
            avg((positive_hits < negative_hits)::INT), avg((retweet_of_id IS NOT NULL)::INT),
            avg((reply_to_id IS NOT NULL)::INT)
        FROM results GROUP BY user_id HAVING count(*) >= 5"""

    rows = collect_tuples(author_segments(spark, awkward_dir))

    assert_same_rows([row[:5] for row in rows], query_rows(sql, awkward_dir))
    points = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * points.var(
        axis=0
    ).sum() * len(rows)


def test_complaint_themes_recovers_synthetic_topics(spark, lists):
    rng = random.Random(1)
    topics = [
        [topic + letter for letter in "abcdefghijkl"]
        for topic in ("rail", "food", "net")
    ]
    texts = [" ".join(["awful", *rng.sample(topics[n % 3], 5)]) for n in range(600)]
    noise = ["bad", "the is", *["good raila"] * 50]

    rows = complaint_themes(
        score_texts(spark, lists, texts + noise), topics=3, top_words=6
    ).collect()

    actual = sorted(
        (row.tweets, *{word[:-1] for word in row.top_words or []}) for row in rows
    )
    assert actual == [(2,), (200, "food"), (200, "net"), (200, "rail")]


def test_complaint_topics_do_not_collapse_into_one(spark, sample_dir):
    """The largest topic has under 1.5x as many negative tweets as the most-matched term."""
    ((max_term_count,),) = query_rows(
        """SELECT count(*) FROM results JOIN term_matches USING (tweet_text)
        WHERE sentiment = 'negative' GROUP BY term ORDER BY 1 DESC LIMIT 1""",
        sample_dir,
    )
    topic_sizes = complaint_topics(spark, sample_dir).groupBy("topic").sum("tweets")
    assert max(size for _, size in collect_tuples(topic_sizes)) < 1.5 * max_term_count


def test_complaint_topics_cover_all_negative_tweets(spark, awkward_dir):
    sql = "SELECT tweet_day, count(*) FROM results WHERE sentiment = 'negative' GROUP BY ALL"
    daily_counts = (
        complaint_topics(spark, awkward_dir).groupBy("tweet_day").sum("tweets")
    )
    assert_same_rows(daily_counts, query_rows(sql, awkward_dir))


def test_suggests_words_that_share_context_with_lexicon_entries(spark):
    rng = random.Random(1)
    similar = {
        label: [f"{label}{letter}" for letter in "abcdefgh"] for label in ("pos", "neg")
    }
    context = {
        label: [f"near{label}{letter}" for letter in "abcdefghijkl"]
        for label in similar
    }
    texts = [
        " ".join([rng.choice(similar[label]), *rng.sample(context[label], 3)])
        for label in [*similar] * 500
    ]
    tweets = create_df(
        spark, "tweet_keywords string", [(text,) for text in (*texts, "", " ", "once")]
    )
    lists = WordLists.from_words(spark, similar["pos"][:6], similar["neg"][:6], ["the"])

    suggestions = embeddings.suggest_lexicon_entries(
        embeddings.train_word_vectors(tweets), lists
    )

    actual = {row.word: row.suggested for row in suggestions.collect()}
    assert (
        actual.items()
        >= {word: label for label in similar for word in similar[label][6:]}.items()
    )
    assert not actual.keys() & {"once", *similar["pos"][:6], *similar["neg"][:6]}


def test_rare_words_are_embedded_and_used_as_context(spark):
    letters = "abcdefghij"
    common = [
        " ".join(f"{a}{b}{c}" for c in letters[:8]) for a in letters for b in letters
    ]
    texts = [
        *common,
        *(f"{text} again" for text in common),
        "left unique",
        "right unique",
    ]
    tweets = create_df(spark, "tweet_keywords string", zip(texts))

    vectors = embeddings.train_word_vectors(tweets, dimensions=embeddings.PROFILE_WIDTH)

    vectors_by_word = dict(collect_tuples(vectors.select("word", "vector")))
    assert vectors_by_word.keys() == set(" ".join(texts).split())
    assert np.dot(vectors_by_word["left"], vectors_by_word["right"]) == pytest.approx(1)


def test_suggested_polarities_agree_with_gold_labels(spark, sample_dir):
    tables = Tables(spark, str(Path(sample_dir).with_name("sf0.1")))
    word_col = F.explode(F.array_distinct(words("tweet_keywords"))).alias("word")
    texts = labelled_results(tables).select("tweet_keywords", "gold").distinct()
    labelled = texts.select(word_col, "gold")

    suggestions = embeddings.embedding_lexicon_neighbours(spark, tables.folder)

    agreement = F.avg(F.col("gold").startswith(F.col("suggested")).cast("int")).alias(
        "agreeing"
    )
    occurrences = suggestions.join(labelled, "word")
    word_stats = occurrences.groupBy("word").agg(agreement, F.count("*").alias("n"))
    majority_agrees = [
        row.agreeing > 0.5 for row in word_stats.filter("n >= 5").collect()
    ]
    assert len(majority_agrees) >= 500 and mean(majority_agrees) >= 0.87


def test_nearest_words_are_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_WORDS", 15)
    vectors = np.random.default_rng(1).normal(size=(60, 8))
    rows = [(f"w{n}", vector.tolist()) for n, vector in enumerate(vectors)]
    schema = "word string, vector array<double>"

    nearest = embeddings.find_nearest_words(
        create_df(spark, schema, rows[:20]), create_df(spark, schema, rows[20:]), 3
    )

    actual = defaultdict(list)
    for row in nearest.orderBy("place").collect():
        actual[row.word].append(row.neighbour)
    top_k = np.argsort(-vectors[:20] @ vectors[20:].T)[:, :3] + 20
    assert actual == {
        f"w{n}": [f"w{i}" for i in indices] for n, indices in enumerate(top_k)
    }
