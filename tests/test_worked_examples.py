"""Tests for jobs with complex logic, using small inputs and hand-computed expected results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from moodline.catalog import jobs
from moodline.functions.clock import HOUR, MINUTE
from tests.compare import assert_same_rows, physical_plan
from tests.rows import (
    add_rows,
    timestamp_at,
    lexicon,
    line,
    make_message,
    status,
    tweet,
    make_vote,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        for table, rows in {"lexicon": lexicon(), **tables}.items():
            add_rows(tmp_path, table, rows)
        return jobs()[name](spark, str(tmp_path))

    return run_job


def test_spike_episodes(run):
    # Hour 23 lacks a full baseline. The trailing 24-hour means before hours 24, 25 and 27
    # are 0.375, 0.58 and 1.25.
    hourly_counts = {23: 9, 24: 5, 25: 12, 26: 4, 27: 5, 60: 5}
    hours = [hour for hour, count in hourly_counts.items() for _ in range(count)]
    tweets = [
        tweet(n, "bad tea", timestamp_at(hour * HOUR)) for n, hour in enumerate(hours)
    ]
    tweets += [
        tweet(-1, "no term", timestamp_at(HOUR - 1)),
        tweet(-2, "good tea", timestamp_at(26 * HOUR)),
    ]

    episodes_df = run(
        "negative_spike_episodes", tweets=tweets, track_terms=[(1, "tea")]
    )

    assert_same_rows(
        episodes_df,
        [
            ("tea", timestamp_at(24 * HOUR), 2, 17, 12),
            ("tea", timestamp_at(60 * HOUR), 1, 5, 5),
        ],
    )


def test_change_history(run):
    texts = ["good", "good", "great", "bad", "good"]
    messages = [
        make_message(n, status(7, text), timestamp_at(min(n, 3)))
        for n, text in enumerate(texts)
    ]

    history_df = run("sentiment_change_history", topic_messages=messages)

    expected = [
        (7, 1, timestamp_at(0), timestamp_at(2), 2, "positive", False),
        (7, 2, timestamp_at(2), timestamp_at(3), 1, "positive", False),
        (7, 3, timestamp_at(3), timestamp_at(3), 1, "negative", True),
        (7, 4, timestamp_at(3), None, 1, "positive", True),
    ]
    assert_same_rows(history_df, expected)


def test_keyword_search(run):
    texts = [
        "night train",
        "train night night",
        "Train, night!",
        "bad night train",
        "night",
    ]
    search_terms = [(1, "TRAIN the night train"), (2, "the")]

    tweets = [tweet(*row) for row in enumerate(texts)]
    matches_df = run("keyword_search", tweets=tweets, track_terms=search_terms)

    positive_rows = [
        (1, "positive", *row, 3) for row in [(1, 1, 3), (2, 2, 2), (3, 0, 2)]
    ]
    assert_same_rows(matches_df, [*positive_rows, (1, "negative", 1, 3, 2, 1)])


def test_retweet_amplification(run):
    def make_retweet(tweet_id, text, seconds, user_id, followers, original_id=1):
        author = {"user_id": user_id, "followers_count": followers}
        return tweet(
            tweet_id, text, timestamp_at(seconds), retweet_of_id=original_id, **author
        )

    tweets = [
        tweet(1, "bad"),
        make_retweet(2, "bad", HOUR, 5, 10),
        make_retweet(3, "good", HOUR + 1, 5, 30),
        make_retweet(4, "bad", -1, 6, None),
        make_retweet(5, "good", 0, 6, 7, original_id=99),
    ]

    result_df = run("retweet_amplification", tweets=tweets)

    assert_same_rows(
        result_df, [(1, 3, 2, 2, 30, "negative", 1), (99, 1, 0, 1, 7, None, None)]
    )


def test_threshold_sweep(run):
    # The net scores are 50% and -33.3%. The third text has no tokens.
    tweets = [tweet(1, "good tea"), tweet(2, "bad old tea"), tweet(3, "the is")]
    votes = [
        make_vote(1, 1, "negative"),
        make_vote(2, 1, "positive"),
        make_vote(3, 1, "positive"),
    ]

    sweep_df = run("decision_threshold_sweep", tweets=tweets, tweet_labels=votes)

    expected = [(percent, 1, 1, 0, 0, 0.5, 1.0) for percent in range(-100, -33)]
    expected += [(percent, 0, 1, 1, 0, 0.0, 0.0) for percent in range(-33, 51)]
    expected += [(percent, 0, 0, 1, 1, None, 0.0) for percent in range(51, 101)]
    assert_same_rows(sweep_df, expected)


def test_author_sessions(run):
    tweets = [
        tweet(1, "good"),
        tweet(2, "bad", timestamp_at(HOUR)),
        tweet(3, "good", timestamp_at(90 * MINUTE + 1)),
        tweet(4, "bad", timestamp_at(30 * MINUTE), received_at=timestamp_at(9 * HOUR)),
        tweet(1, "bad", received_at=timestamp_at(5)),
    ]

    sessions_df = run("stream_author_sessions", tweets=tweets)

    single_tweet_session = (
        1,
        timestamp_at(90 * MINUTE + 1),
        timestamp_at(90 * MINUTE + 1),
        1,
        0,
        "positive",
        "positive",
    )
    assert_same_rows(
        sessions_df,
        [
            (1, timestamp_at(0), timestamp_at(HOUR), 3, 2, "positive", "negative"),
            single_tweet_session,
        ],
    )


def test_negative_streaks(run):
    texts = "bad bad good bad bad bad bad bad bad good bad bad".split()
    tweets = [tweet(n, text, timestamp_at(n // 2)) for n, text in enumerate(texts)]
    tweets += [
        tweet(12, "good", timestamp_at(20), lang="fr"),
        tweet(2, "good", timestamp_at(21)),
    ]
    tweets += [tweet(13, "bad", timestamp_at(22))]

    alerts_df = run("stream_negative_streaks", tweets=tweets)

    assert_same_rows(
        alerts_df, [(1, 1, 5, timestamp_at(2), 3), (1, 2, 13, timestamp_at(22), 10)]
    )


def test_trending_hashtags(run):
    events = [(0, 1, "good", "a"), (0, 1, "bad", "Aa"), (1, 1, "good", "abcdefg")]
    events += [(1, 2, "bad", "ag"), (2, 3, "good", "a")]
    messages = [
        make_message(
            n,
            status(tweet_id, text, entities=make_hashtag_entities(tags)),
            timestamp_at(hour * HOUR),
        )
        for n, (hour, tweet_id, text, tags) in enumerate(events)
    ]

    trends_df = run("stream_trending_hashtags", topic_messages=messages)

    second_hour = [
        ("g", 2, 1, 2),
        ("a", 2, 1, 1),
        ("b", 1, 0, 1),
        ("c", 1, 0, 1),
        ("d", 1, 0, 1),
    ]
    ranked_rows = [
        (timestamp_at(HOUR), rank, *row) for rank, row in enumerate(second_hour, 1)
    ]
    assert_same_rows(trends_df, [(timestamp_at(0), 1, "a", 1, 1, 1), *ranked_rows])


def test_term_suggestions(run):
    # Of 18 texts, 5 match the term and 6 contain the word, so the lift is exactly 3.
    texts = [
        *(f"Tea, CUP {n}" for n in range(5)),
        "cup_",
        "écup",
        "écup",
        *map(str, range(10, 21)),
    ]
    lines = [line(n, status(n, text, lang="fr")) for n, text in enumerate(texts)]

    suggestions_df = run(
        "track_term_suggestions", feed_lines=lines, track_terms=[(1, "tea")]
    )

    assert_same_rows(suggestions_df, [("tea", "cup", 5, 6, 5, 3.0, 2)])


def test_negation_cues(run):
    texts = [
        "Good, " + "not good " * 4 + "not\nbad",
        "is good " * 5 + "so mixed so great so great",
    ]
    tweets = [
        *(tweet(*row) for row in enumerate(texts)),
        tweet(2, texts[0], retweet_of_id=0),
    ]
    votes = [
        make_vote(0, 1, "negative"),
        make_vote(1, 1, "positive"),
        make_vote(2, 1, "negative"),
    ]

    cues_df = run("negation_cues", tweets=tweets, tweet_labels=votes)

    assert_same_rows(
        cues_df, [("not", 5, 4, 0.8, 2.4, False), ("is", 5, 0, 0.0, 0.0, True)]
    )


def make_hashtag_entities(tags):
    return {"hashtags": [{"text": tag} for tag in tags]}


@pytest.mark.parametrize(
    "job",
    [
        "term_daily_sentiment",
        "term_driver_words",
        "negative_spike_episodes",
        "approx_term_reach",
    ],
)
def test_term_reports_scan_archive_once_without_shuffling_text(job, run, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(
        physical_plan(run(job, tweets=[tweet(1, "tea")], track_terms=[(1, "tea")]))
    )

    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not re.search("text|keywords", str(shuffle_inputs))
    assert len(re.findall("ReadSchema: .*lang:string", "".join(plans))) == 1
