"""Example-based tests for the reports used to tune track terms, settings and word lists."""

import json
from datetime import date, timedelta
from math import sqrt

from moodline.learning.gold import entry_precision
from moodline.operators.results import compute_latest_results, compute_latest_scores
from moodline.operators.scoring import score
from moodline.reports.breakdowns import has_valid_location
from moodline.reports.terms import detect_sentiment_shifts
from moodline.reports.timeline import compute_author_weighted_share
from moodline.reports.tuning import (
    audit_terms,
    compute_batch_sizes,
    summarize_connections,
)
from moodline.reports.vocabulary import (
    compare_with_separated_words,
    measure_edit_impact,
)
from moodline.sources.track_terms import TrackTerms
from tests.compare import assert_same_rows
from tests.rows import (
    START,
    timestamp_at,
    make_edit,
    create_df,
    line,
    make_message,
    status,
    tweet,
)


def score_texts(spark, lists, *texts):
    return compute_latest_results(
        create_df(spark, "tweets", map(tweet, range(len(texts)), texts)), lists
    )


def test_term_is_needed_when_it_is_the_only_match_for_a_status(spark):
    terms = TrackTerms.from_entries(spark, ["tea", "TEA ", "green tea", "cocoa", ""])
    multi_match_status = status(1, "Green tea")
    french_status = status(2, "tea", lang="fr")
    feed_df = create_df(
        spark,
        "feed_lines",
        map(line, range(4), [multi_match_status, french_status, "tea", ""]),
    )

    assert_same_rows(
        audit_terms(feed_df, terms),
        [
            ("tea", 2, 1, 1, len(multi_match_status + french_status), "needed"),
            ("green tea", 1, 1, 0, len(multi_match_status), "redundant"),
            ("cocoa", 0, 0, 0, 0, "unused"),
        ],
    )


def test_connection_summary_reports_stalls_warnings_and_last_disconnect(spark):
    payloads = {
        0: "",
        89.999: json.dumps({"warning": {"percent_full": 60}}),
        179.999: '{"\\u0077arning": {"percent_full": 75}}',
        180: json.dumps({"disconnect": {"code": 9}}),
        500: json.dumps({"disconnect": {"code": 4}}),
        501: json.dumps({"disconnect": {"code": "5"}}),
    }
    lines = [
        line(n, raw, timestamp_at(seconds))
        for n, (seconds, raw) in enumerate(payloads.items())
    ]
    status_line = line(9, status(1, "a warning"), timestamp_at(300), connection_id=2)

    assert_same_rows(
        summarize_connections(create_df(spark, "feed_lines", [*lines, status_line])),
        [
            (1, timestamp_at(0), timestamp_at(501), 6, 2, 320, 75, 4),
            (2, timestamp_at(300), timestamp_at(300), 1, 0, None, None, None),
        ],
    )


def test_computes_batch_sizes_per_distinct_interval(spark):
    arrivals = [(0, 0, "é"), (1.9, 1, None), (2, 1, "abc"), (9.9, 1, ""), (10, 0, "a")]
    messages = (
        make_message(n, value, timestamp_at(seconds), partition_no=partition)
        for n, (seconds, partition, value) in enumerate(arrivals)
    )

    sizes_df = compute_batch_sizes(
        create_df(spark, "topic_messages", messages), [2, 10, 2]
    )

    assert_same_rows(sizes_df, [(2, 4, 1.25, 2, 1, 3), (10, 2, 2.5, 4, 3, 5)])


def test_authors_are_weighted_equally_regardless_of_tweet_count(spark, lists):
    tweets = [
        *(tweet(n, "good") for n in range(8)),
        *(tweet(n, "bad", user_id=n) for n in (8, 9)),
    ]

    daily_df = compute_author_weighted_share(
        compute_latest_scores(create_df(spark, "tweets", tweets), lists)
    )

    assert_same_rows(daily_df, [(START.date(), 10, 3, 0.8, 1 / 3, 0.8)])


def test_sentiment_shift_requires_recent_baseline_and_enough_tweets(spark):
    counts = [("big", 0, 100, 80), ("big", 7, 100, 20), ("big", 15, 100, 99)]
    counts += [
        ("small", 0, 2, 0),
        ("small", 1, 2, 2),
        ("even", 0, 5, 5),
        ("even", 1, 5, 5),
    ]
    daily_rows = [
        (term, date(2024, 3, 1) + timedelta(day), *rest) for term, day, *rest in counts
    ]
    schema = "term string, tweet_day date, tweets bigint, positive bigint"

    shifts_df = detect_sentiment_shifts(create_df(spark, schema, daily_rows)).dropna(
        subset="z_score"
    )

    expected = [("big", -sqrt(72), "down"), ("small", 2.0, None)]
    assert_same_rows(shifts_df.select("term", "z_score", "shift"), expected)


def test_separating_words_finds_additional_lexicon_matches(spark, lists):
    results_df = score_texts(
        spark, lists, "so-bad", "good\nbad,awful", "ba'd", "the/is", ""
    )

    assert_same_rows(
        compare_with_separated_words(results_df, lists),
        [
            ("positive", "negative", 3, 1, 3),
            ("negative", "negative", 1, 0, 0),
            ("positive", "positive", 1, 0, 0),
        ],
    )


def test_edit_impact_is_measured_independently_and_excludes_no_ops(spark, lists):
    results_df = score_texts(
        spark, lists, "meh good", "meh meh good", "bad", "bad awful", "the is"
    )
    changes = [
        ("add", "neg", "meh"),
        ("remove", "neg", "bad"),
        ("add", "pos", "unheard"),
        ("add", "pos", "good"),
        ("remove", "neg", "awful"),
        ("add", "neg", "awful"),
        ("add", "stop", "bad"),
    ]
    edits_df = create_df(
        spark,
        "lexicon_edits",
        (make_edit(n, START, *change) for n, change in enumerate(changes)),
    )

    assert_same_rows(
        measure_edit_impact(results_df, lists, edits_df).drop("polarity"),
        [("meh", "add", 2, 1), ("bad", "remove", 2, 1), ("unheard", "add", 0, 0)],
    )


def test_flags_entry_as_misleading_when_gold_labels_clearly_disagree(spark, lists):
    rows = (
        [("great great", "negative")] * 5
        + [("mixed", "negative")] * 4
        + [("", "positive")]
    )
    labelled_df = score(create_df(spark, "tweet_text string, gold string", rows), lists)

    assert_same_rows(
        entry_precision(labelled_df),
        [
            ("pos", "great", 5, 0, 0, True),
            ("pos", "mixed", 4, 0, 0, False),
            ("neg", "mixed", 4, 4, 1, False),
        ],
    )


def test_latest_scores_deduplicates_before_filtering(spark, lists):
    location = {"lon": 1.0, "lat": 2.0}
    originals = [tweet(1, "good", geo=location), tweet(2, "good")]
    redeliveries = [
        tweet(1, "good", timestamp_at(1)),
        tweet(2, "bad", timestamp_at(1), geo=location),
    ]

    geotagged_df = compute_latest_scores(
        create_df(spark, "tweets", originals + redeliveries),
        lists,
        has_valid_location(),
    )

    assert_same_rows(geotagged_df.select("tweet_id", "sentiment"), [(2, "negative")])
