"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from datetime import date
from math import sqrt

import pytest

from moodline.reports.inputs import approx_delivery_lag, compute_delivery_lag
from moodline.reports.terms import (
    approx_term_reach,
    estimate_reach,
    write_author_sketches,
)
from moodline.reports.timeline import (
    approx_score_quantiles,
    sampled_sentiment_share,
    estimate_positive_share,
)
from tests.compare import assert_same_rows, query_rows, collect_tuples
from tests.rows import timestamp_at, create_df, make_message, status, tweet


def assert_approx_percentile(value, sorted_values, percent):
    """Assert that `value` is in `sorted_values` and has a rank error of at most 0.5%."""
    size = len(sorted_values)
    assert value in sorted_values
    assert bisect_left(sorted_values, value) <= (percent / 100 + 0.005) * size + 1
    assert bisect_right(sorted_values, value) >= (percent / 100 - 0.005) * size - 1


def assert_lag_percentiles(row, sorted_lags):
    message_count, *percentiles, max_lag = row[2:]
    assert (message_count, max_lag) == (len(sorted_lags), sorted_lags[-1])
    assert percentiles == sorted(percentiles)
    for value, percent in zip(percentiles, (50, 95, 99)):
        assert_approx_percentile(value, sorted_lags, percent)


def test_delivery_lag_per_topic_and_hour(spark, awkward_dir):
    exact_sql = """
        SELECT topic, date_trunc('hour', arrived_at),
            list_sort(list(floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1000)::BIGINT))
        FROM messages WHERE is_status AND created_at IS NOT NULL GROUP BY ALL"""
    lags = {row[:2]: row[2] for row in query_rows(exact_sql, awkward_dir)}

    rows = collect_tuples(approx_delivery_lag(spark, awkward_dir))

    assert sorted(row[:2] for row in rows) == sorted(lags)
    for row in rows:
        assert_lag_percentiles(row, lags[row[:2]])


def test_delivery_lag_for_high_volume_hour_with_clock_skew(spark):
    rng = random.Random(1)
    lags = [int(rng.expovariate(1e-4)) - 500 for _ in range(30_000)]
    arrival_ms = int(timestamp_at(0).timestamp() * 1_000)
    payloads = [status(1, "", timestamp_ms=str(arrival_ms - lag)) for lag in lags]
    payloads.append(status(1, "no time"))
    messages = [
        make_message(n, payload, timestamp_at(0.000_9))
        for n, payload in enumerate(payloads)
    ]

    (row,) = collect_tuples(
        compute_delivery_lag(
            create_df(spark, "topic_messages", messages).repartition(4)
        )
    )

    assert_lag_percentiles(row, sorted(lags))


def test_score_quantiles_per_day(spark, awkward_dir):
    exact_sql = """
        SELECT tweet_day, name, list_sort(list(score))
        FROM (UNPIVOT (SELECT tweet_day, positive_score, negative_score
                       FROM results WHERE n_tokens > 0)
              ON positive_score, negative_score INTO NAME name VALUE score) GROUP BY ALL"""
    scores = {row[:2]: row[2] for row in query_rows(exact_sql, awkward_dir)}

    rows = collect_tuples(approx_score_quantiles(spark, awkward_dir))

    assert sorted(row[:3] for row in rows) == sorted(
        (*key, percent) for key in scores for percent in (25, 50, 75, 90, 99)
    )
    for day, score_name, percent, tweet_count, estimate in rows:
        assert tweet_count == len(scores[day, score_name])
        assert_approx_percentile(estimate, scores[day, score_name], percent)


def test_term_reach_per_day_and_overall(spark, awkward_dir):
    exact_sql = """
        SELECT term, sentiment, coalesce(tweet_day::VARCHAR, 'all'),
            count(*), count(DISTINCT user_id)
        FROM results JOIN term_matches USING (tweet_text)
        GROUP BY term, sentiment, ROLLUP (tweet_day)"""
    author_counts = {row[:4]: row[4] for row in query_rows(exact_sql, awkward_dir)}

    estimates = {
        row[:4]: row[4] for row in collect_tuples(approx_term_reach(spark, awkward_dir))
    }

    assert estimates == pytest.approx(author_counts, rel=0.05, abs=2)


def test_reach_counts_distinct_authors_across_days(spark, tmp_path):
    # Each of three days has 50,000 authors, half of whom also tweeted the day before.
    matches_df = spark.range(150_000).selectExpr(
        "array('term') AS terms",
        "'positive' AS sentiment",
        "timestamp_seconds(id div 50000 * 86400) AS created_at",
        "id - id div 50000 * 25000 AS user_id",
    )
    sketches_df = write_author_sketches(matches_df, f"{tmp_path}/sketches")

    two_day_reach = estimate_reach(
        sketches_df, (date(1970, 1, 2), date(1970, 1, 3))
    ).first()

    assert (two_day_reach.tweets, two_day_reach.authors) == (
        100_000,
        pytest.approx(75_000, rel=0.05),
    )
    assert estimate_reach(sketches_df).first().authors == pytest.approx(
        100_000, rel=0.05
    )
    assert all(len(row.authors) < 17_000 for row in sketches_df.collect())


def test_sampled_share_per_day(spark, awkward_dir):
    exact_sql = "SELECT tweet_day, count(*), avg((sentiment = 'positive')::INT) FROM results GROUP BY 1"
    daily_stats = {row[0]: row[1:] for row in query_rows(exact_sql, awkward_dir)}

    rows = collect_tuples(sampled_sentiment_share(spark, awkward_dir))

    assert {row[0]: row[1] for row in rows} == {
        day: count for day, (count, _) in daily_stats.items()
    }
    for day, tweet_count, sample_size, share, margin in rows:
        assert abs(sample_size - tweet_count / 10) <= 1.5 * sqrt(tweet_count) + 2
        assert abs(share - daily_stats[day][1]) <= 2.5 / sqrt(sample_size)
        assert margin == pytest.approx(1.96 * sqrt(share * (1 - share) / sample_size))


def test_sampling_ignores_row_order_and_superseded_deliveries(spark, lists):
    tweets = [tweet(n, "good" if n % 3 else "bad", timestamp_at(1)) for n in range(500)]
    superseded = [
        row | {"text": "awful", "received_at": timestamp_at(0)} for row in tweets
    ]

    baseline_df, reordered_df = (
        create_df(spark, "tweets", rows) for rows in (tweets, tweets[::-1] + superseded)
    )

    assert_same_rows(
        estimate_positive_share(reordered_df, lists),
        estimate_positive_share(baseline_df, lists),
    )
    assert estimate_positive_share(baseline_df, lists, fraction=0).first()[1:] == (
        500,
        0,
        None,
        None,
    )
