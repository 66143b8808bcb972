"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from moodline.catalog import jobs
from moodline.crosscheck import find_sql_files
from moodline.sources.tables import SCHEMAS
from tests import crowded
from tests.compare import assert_matches_sql, load_job_sql
from tests.rows import add_rows, lexicon

# Jobs that salt a potentially skewed join key when the other side cannot be broadcast.
SALTED_JOBS = (
    "archive_scrub_geo",
    "keyword_search",
    "naive_bayes_sentiment",
    "reply_circle_sentiment",
    "reply_thread_sentiment",
    "retweet_amplification",
    "stream_negative_responses",
    "stream_negative_streaks",
    "stream_online_learning",
    "word_polarity_propagation",
)

# Jobs that match track terms and score sentiment within a streaming query.
TRACKING_STREAMS = (
    "author_text_lines",
    "feed_to_store_end_to_end",
    "producer_stream_to_topic",
    "stream_sliding_term_sentiment",
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Create a dataset in which every table except the lexicon is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_rows(data_dir, table, lexicon() if table == "lexicon" else [])
    return str(data_dir)


@pytest.fixture(scope="module")
def long_lists_dir(tmp_path_factory):
    """Create a random dataset with 5,000 extra track terms and 100,000 extra lexicon entries."""
    data_dir = tmp_path_factory.mktemp("long-lists")
    for table, rows in crowded.tables(seed=2).items():
        add_rows(data_dir, table, rows)
    add_rows(data_dir, "track_terms", [(n, f"term{n}") for n in range(1_000, 6_000)])
    add_rows(
        data_dir, "lexicon", [(f"word{n}", "pos", n) for n in range(1_000, 101_000)]
    )
    return str(data_dir)


def assert_job_matches_sql(spark, data_dir):
    return lambda job: assert_matches_sql(
        jobs()[job](spark, data_dir), load_job_sql(job), data_dir
    )


@pytest.mark.parametrize("case", find_sql_files())
def test_matches_sql_on_sample_and_edge_case_rows(
    case, concurrently, spark, awkward_dir
):
    concurrently(assert_job_matches_sql(spark, awkward_dir))


@pytest.mark.parametrize("case", find_sql_files())
def test_matches_sql_on_random_rows_with_key_collisions(
    case, concurrently, spark, crowded_dir
):
    concurrently(assert_job_matches_sql(spark, crowded_dir))


@pytest.mark.parametrize("case", SALTED_JOBS)
def test_matches_sql_without_broadcasts(
    case, concurrently, spark_without_broadcasts, awkward_dir
):
    concurrently(assert_job_matches_sql(spark_without_broadcasts, awkward_dir))


@pytest.mark.parametrize("case", TRACKING_STREAMS)
def test_matches_sql_with_large_term_and_word_lists(
    case, concurrently, spark, long_lists_dir
):
    concurrently(assert_job_matches_sql(spark, long_lists_dir))


@pytest.mark.parametrize("case", jobs())
def test_handles_empty_tables(case, concurrently, spark, empty_dir):
    def check_job(job):
        if job in find_sql_files():
            assert_job_matches_sql(spark, empty_dir)(job)
        else:
            rows = jobs()[job](spark, empty_dir).collect()
            assert len(rows) == (96 if job == "hourly_volume_forecast" else 0)

    concurrently(check_job)
