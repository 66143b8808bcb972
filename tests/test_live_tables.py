"""Test that live table results are independent of batch boundaries, restarts and crashes."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from moodline.sources.tables import BATCH_BYTES_SETTING, Tables
from moodline.sources.topics import parse_topic_names
from moodline.storage.segments import SegmentedTable
from moodline.streaming import held_batch
from moodline.streaming.authors import AuthorSessions, NegativeStreaks
from moodline.streaming.batches import BatchPreview, PairedScores, repeat_rows
from moodline.streaming.complaints import ComplaintResponses
from moodline.streaming.job import LiveTable
from moodline.streaming.keywords import FrequentKeywords
from moodline.streaming.live_edits import LiveEditScoring
from moodline.streaming.models import ModelScoring, OnlineLearning
from moodline.streaming.redeliveries import RedeliveryFilter
from moodline.streaming.trends import TrendingHashtags
from moodline.streaming.upkeep import FeedTableSync, HourlySummary
from moodline.streaming.windows import (
    BatchMetrics,
    ConsumedOffsets,
    SlidingTermSentiment,
    EventTimeWindows,
)
from tests.awkward import CUTOFFS
from tests.compare import assert_same_rows, query_rows
from tests.rows import (
    add_rows,
    timestamp_at,
    make_edit,
    create_df,
    lexicon,
    make_message,
    status,
)

CRASH_MESSAGE = "made-up crash right after a write"
OUT_OF_ORDER_MESSAGE = "Batches are out of order"

# Live tables that have a reference SQL query, keyed by query name.
LIVE_TABLES = {
    "score_join_per_batch": PairedScores,
    "hourly_summary_upkeep": HourlySummary,
    "stream_batch_metrics": BatchMetrics,
    "stream_window_sentiment": EventTimeWindows,
    "stream_sliding_term_sentiment": SlidingTermSentiment,
    "stream_drop_redeliveries": RedeliveryFilter,
    "stream_trending_hashtags": TrendingHashtags,
    "stream_live_lexicon_edits": LiveEditScoring,
    "stream_model_scoring": ModelScoring,
    "topic_subscription": ConsumedOffsets,
    "store_apply_deletions": FeedTableSync,
    "stream_author_sessions": AuthorSessions,
    "stream_negative_streaks": NegativeStreaks,
    "stream_negative_responses": ComplaintResponses,
    "stream_online_learning": OnlineLearning,
}

# Jobs that look up state in their own tables for each micro-batch.
STATEFUL_JOBS = [
    name
    for name, cls in LIVE_TABLES.items()
    if cls.needs_order or cls is TrendingHashtags
]


def inject_crash_after_write(
    job: LiveTable, monkeypatch: pytest.MonkeyPatch
) -> LiveTable:
    """Patch the job to raise immediately after committing to any of its tables."""

    def wrap_commit(commit: Callable) -> Callable:
        def commit_and_crash(*args):
            commit(*args)
            raise RuntimeError(CRASH_MESSAGE)

        return commit_and_crash

    for table in vars(job).values():
        if isinstance(table, SegmentedTable):
            monkeypatch.setattr(
                table.manifest, "commit", wrap_commit(table.manifest.commit)
            )
    return job


def run_incrementally_with_crashes(
    tables: Tables,
    name: str,
    folder: Path,
    make_job: Callable[[], LiveTable],
    condition: str = "true",
) -> DataFrame:
    """Ingest a table in three increments, restarting the job for each.

    During the second increment, a crash is injected after every commit so that the batch is
    retried from each possible failure point.
    """
    column, first_cutoff, second_cutoff = CUTOFFS[name]
    rows = pq.read_table(tables.path(name))
    time_col = pc.field(column)

    def catch_up(job: LiveTable) -> DataFrame:
        return job.catch_up(
            Tables(tables.spark, str(folder)).stream(name).filter(condition)
        )

    add_rows(folder, name, rows.filter(time_col < first_cutoff))
    catch_up(make_job())

    add_rows(
        folder,
        name,
        rows.filter((time_col >= first_cutoff) & (time_col < second_cutoff)),
    )
    crash_count = 0
    while True:
        with pytest.MonkeyPatch.context() as monkeypatch:
            try:
                catch_up(inject_crash_after_write(make_job(), monkeypatch))
                break
            except StreamingQueryException as error:
                crash_count += 1
                assert CRASH_MESSAGE in str(error) and crash_count < 10
    assert crash_count > 0

    add_rows(folder, name, rows.filter(time_col >= second_cutoff))
    return catch_up(make_job())


def create_out_of_order_stream(tables: Tables, name: str, folder: Path) -> DataFrame:
    """Simulate two topic partitions by streaming two batches that each span the full time range."""
    rows = pq.read_table(tables.path(name))
    for partition in (0, 1):
        add_rows(folder, name, rows.filter(np.arange(len(rows)) % 2 == partition))
    return Tables(tables.spark, str(folder)).stream(name, {"maxFilesPerTrigger": "1"})


@pytest.mark.parametrize("kind", [BatchPreview, ConsumedOffsets])
def test_previews_and_offsets_are_order_independent(kind, spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    result = kind.open(tables, f"{tmp_path}/job").catch_up(
        create_out_of_order_stream(tables, kind.source, tmp_path)
    )
    assert_same_rows(result, kind.replay(tables))


@pytest.fixture(params=["small batches", "large batches"])
def either_plan(request, monkeypatch):
    if request.param == "large batches":
        monkeypatch.setattr(held_batch, "SMALL_BATCH_ROWS", 0)


def test_only_order_independent_jobs_split_backlog_into_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    add_rows(tmp_path, "lexicon", lexicon())
    for second in (9_000, 0, 5_000):
        add_rows(tmp_path, "topic_messages", [make_message(second, status(1, "good"))])
    tables = Tables(session, str(tmp_path))

    for job_cls, expected_batches in ((BatchMetrics, 3), (RedeliveryFilter, 1)):
        result = job_cls.replay(tables)
        assert result.count() == 3
        assert (
            len({Path(file).parent for file in result.inputFiles()}) == expected_batches
        )


def test_preview_shows_first_ten_results_per_batch(
    spark, awkward_dir, tmp_path, capsys
):
    tables = Tables(spark, awkward_dir)
    lists = tables.word_lists
    preview = run_incrementally_with_crashes(
        tables,
        "topic_messages",
        tmp_path,
        lambda: BatchPreview(spark, f"{tmp_path}/job", lists),
    )
    first_ten_sql = """
        SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS batch_start,
            (row_number() OVER (PARTITION BY batch_start ORDER BY arrival_no))::INT AS preview_no,
            count(*) OVER (PARTITION BY batch_start) AS batch_results,
            tweet_id, tweet_text, tweet_keywords, positive_score, negative_score, sentiment
        FROM scored_messages QUALIFY preview_no <= 10"""
    assert_same_rows(preview, query_rows(first_ten_sql, awkward_dir))
    assert preview.filter("batch_results > 10").count() > 0
    assert capsys.readouterr().out.count('"tweet_id"') == preview.count()


def test_frequent_keywords_meet_error_bounds_with_fixed_size_summary(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    lists = tables.word_lists

    def make_job():
        return FrequentKeywords(spark, f"{tmp_path}/job", lists)

    estimates = run_incrementally_with_crashes(
        tables, "topic_messages", tmp_path, make_job
    ).collect()
    sql = """
        SELECT sentiment, word, count(*), (sum(count(*)) OVER (PARTITION BY sentiment))::BIGINT
        FROM (SELECT sentiment, unnest(words) AS word FROM scored_messages) GROUP BY 1, 2"""
    exact_counts = {(row[0], row[1]): row[2:] for row in query_rows(sql, awkward_dir)}
    for sentiment, word, estimate, total in estimates:
        count, exact_total = exact_counts[sentiment, word]
        assert total == exact_total and count >= total / 1_000 >= abs(estimate - count)
    frequent_keys = {
        key for key, (count, total) in exact_counts.items() if count >= total / 500
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in estimates}
    assert make_job().summary.read().count() <= 2_000 < len(exact_counts)


def test_batch_metrics_include_partition_lagging_by_days(spark, lists, tmp_path):
    job = BatchMetrics(spark, str(tmp_path / "job"), lists)
    week = 7 * 24 * 3600
    for offset, second in enumerate((week, week, 0)):
        add_rows(
            tmp_path,
            "topic_messages",
            [make_message(offset, None, timestamp_at(second))],
        )
        metrics = job.catch_up(Tables(spark, str(tmp_path)).stream("topic_messages"))

    assert_same_rows(
        metrics,
        [(timestamp_at(0), 1, 0, 0, 1, 0, 0), (timestamp_at(week), 2, 0, 0, 2, 0, 0)],
    )


def test_late_messages_are_routed_to_side_output(spark, lists, tmp_path):
    event_time = {"timestamp_ms": str(int(timestamp_at(0).timestamp() * 1_000))}
    messages = [
        make_message(600, status(1, "bad", **event_time)),
        make_message(601, status(2, "ok", **event_time)),
    ]
    add_rows(tmp_path, "topic_messages", messages)
    job = EventTimeWindows(spark, f"{tmp_path}/job", lists)

    windows = job.catch_up(Tables(spark, str(tmp_path)).stream("topic_messages"))

    assert_same_rows(windows, [(timestamp_at(0), 0, 1, 1)])
    assert_same_rows(
        job.late_messages.read().select("tweet_id", "tweet_text"), [(2, "ok")]
    )


def test_running_stream_applies_new_lexicon_edits(spark, lists, tmp_path):
    job = LiveEditScoring(
        spark, f"{tmp_path}/job", lists, add_rows(tmp_path, "lexicon_edits", [])
    )
    add_rows(tmp_path, "topic_messages", [make_message(1, status(1, "meh"))])
    query = job.start(
        Tables(spark, str(tmp_path)).stream("topic_messages"), interval=0.2
    )
    try:
        query.processAllAvailable()
        add_rows(
            tmp_path,
            "lexicon_edits",
            [make_edit(1, timestamp_at(3), "add", "neg", "meh")],
        )
        add_rows(
            tmp_path,
            "topic_messages",
            [make_message(n, status(n, "meh")) for n in (2, 3)],
        )
        query.processAllAvailable()
    finally:
        query.stop()

    labels = job.read().select("tweet_id", "sentiment")
    assert_same_rows(labels, [(1, "positive"), (2, "positive"), (3, "negative")])


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = create_df(
        spark, "name string, times bigint", [("few", 3), ("edge", 10), ("many", 1_005)]
    )

    copies = repeat_rows(df, df.times, piece_size=10)

    assert_same_rows(copies.groupBy("name").count(), df)
    assert (
        copies.filter("name = 'many'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
