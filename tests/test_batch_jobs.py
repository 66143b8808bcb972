"""Tests for the side effects of the load, rescore, export, compaction and scrub jobs."""

import json
from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodline.operators.scoring import RESULT_COLUMNS, score
from moodline.operators.statuses import accepted
from moodline.plans.cells import export_cells, read_dump, to_cells
from moodline.plans.landing import replay_landing
from moodline.plans.scrub import scrub_archive
from moodline.plans.store import backfill, rescore, revise_lists
from moodline.sources.topics import ARRIVAL_ORDER
from moodline.sources.word_lists import WordLists
from moodline.storage.sentiment import RESULT_SCHEMA, ResultLog, SentimentTable
from tests import awkward, plain
from tests.compare import assert_same_rows, physical_plan
from tests.rows import (
    START,
    add_rows,
    timestamp_at,
    make_edit,
    create_df,
    line,
    make_message,
    status,
    tweet,
)

SECONDS_PER_HOUR = 3_600


def result(tweet_id, text):
    return (tweet_id, text, *plain.score(text))


def scored_messages(spark, lists, messages):
    return score(accepted(create_df(spark, "topic_messages", messages)), lists)


def test_backfill_is_idempotent_and_preserves_live_results(spark, lists, tmp_path):
    deliveries = [tweet(1, "good")] * 2 + [
        tweet(1, "bad", timestamp_at(9)),
        tweet(2, "good", timestamp_at(9)),
    ]
    archive_path = add_rows(tmp_path, "tweets", deliveries)
    table = backfill(spark, archive_path, lists, f"{tmp_path}/table")
    table.upsert_live(
        scored_messages(spark, lists, [make_message(1, status(2, "awful"))])
    )

    backfill(spark, archive_path, lists, table.path)

    assert_same_rows(table.results(), [result(1, "bad"), result(2, "awful")])


def test_backfill_rejects_missing_required_column_before_writing(
    spark, lists, tmp_path
):
    create_df(spark, "tweets", [tweet(1)]).drop("lang").write.parquet(
        f"{tmp_path}/archive"
    )

    with pytest.raises(ValueError, match="lacks the columns: lang"):
        backfill(spark, f"{tmp_path}/archive", lists, f"{tmp_path}/table")

    assert not (tmp_path / "table").exists()


def test_rescore_matches_fresh_backfill_with_revised_lists(spark, lists, tmp_path):
    archive_path = add_rows(tmp_path, "tweets", awkward.tweets())
    edits = [
        make_edit(1, START, "remove", "neg", "bad"),
        make_edit(2, START, "add", "pos", "train"),
    ]
    revised_lists = revise_lists(
        lists, create_df(spark, "lexicon_edits", edits), f"{tmp_path}/lists"
    )
    table = backfill(spark, archive_path, lists, f"{tmp_path}/old")

    assert 0 < rescore(table, revised_lists).count() < table.read().count()

    assert_same_rows(
        table.read(),
        backfill(spark, archive_path, revised_lists, f"{tmp_path}/new").read(),
    )


def test_rescore_applies_new_stop_words(spark, lists, tmp_path):
    texts = ["the good", "bad good bad", "awful"]
    archive_path = add_rows(tmp_path, "tweets", map(tweet, range(3), texts))
    table = backfill(spark, archive_path, lists, f"{tmp_path}/table")
    revised_lists = WordLists.from_words(
        spark, ["good"], ["bad", "awful"], stop=["bad"]
    )

    changed_df = rescore(table, revised_lists).select(
        "tweet_id", "old_sentiment", "sentiment"
    )

    assert_same_rows(
        changed_df, [(0, "positive", "positive"), (1, "negative", "positive")]
    )
    assert_same_rows(
        table.read(),
        backfill(spark, archive_path, revised_lists, f"{tmp_path}/new").read(),
    )


def test_lookup_in_empty_table_returns_not_found(spark, tmp_path):
    results_df = SentimentTable(spark, str(tmp_path)).lookup(
        create_df(spark, "tweets", [tweet(1)] * 2)
    )
    assert_same_rows(results_df, [(1, *[None] * 5, False)])


def test_lookup_pushes_down_filter_for_small_id_list(spark, lists, tmp_path):
    archive_path = add_rows(tmp_path, "tweets", [tweet(n, "bad") for n in range(9)])
    table = backfill(spark, archive_path, lists, f"{tmp_path}/table")

    results_df = table.lookup(create_df(spark, "tweets", [tweet(1), tweet(70)]))

    assert_same_rows(
        results_df.select("tweet_id", "sentiment"), [(1, "negative"), (70, None)]
    )
    assert "In(tweet_id, [1,70])" in physical_plan(results_df)


def test_cell_round_trip_returns_latest_version(spark, lists, tmp_path):
    texts = {-1: "", 2**63 - 1: "the is", 3: "Égood ☕ bad\n", 4: "good bad bad"}
    messages = [
        make_message(n, status(*pair))
        for n, pair in enumerate([(4, "older"), *texts.items()])
    ]
    scored_df = scored_messages(spark, lists, messages)
    versioned_df = scored_df.withColumn("version", F.struct(*ARRIVAL_ORDER))
    to_cells(versioned_df, keep=["version"]).write.parquet(f"{tmp_path}/dump")

    expected = [
        (*result(key, text), 2 if key == 4 else 1) for key, text in texts.items()
    ]
    assert_same_rows(read_dump(spark, f"{tmp_path}/dump"), expected)


def test_exported_files_are_sorted_and_do_not_overlap(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = [(n * 7_919) % 1_000 - 500 for n in range(1_000)]
    results_df = create_df(
        session, RESULT_SCHEMA, [(n, "", "", nan, nan, "negative") for n in ids]
    )

    export_cells(results_df.repartition(4), f"{tmp_path}/cells")

    files = sorted((tmp_path / "cells").glob("part-*"))
    cells = [cell for file in files for cell in pq.read_table(file).to_pylist()]
    keys = [(cell["row_key"], cell["qualifier"]) for cell in cells]
    assert len(files) > 1 and len(set(keys)) == 5_000 and keys == sorted(keys)
    assert all(pq.read_metadata(file).num_rows % 5 == 0 for file in files)


def test_replay_overwrites_only_requested_day_partition(spark, lists, tmp_path):
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)

    def write_landing_file(day, filename, *lines):
        partition_dir = tmp_path / "in" / f"landing_day={day}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_text("\n".join(lines), encoding="utf-8")

    def replay(days=None):
        return replay_landing(spark, f"{tmp_path}/in", f"{tmp_path}/out", lists, days)

    write_landing_file(
        first_day,
        "a.jsonl",
        status(1, "good"),
        status(1, "good"),
        "{cut off on purpose",
    )
    write_landing_file(
        second_day, "a.jsonl", status(2, "bad"), status(3, "x", lang="fr")
    )
    first_day_segments = [
        segment
        for segment in replay().results.segments()
        if segment.part == str(first_day)
    ]
    write_landing_file(first_day, "b.jsonl", status(4, "not asked for"))
    write_landing_file(second_day, "b.jsonl", status(5, "é"))

    output = replay([second_day])

    expected = [(first_day, *result(1, "good"))] * 2 + [(second_day, *result(2, "bad"))]
    assert_same_rows(output.results.read(), [*expected, (second_day, *result(5, "é"))])
    assert_same_rows(
        output.rejects.read(), [(first_day, "malformed", "{cut off on purpose")]
    )
    assert (
        len(first_day_segments) == 1
        and first_day_segments[0] in output.results.segments()
    )


@pytest.fixture
def log(spark, lists, tmp_path):
    """Return a log with four hourly segments. Tweet 1 is in all of them, tweet 2 only in the first."""
    messages = [
        make_message(hour * SECONDS_PER_HOUR, status(1, f"take {hour}"))
        for hour in range(4)
    ]
    result_log = ResultLog(spark, str(tmp_path))
    result_log.load_by_hour(
        scored_messages(spark, lists, [*messages, make_message(1, status(2, "x"))])
    )
    return result_log


def test_compaction_keeps_latest_result_before_cutoff_and_all_later_segments(log):
    latest_segment = log.segments()[-1]

    for _ in range(2):
        log.drop_superseded(timestamp_at(3 * SECONDS_PER_HOUR))
        compacted_df = log.read().select("tweet_id", "tweet_text")
        assert_same_rows(compacted_df, [(1, "take 2"), (1, "take 3"), (2, "x")])

    assert len(log.segments()) == 2 and latest_segment in log.segments()


def test_interrupted_compaction_leaves_log_intact(spark, log, monkeypatch):
    def fail_commit(*args):
        raise OSError("made-up crash after the new files were written")

    original_rows = log.read().select(*RESULT_COLUMNS).collect()
    monkeypatch.setattr(log.manifest, "commit", fail_commit)

    with pytest.raises(OSError):
        log.drop_superseded(timestamp_at(3 * SECONDS_PER_HOUR))

    assert_same_rows(
        ResultLog(spark, log.path).read().select(*RESULT_COLUMNS), original_rows
    )


def test_scrub_archive_removes_only_requested_locations(spark, tmp_path):
    location = {"lon": 1.0, "lat": None}
    rows_to_scrub = [tweet(5, "x", geo=location, lang="fr")] * 2
    unaffected_rows = [
        tweet(4, "x"),
        tweet(6, "x", geo=location),
        tweet(3, "x", geo=location, user_id=2),
    ]
    tweets_df = spark.read.parquet(
        add_rows(tmp_path, "tweets", rows_to_scrub + unaffected_rows)
    )
    notice = json.dumps({"scrub_geo": {"user_id": 1, "up_to_status_id": 5}})
    feed_df = create_df(
        spark, "feed_lines", [line(1, notice.replace("_geo", "\\u005fgeo"))]
    )

    report_df = scrub_archive(tweets_df, feed_df, f"{tmp_path}/copy")

    scrubbed_df = spark.read.parquet(f"{tmp_path}/copy")
    expected = [row | {"geo": None} for row in rows_to_scrub] + unaffected_rows
    assert scrubbed_df.schema == tweets_df.schema
    assert_same_rows(scrubbed_df, create_df(spark, "tweets", expected))
    assert_same_rows(report_df, [(1, 5, 2, 1)])
