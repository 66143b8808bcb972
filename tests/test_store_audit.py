"""Tests for auditing and repairing a store dump, using hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from moodline.plans.audit import REPAIR_TIME, store_consistency_audit, store_repair
from moodline.plans.cells import QUALIFIERS
from tests.compare import assert_same_rows, collect_tuples
from tests.rows import (
    add_rows,
    timestamp_at,
    cells,
    lexicon,
    line,
    make_message,
    status,
    tweet,
)

FUTURE_TIME = REPAIR_TIME + timedelta(days=30)


def make_stored_cells(tweet_id, seconds=0, **overrides):
    defaults = dict.fromkeys(QUALIFIERS, "") | {
        "tweet_text": "good",
        "sentiment": "positive",
    }
    return cells(tweet_id, timestamp_at(seconds), defaults | overrides)


def make_delete_marker(tweet_id, timestamp):
    return cells(tweet_id, timestamp, {"": None}, cell_kind="delete")


@pytest.fixture
def data_dir(tmp_path):
    add_rows(tmp_path, "lexicon", lexicon())
    add_rows(
        tmp_path, "tweets", [tweet(n, "good", timestamp_at(99)) for n in range(1, 9)]
    )
    add_rows(tmp_path, "topic_messages", [make_message(1, status(5, "bad"))])
    delete_notices = [
        line(n, json.dumps({"delete": {"status": {"id": n}}})) for n in (2, 8)
    ]
    add_rows(tmp_path, "feed_lines", delete_notices)
    dump = [
        *make_stored_cells(1, tweet_text="old"),
        *make_delete_marker(1, timestamp_at(1)),
        *make_stored_cells(1, 2),
        *make_stored_cells(1, 2),
    ]
    dump += [
        *make_stored_cells(2),
        *make_stored_cells(3),
        *make_delete_marker(3, FUTURE_TIME),
        *make_stored_cells(4, positive_score=None),
        *make_stored_cells(5),
    ]
    dump += [
        *make_stored_cells(6, sentiment="negative"),
        *make_stored_cells(8),
        *make_delete_marker(8, timestamp_at(0)),
        *make_stored_cells(-9),
    ]
    add_rows(
        tmp_path,
        "store_cells",
        dump + cells(7, FUTURE_TIME, {"sentiment": "x"}, family="review"),
    )
    return str(tmp_path)


def test_audit_reports_each_finding_type(spark, data_dir):
    expected = [
        (2, "undeleted", "positive", None, timestamp_at(0)),
        (3, "missing", None, "positive", None),
        (4, "incomplete", "positive", "positive", timestamp_at(0)),
        (5, "stale_text", "positive", "negative", timestamp_at(0)),
        (6, "stale_label", "negative", "positive", timestamp_at(0)),
        (7, "missing", None, "positive", None),
        (-9, "orphan", "positive", None, timestamp_at(0)),
    ]
    assert_same_rows(store_consistency_audit(spark, data_dir), expected)


def test_repair_resolves_all_findings_except_orphans(spark, data_dir):
    def decode_cell(key, family, qualifier, timestamp, cell_kind, value):
        row_key = int.from_bytes(bytes.fromhex(key), signed=True)
        text = value and bytes.fromhex(value).decode("latin-1")
        return row_key, family, qualifier, timestamp, cell_kind, text

    mutations = [
        decode_cell(*row) for row in collect_tuples(store_repair(spark, data_dir))
    ]
    add_rows(data_dir, "store_cells", mutations)

    assert len(mutations) == 1 + 5 * 5
    assert {row[3] for row in mutations} == {
        REPAIR_TIME,
        FUTURE_TIME + timedelta(milliseconds=1),
    }
    assert_same_rows(
        store_consistency_audit(spark, data_dir).select("finding"), [("orphan",)]
    )
    assert store_repair(spark, data_dir).isEmpty()
