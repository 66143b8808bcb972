"""Tests for raw JSON parsing. All documents are synthetic, and many are deliberately malformed."""

import json
from collections import Counter
from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st

from moodline.operators.statuses import accepted, decode, classify_messages
from moodline.reports.json_profile import profile_fields
from tests import plain
from tests.awkward import RAW_VALUES
from tests.compare import assert_same_rows, physical_plan
from tests.rows import create_df, make_message, status

OUTCOMES = {
    '{"id":1,"lang":"en","text":""}': "accepted",
    ' \r\n\t{"id":1,"lang":"en","text":"x"} trailing {': "accepted",
    '{"id":"a","id":1,"lang":"en","text":"x","user":5}': "accepted",
    '{"id":1,"lang":"en","text":"x","deep":'
    + "[" * 2_000
    + "]" * 2_000
    + "}": "accepted",
    '{"id":1,"lang":"en","text":"x","huge":' + "9" * 2_000 + "}": "accepted",
    None: "malformed",
    '﻿{"id":1,"lang":"en","text":"x"}': "malformed",
    '{"id":1,"lang":"en","text":"raw\nbreak"}': "malformed",
    '{"id":1,"lang":"en","text":"x","other":"bad \\escape"}': "malformed",
    '{"id":01,"lang":"en","text":"x"}': "malformed",
    '{"id":1,"lang":"en",/* comment */"text":"x"}': "malformed",
    '{"id":1,"text":"x","user":{"lang":"en"}}': "no_lang",
    '{"lang":null}': "no_lang",
    '{"lang":"EN"}': "other_language",
    '{"id":1,"lang":5,"text":"x"}': "other_language",
    '{"id":"7","lang":"en"}': "bad_id",
    '{"id":1e3,"lang":"en","text":"x"}': "bad_id",
    '{"id":-9223372036854775809,"lang":"en","text":"x"}': "bad_id",
    '{"id":1,"lang":"en","text":1e999}': "bad_text",
    '{"id":1,"lang":"en","retweeted_status":{"text":"x"}}': "bad_text",
}

JSON_VALUES = '"en" "en" 7 7 "7" -0 1.0 null true "[]" {"id":1} "a\\"b"'.split()
members = st.tuples(
    st.sampled_from(["id", "lang", "text", "user"]), st.sampled_from(JSON_VALUES)
)


@st.composite
def documents(draw):
    """Generate a valid status, append fields that may duplicate keys, and optionally truncate."""
    fields = [
        ("id", "1"),
        ("lang", '"en"'),
        ("text", '"x"'),
        *draw(st.lists(members, max_size=3)),
    ]
    payload = "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "} more"
    return payload[: draw(st.sampled_from([None, None, None, -5, -6, -7]))]


def messages(spark, values):
    return create_df(
        spark,
        "topic_messages",
        [make_message(n, value) for n, value in enumerate(values)],
    )


def assert_parsing_matches_reference(spark, values):
    expected = []
    for offset, value in enumerate(values):
        outcome = plain.outcome(value)
        text = plain.leading_object(value)["text"] if outcome == "accepted" else None
        expected.append((offset, outcome, text))
    classified_df = classify_messages(messages(spark, values))
    assert_same_rows(
        classified_df.select("msg_offset", "outcome", "tweet_text"), expected
    )


def test_classifies_messages_by_first_matching_outcome(spark):
    classified_df = classify_messages(messages(spark, OUTCOMES)).select(
        "msg_offset", "outcome"
    )
    assert_same_rows(classified_df, enumerate(OUTCOMES.values()))


def test_parsing_matches_reference_on_edge_cases(spark):
    assert_parsing_matches_reference(spark, RAW_VALUES)


@given(st.lists(documents(), min_size=60))
def test_parsing_matches_reference_on_random_documents(spark, values):
    assert_parsing_matches_reference(spark, values)


def test_parsing_preserves_id_precision_and_text_content(spark):
    pairs = [(2**63 - 1, ' "é"\\\n😀 '), (-(2**63), "12"), (2**53 + 1, '{"a": 1}')]
    accepted_df = accepted(messages(spark, [status(*pair) for pair in pairs]))
    assert_same_rows(accepted_df.select("tweet_id", "tweet_text"), pairs)


def test_decode_returns_null_for_mistyped_fields(spark):
    valid_status = status(
        1,
        "x",
        lang="fr",
        user={"id": 2, "screen_name": "12"},
        in_reply_to_status_id=3,
        retweeted_status={"id": 4},
        timestamp_ms="1000",
        entities={"hashtags": [{"text": "A"}, {"text": 1}, "b", {"text": "A"}]},
    )
    mistyped_status = status(
        5,
        "y",
        lang=1,
        user={"id": "2", "screen_name": 12},
        in_reply_to_status_id=2**63,
        retweeted_status=[{"id": 4}],
        timestamp_ms="1000\n",
        entities={"hashtags": {"text": "A"}},
    )
    decoded_df = decode(messages(spark, [valid_status, mistyped_status])).drop(
        "topic", "partition_no", "msg_offset"
    )
    created_at = datetime.fromtimestamp(1, UTC)
    expected = [
        (1, "x", "fr", 2, "12", 3, 4, created_at, ["A", "A"]),
        (5, "y", *[None] * 7),
    ]
    assert_same_rows(decoded_df, expected)


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, awkward_dir):
    accepted_df = accepted(spark.read.parquet(f"{awkward_dir}/topic_messages.parquet"))
    plan = physical_plan(
        accepted_df.filter("tweet_id > 0 AND topic = 'a'").select("tweet_text")
    )
    assert plan.count("from_json(StructField(id,LongType") == 1
    assert "EqualTo(topic,a)" in plan


def test_profile_includes_all_nested_fields(spark):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_fields(document, prefix=()):
        for name, value in document.items():
            yield ".".join((*prefix, name)), json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_fields(value, (*prefix, name))

    nested_json = '{"a":' * 40 + "-1.5e3" + "}" * 40
    values = [
        *RAW_VALUES,
        nested_json,
        json.dumps({'k":1': "2", "3": {"": None}}),
        '{"a":{"b":1},"a":2}',
    ]
    objects = [obj for obj in map(plain.leading_object, values) if obj is not None]
    counts = Counter(field for obj in objects for field in set(iter_fields(obj)))

    profile_df = profile_fields(messages(spark, values)).drop("arrival_day")

    assert_same_rows(
        profile_df, [(*field, n, n / len(objects)) for field, n in counts.items()]
    )
