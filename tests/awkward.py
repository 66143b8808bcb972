"""Synthetic edge-case rows to add to the sample tables. Some are deliberately malformed.

Several fall just before or after the `CUTOFFS` that the streaming tests use as batch boundaries.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from math import nan

from tests.rows import (
    START,
    timestamp_at,
    cells,
    make_edit,
    lexicon,
    line,
    make_message,
    status,
    tweet,
    make_vote,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Use odd-numbered seconds so that a cutoff also splits a 2-second batch.
TOPIC_CUTOFF = datetime(2024, 3, 17, 15, 0, 1, tzinfo=UTC)
ARCHIVE_CUTOFF = datetime(2024, 3, 9, 12, 0, 1, tzinfo=UTC)
CUTOFFS = {
    "topic_messages": (
        "arrived_at",
        TOPIC_CUTOFF,
        timestamp_at(12 * HOUR, TOPIC_CUTOFF),
    ),
    "feed_lines": ("received_at", TOPIC_CUTOFF, timestamp_at(12 * HOUR, TOPIC_CUTOFF)),
    "tweets": ("received_at", ARCHIVE_CUTOFF, timestamp_at(3 * DAY, ARCHIVE_CUTOFF)),
    "tweet_labels": (
        "labeled_at",
        ARCHIVE_CUTOFF,
        timestamp_at(3 * DAY, ARCHIVE_CUTOFF),
    ),
}

TERMS = ["night train", "Night  TRAIN ", "c++", "#a.b", "☕", "café", "  "]

TEXTS = [
    "",
    " ",
    "the is",
    "the\tis",
    "12345 !!!",
    "GOOD\nbad good\r\n",
    "cop bad\x0bawful\x0c",
    "mixed\u00a0feelings mixed well top-notch",
    "Égood \u212aelvin \u0130stanbul bad",
    "The night TRAIN is awful :( ☕ CAFÉ café",
    "c++ #A.B great :) c++x",
    "bad " * 3_000 + "good night train",
]

RAW_VALUES = [
    "",
    " \t",
    "null",
    "[]",
    f"[{status(1, 'in an array')}]",
    "{}",
    '{"id": 1, "lang": "en", "text": "cut of',
    "{'id': 1, 'lang': 'en', 'text': 'single quotes'}",
    '{"id": 1, "lang": "en", "text": "trailing comma",}',
    '{"id": 1, "lang": "en", "text": "not a number", "x": NaN}',
    '{"ID": 1, "Lang": "en", "TEXT": "other case"}',
    '{"id": 1, "id": 2, "lang": "fr", "lang": "en", "text": 5, "text": "good, c++"}',
    '{"id": 3, "lang": "en", "text": "first", "text": null}',
    '{"\\u0069d": 4, "lang": "\\u0065n", "text": "escaped\\tgood \\"c++\\" \\ud83d\\ude00"}',
    '{"a.b": 1, "a": {"b": 2, "": {"c": {"d": {"e": [{"f": 1}]}}}}, "lang": null}',
    f"\r\n {status(5, 'bad c++')} and then {{some}} more",
    *(
        status(raw_id, "odd id c++")
        for raw_id in (-7, 2**63 - 1, 2**63, "8", 9.0, None, True)
    ),
    *(
        status(10, raw_text)
        for raw_text in (5, "5", "true", "{}", {"text": "x"}, ["x"], None)
    ),
    *(
        status(11, "odd lang c++", lang=raw_lang)
        for raw_lang in ("EN", "", 5, None, ["en"])
    ),
    *(
        status(12, "odd user c++", user=user)
        for user in (None, "x", {"id": "1", "screen_name": 5})
    ),
    *(
        status(13, "odd time", timestamp_ms=ms)
        for ms in (1710687600000, "x", "-5", "1" * 14, 1.5)
    ),
    *(
        status(14, "odd tags", entities={"hashtags": tags})
        for tags in (
            None,
            "x",
            [],
            [{"text": "Tag"}, {"text": 5}, None, "x", {"text": ""}, {}],
        )
    ),
    *(status(100 + index, text) for index, text in enumerate(TEXTS)),
]


def tweets() -> list[dict]:
    def make_cutoff_tweet(
        tweet_id: int, text: str, offset_seconds: int, **columns: object
    ) -> dict:
        return tweet(
            tweet_id, text, timestamp_at(offset_seconds, ARCHIVE_CUTOFF), **columns
        )

    late_arrival = timestamp_at(4 * DAY, ARCHIVE_CUTOFF)
    coordinates = [
        (0.0, 0.0),
        (-0.5, 90.0),
        (180.0, -90.0),
        (181.0, 0.0),
        (nan, 1.0),
        (1.0, None),
    ]
    return [
        *(
            tweet(100 + index, text, timestamp_at(index))
            for index, text in enumerate(TEXTS)
        ),
        # Duplicates, an edit, and later deliveries that must not overwrite it.
        *[tweet(-1, "good")] * 3,
        tweet(-1, "bad", received_at=timestamp_at(1)),
        tweet(-1, None, received_at=timestamp_at(2)),
        tweet(-1, "great", received_at=late_arrival, lang="EN"),
        # A self-reply, a reply cycle with a branch, a missing parent, and a long thread.
        tweet(200, "bad", reply_to_id=200, reply_to_user_id=1),
        tweet(201, "bad", user_id=2, reply_to_id=202, reply_to_user_id=3),
        tweet(202, "good", user_id=3, reply_to_id=201, reply_to_user_id=2),
        tweet(203, "good", user_id=4, reply_to_id=201, lang=None),
        *(
            tweet(300 + n, "bad", timestamp_at(n), user_id=n % 3, reply_to_id=299 + n)
            for n in range(40)
        ),
        tweet(
            400,
            "good",
            timestamp_at(HOUR),
            retweet_of_id=-1,
            retweet_of_user_id=1,
            client_app="(all)",
        ),
        tweet(
            401,
            "bad",
            timestamp_at(HOUR + 1),
            user_id=2,
            retweet_of_id=-1,
            followers_count=2**40,
        ),
        tweet(
            402,
            "",
            hashtags=["A", "a", "", None, "É"],
            urls=["x", "a://", "h://A.b:1/c", None],
        ),
        *(
            tweet(500 + n, "good", geo={"lon": x, "lat": y})
            for n, (x, y) in enumerate(coordinates)
        ),
        *(
            tweet(600 + n, "good", utc_offset=s)
            for n, s in enumerate((-50400, 50400, 50401, -1))
        ),
        # A streak spanning the cutoff, which a redelivery must not extend.
        *(make_cutoff_tweet(700 + n, "bad", n - 2, user_id=7) for n in range(5)),
        make_cutoff_tweet(700, "good", 30, user_id=7),
        # Two sessions merged by a late tweet that is exactly one session gap from each.
        make_cutoff_tweet(800, "good", -HOUR, user_id=8),
        make_cutoff_tweet(801, "bad", 0, user_id=8),
        make_cutoff_tweet(
            802, "good", -30 * MINUTE, user_id=8, received_at=late_arrival
        ),
        # One response arrives before its complaint, one days later, and one misses the time limit.
        make_cutoff_tweet(
            900,
            "awful",
            -MINUTE,
            user_id=9,
            received_at=timestamp_at(5, ARCHIVE_CUTOFF),
        ),
        make_cutoff_tweet(901, "oh", -5, user_id=10, reply_to_id=900, lang="fr"),
        make_cutoff_tweet(
            902,
            "oh",
            59 * MINUTE,
            user_id=10,
            reply_to_id=900,
            received_at=late_arrival,
        ),
        make_cutoff_tweet(903, "oh", 59 * MINUTE + 1, user_id=10, reply_to_id=900),
        # Two hours of complaints about one term.
        *(
            tweet(1000 + n, "awful night train", timestamp_at(2 * DAY + n * 5 * MINUTE))
            for n in range(24)
        ),
    ]


def topic_messages() -> list[dict]:
    hashtag_fields = {
        "entities": {"hashtags": [{"text": "Rising"}, {"text": "rising"}]}
    }
    timed_payloads = [
        *((-HOUR + index, value) for index, value in enumerate([None, *RAW_VALUES])),
        # More than ten results in the batch split by the cutoff, with duplicates on both sides.
        *(
            (n / 10 - 0.55, status(20 + n % 3, "good c++", **hashtag_fields))
            for n in range(14)
        ),
        # Duplicates exactly ten minutes apart, an edit that flips the label, and a reverted text.
        *(
            (seconds, status(30, "good", **hashtag_fields))
            for seconds in (-300, 300, 900, 1_501)
        ),
        (400, status(30, "bad", **hashtag_fields)),
        (13 * HOUR, status(30, "the is")),
        *((seconds, status(40, "fresh good")) for seconds in (99, 100, 199, 200)),
    ]
    return [
        make_message(
            offset * 2, value, timestamp_at(seconds, TOPIC_CUTOFF), partition_no=99
        )
        for offset, (seconds, value) in enumerate(
            sorted(timed_payloads, key=lambda pair: pair[0])
        )
    ]


def feed_lines() -> list[dict]:
    notices = [
        {"delete": {"status": {"id": 101}}},
        {"delete": {"status": {"id": "102"}}},
        {"delete": 5},
        {"scrub_geo": {"user_id": 1, "up_to_status_id": 502}},
        {"scrub_geo": {"user_id": 1, "up_to_status_id": 501}},
        {"scrub_geo": {"user_id": 12345, "up_to_status_id": 1}},
        *({"limit": {"track": total}} for total in (7, 3, -1, "9")),
    ]
    notice_lines = [
        line(-500 + n, json.dumps(notice), timestamp_at(-1, TOPIC_CUTOFF))
        for n, notice in enumerate(notices)
    ]
    return notice_lines + [
        line(-400 + n, raw, timestamp_at(n, TOPIC_CUTOFF))
        for n, raw in enumerate(RAW_VALUES)
    ]


def tweet_labels() -> list[dict]:
    return [
        *[make_vote(-1, 1, "negative", timestamp_at(DAY))] * 2,
        *(
            make_vote(102, 1, label, timestamp_at(DAY))
            for label in ("positive", "negative", None, "Positive")
        ),
        make_vote(102, 2, "positive", timestamp_at(-1, ARCHIVE_CUTOFF)),
        make_vote(105, 2, "negative", timestamp_at(1, ARCHIVE_CUTOFF)),
        make_vote(-999, 1, "positive", START),
    ]


def tables() -> dict[str, list[dict]]:
    """Return edge-case rows by table. Line and edit numbers do not overlap with the sample data."""
    return {
        "tweets": tweets(),
        "topic_messages": topic_messages(),
        "feed_lines": feed_lines(),
        "tweet_labels": tweet_labels(),
        "lexicon": [
            *lexicon(first_line=10**6),
            {"word": "x", "polarity": "Pos", "line_no": 1},
        ],
        "lexicon_edits": [
            make_edit(-1, timestamp_at(200, TOPIC_CUTOFF), "remove", "neg", "fresh"),
            make_edit(-2, timestamp_at(200, TOPIC_CUTOFF), "add", "neg", "fresh"),
            make_edit(-3, timestamp_at(100, TOPIC_CUTOFF), "add", "neg", "fresh"),
            make_edit(-4, timestamp_at(100, TOPIC_CUTOFF), "remove", "pos", "good"),
            make_edit(-5, START, "add", "stop", "bad"),
            make_edit(-6, START, "ADD", "pos", "bad"),
        ],
        "store_cells": cells(-(2**63), START, {"unheard_of": None}),
        "track_terms": [
            {"term_no": -1 - n, "term": term} for n, term in enumerate(TERMS)
        ],
        "documents": [
            {"doc_id": -1 - n, "text": text, "lang": "en"}
            for n, text in enumerate([None, *TEXTS])
        ],
    }
