"""Synthetic random rows with low-cardinality ids, words and timestamps to force collisions."""

from __future__ import annotations

import json
import random
from datetime import datetime

from moodline.plans.audit import REPAIR_TIME
from moodline.plans.cells import QUALIFIERS
from tests.awkward import ARCHIVE_CUTOFF, TOPIC_CUTOFF
from tests.rows import (
    timestamp_at,
    cells,
    make_edit,
    lexicon,
    line,
    make_message,
    tweet,
    make_vote,
)

WORDS = "good great bad awful mixed well the is cop Tea #tea c++ night train :) :( é".split()
SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "-", ""]
TERMS = [
    "the tea",
    "the is",
    "tea tea",
    "bad\tnight",
    "well-bad",
    ":)",
    "é",
    "C++",
    "tea  bad",
]
EDGE_CASE_ENTRIES = [
    ("", "neg"),
    ("\t", "pos"),
    ("good\tbad", "pos"),
    ("bad", "neg"),
    ("a....", "stop"),
]

TWEET_IDS = range(5_000, 5_120)
USER_IDS = range(50, 58)

# Offsets in seconds, on or near the jobs' gap thresholds and window boundaries.
OFFSETS = [
    base + jitter
    for base in (
        -90_000,
        -3_600,
        -1_800,
        -600,
        0,
        600,
        1_800,
        3_600,
        7_200,
        90_000,
        500_000,
    )
    for jitter in (-1, 0, 0, 0.000_001, 1)
]


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _DenseDataGenerator(seed)
    edge_case_entries = [
        {"word": word, "polarity": polarity, "line_no": -n}
        for n, (word, polarity) in enumerate(EDGE_CASE_ENTRIES)
    ]
    return {
        "tweets": generator.tweets(ARCHIVE_CUTOFF),
        "tweet_labels": generator.tweet_labels(ARCHIVE_CUTOFF),
        "topic_messages": generator.topic_messages(TOPIC_CUTOFF),
        "feed_lines": generator.feed_lines(TOPIC_CUTOFF),
        "lexicon_edits": generator.lexicon_edits(TOPIC_CUTOFF),
        "store_cells": generator.store_cells(REPAIR_TIME),
        "lexicon": lexicon() + edge_case_entries,
        "track_terms": [{"term_no": n, "term": term} for n, term in enumerate(TERMS)],
        "documents": [
            {"doc_id": n, "text": t, "lang": "en"}
            for n, t in enumerate(generator.texts)
        ],
    }


class _DenseDataGenerator:
    def __init__(self, seed: int):
        self._chance = random.Random(seed)
        self.texts = [self._new_text() for _ in range(40)]

    def tweets(self, base_time: datetime) -> list[dict]:
        deliveries = {
            (self._one(*TWEET_IDS), self._time(base_time)) for _ in range(250)
        }
        rows = [
            tweet(
                tweet_id,
                self._one(None, *self.texts),
                self._time(base_time),
                received_at=received_at,
                lang=self._one(*["en"] * 6, "fr", None),
                user_id=self._one(*USER_IDS),
                screen_name=self._one("ann", "", None),
                followers_count=self._one(0, 7, 90, None),
                utc_offset=self._one(0, -1_800, 60_000, None),
                client_app=self._one("web", "(none)", None),
                reply_to_id=self._one(self._one(*TWEET_IDS), None),
                reply_to_user_id=self._one(self._one(*USER_IDS), *[None] * 7),
                retweet_of_id=self._one(self._one(*TWEET_IDS[:9]), None, None),
                retweet_of_user_id=self._one(self._one(*USER_IDS), None, None),
                hashtags=self._one(["Tea", "tea"], [None], [], None),
                mentions=self._one(["tea"], [], None, None),
                urls=self._one(["h://Tea?x://y"], [], None, None),
                geo=self._one(
                    {"lon": -0.5, "lat": 0.0}, {"lon": None, "lat": None}, None
                ),
            )
            for tweet_id, received_at in sorted(deliveries)
        ]
        return rows + rows[::9]

    def topic_messages(self, base_time: datetime) -> list[dict]:
        return [
            make_message(
                offset,
                self._json(base_time),
                self._time(base_time),
                topic=self._one("tweets.live", "tweets.replay", "tweets.test"),
                partition_no=self._one(97, 98),
            )
            for offset in range(400)
        ]

    def feed_lines(self, base_time: datetime) -> list[dict]:
        return [
            line(
                line_no, self._json(base_time), self._time(base_time), self._one(-1, -2)
            )
            for line_no in range(-2_000, -1_800)
        ]

    def tweet_labels(self, base_time: datetime) -> list[dict]:
        labels = ("positive", "negative", "positive", "negative", "neutral", None)
        rows = [
            make_vote(
                self._one(*TWEET_IDS),
                self._one(1, 2, 3),
                self._one(*labels),
                self._time(base_time),
            )
            for _ in range(300)
        ]
        return rows + rows[::9]

    def lexicon_edits(self, base_time: datetime) -> list[dict]:
        return [
            make_edit(
                edit_no,
                self._time(base_time),
                self._one("add", "remove"),
                self._one("pos", "neg", "stop"),
                self._one(*WORDS),
            )
            for edit_no in range(-200, -160)
        ]

    def store_cells(self, base_time: datetime) -> list[dict]:
        rows = []
        for row_key, timestamp in sorted(
            {(self._one(*TWEET_IDS), self._time(base_time)) for _ in range(200)}
        ):
            values = dict.fromkeys(
                (*QUALIFIERS, "note"), self._one("positive", "negative")
            )
            values |= {
                "tweet_text": self._one(*self.texts[:3]),
                self._one(*values, *"abcd"): None,
            }
            cell_kind = self._one(*["put"] * 5, "delete", "other")
            family = self._one(*["tweet"] * 7, "x")
            rows += cells(
                row_key, timestamp, values, cell_kind=cell_kind, family=family
            )
        return rows + rows[::9]

    def _one(self, *choices: object) -> object:
        return self._chance.choice(choices)

    def _time(self, base_time: datetime) -> datetime:
        return timestamp_at(self._one(*OFFSETS), base_time)

    def _new_text(self) -> str:
        return "".join(
            self._one(*WORDS) + self._one(*SEPARATORS)
            for _ in range(self._one(*range(7)))
        )

    def _json(self, base_time: datetime) -> str:
        """Return a random JSON payload containing a status, a notice, or both."""
        status = {
            "id": self._one(*TWEET_IDS[:12]),
            "lang": self._one(*["en"] * 6, "fr", None),
            "text": self._one(*self.texts[:3], self._one(*self.texts)),
            "timestamp_ms": self._one(
                str(int(self._time(base_time).timestamp() * 1_000)), None
            ),
            "entities": {"hashtags": [{"text": self._one(*WORDS)} for _ in range(2)]},
        }
        notice = self._one(
            {"delete": {"status": {"id": self._one(*TWEET_IDS[8:30])}}},
            {"scrub_geo": {"user_id": self._one(*USER_IDS), "up_to_status_id": 5_060}},
            {"limit": {"track": self._one(*range(-5, 50))}},
            {"warning": {"percent_full": self._one(*range(100))}},
            {"disconnect": {"code": self._one(1, 2, None)}},
        )
        return json.dumps(self._one(*[status] * 6, notice, status | notice))
