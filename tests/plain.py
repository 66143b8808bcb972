"""Pure-Python, per-record reference implementations of the scoring, keyword and parsing rules."""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Collection
from typing import NamedTuple

import numpy as np

from tests.rows import NEGATIVE_WORDS, POSITIVE_WORDS, STOP_WORDS

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Result(NamedTuple):
    tweet_keywords: str
    positive_score: float
    negative_score: float
    sentiment: str


def keywords(text: str, stop: Collection[str] = STOP_WORDS) -> str:
    def is_stop_word(word: str) -> bool:
        candidates = (entry for entry in stop if len(entry) == len(word))
        return any(
            all(e in (w, ".") for e, w in zip(entry, word)) for entry in candidates
        )

    cleaned = "".join(c for c in text if c in string.ascii_letters + string.whitespace)
    return re.sub(
        "[a-z]+",
        lambda match: "" if is_stop_word(match[0]) else match[0],
        cleaned.strip().lower(),
    )


def score(
    text: str,
    positive: Collection[str] = POSITIVE_WORDS,
    negative: Collection[str] = NEGATIVE_WORDS,
    stop: Collection[str] = STOP_WORDS,
) -> Result:
    keyword_text = keywords(text, stop)
    if set(keyword_text) == {" "}:
        return Result(keyword_text, math.nan, math.nan, "negative")
    tokens = keyword_text.rstrip(" ").split(" ")
    pos_count, neg_count = (
        sum(token in words for token in tokens) for words in (positive, negative)
    )
    scores = (
        float(np.float32(count / len(tokens))) for count in (pos_count, neg_count)
    )
    return Result(
        keyword_text, *scores, "positive" if pos_count >= neg_count else "negative"
    )


def matching_terms(text: str, entries: Collection[str]) -> set[str]:
    def contains_word(word: str) -> bool:
        return bool(
            re.search(
                rf"(?a)(?<!\w){re.escape(word)}(?!\w)", text.translate(_ASCII_LOWER)
            )
        )

    terms = (re.findall("[^ ]+", entry.translate(_ASCII_LOWER)) for entry in entries)
    return {
        " ".join(words) for words in terms if words and all(map(contains_word, words))
    }


def leading_object(raw: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
            (raw or "").lstrip(" \t\n\r")
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def outcome(raw: str | None) -> str:
    payload = leading_object(raw)
    if payload is None:
        return "malformed"
    if payload.get("lang") != "en":
        return "no_lang" if payload.get("lang") is None else "other_language"
    if type(payload.get("id")) is not int or not -(2**63) <= payload["id"] < 2**63:
        return "bad_id"
    return "accepted" if isinstance(payload.get("text"), str) else "bad_text"
