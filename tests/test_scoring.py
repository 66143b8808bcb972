"""Tests for sentiment scoring, using known examples and a plain-Python reference."""

from itertools import product
from math import nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodline.operators.list_edits import apply_edits, score_as_of
from moodline.operators.scoring import (
    SCORE_COLUMNS,
    filter_scorable,
    score,
    with_keywords,
)
from moodline.plans.archive import score_texts, score_tweets
from moodline.sources.word_lists import WordLists
from tests import plain
from tests.compare import assert_same_rows, physical_plan
from tests.rows import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    timestamp_at,
    make_edit,
    create_df,
    lexicon,
    tweet,
)

ONE_THIRD = float(np.float32(1 / 3))

# text, keywords, tokens, positive score, negative score, sentiment
EXAMPLES = [
    ("Good movie", "good movie", 2, 0.5, 0.0, "positive"),
    ("Bad movie", "bad movie", 2, 0.0, 0.5, "negative"),
    ("good bad", "good bad", 2, 0.5, 0.5, "positive"),
    ("Nothing here", "nothing here", 2, 0.0, 0.0, "positive"),
    ("mixed", "mixed", 1, 1.0, 1.0, "positive"),
    (
        "bad bad good",
        "bad bad good",
        3,
        ONE_THIRD,
        float(np.float32(2 / 3)),
        "negative",
    ),
    # An empty string has one token; a string of only spaces has none.
    ("", "", 1, 0.0, 0.0, "positive"),
    ("12345 !!!", "", 1, 0.0, 0.0, "positive"),
    ("the", "", 1, 0.0, 0.0, "positive"),
    ("the is", " ", 0, nan, nan, "negative"),
    # Removed stop words leave empty tokens, which are counted unless they are trailing.
    ("The movie is good", " movie  good", 4, 0.25, 0.0, "positive"),
    ("bad the is", "bad  ", 1, 0.0, 1.0, "negative"),
    ("good  bad", "good  bad", 3, ONE_THIRD, ONE_THIRD, "positive"),
    (" \x0bbad good\n", "bad good", 2, 0.5, 0.5, "positive"),
    # Tabs and line breaks are word boundaries but not token delimiters.
    ("the\tis", "\t", 1, 0.0, 0.0, "positive"),
    ("good\nbad good", "good\nbad good", 2, 0.5, 0.0, "positive"),
    # Removed characters are not replaced with spaces.
    ("not-good top-notch", "notgood topnotch", 2, 0.0, 0.0, "positive"),
    ("GOOD!!! https://x.example/a", "good httpsxexamplea", 2, 0.5, 0.0, "positive"),
    ("Égood bad day", "good badday", 2, 0.5, 0.0, "positive"),
    # A dot matches one letter, stop words never score, and entries are not lowercased.
    ("cop co cops bad", "  cops bad", 4, 0.0, 0.25, "negative"),
    ("well fine", " fine", 2, 0.0, 0.0, "positive"),
]

TEXT_FRAGMENTS = [
    *POSITIVE_WORDS,
    *NEGATIVE_WORDS,
    "The",
    "is",
    "co",
    "x",
    *"    \t\n\r\x0b\x1c\xa0é-.1'K",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=9).map("".join), min_size=60
)


def scored(spark, lists, tweet_texts, *extra_columns):
    df = create_df(spark, "tweet_text string", [(text,) for text in tweet_texts])
    return score(df, lists).select(
        "tweet_text", "tweet_keywords", *extra_columns, *SCORE_COLUMNS
    )


@pytest.fixture(scope="module")
def long_lists(spark):
    """Return the test word lists with a limit too low to inline them in the query plan."""
    return WordLists.from_table(create_df(spark, "lexicon", lexicon()), inline_limit=3)


def test_scores_match_known_examples(spark, lists):
    assert_same_rows(
        scored(spark, lists, [row[0] for row in EXAMPLES], "n_tokens"), EXAMPLES
    )


def test_lists_above_inline_limit_produce_same_scores(spark, long_lists):
    expected = EXAMPLES * 2
    assert long_lists.inline is None
    assert_same_rows(
        scored(spark, long_lists, [row[0] for row in expected], "n_tokens"), expected
    )


def test_stop_list_supports_many_wildcard_entries(spark):
    wildcards = (
        "".join(letters) + "." for letters in product("abcdefghijklmnopqr", repeat=4)
    )
    lists = WordLists.from_words(spark, ["good"], ["bad"], [*wildcards, ".x."])
    result_df = scored(spark, lists, ["badly good axe zadly"]).select("tweet_keywords")
    assert_same_rows(result_df, [(" good  zadly",)])


@given(texts)
def test_scores_match_reference_on_random_texts(spark, lists, tweet_texts):
    expected = [(text, *plain.score(text)) for text in tweet_texts]
    assert_same_rows(scored(spark, lists, tweet_texts), expected)


def test_text_cleaning_is_idempotent(spark, lists):
    df = create_df(spark, "tweet_text string", [row[:1] for row in EXAMPLES])
    cleaned_df = with_keywords(df, lists).selectExpr("clean_text AS tweet_text")
    assert with_keywords(cleaned_df, lists).filter("clean_text <> tweet_text").isEmpty()


def test_filter_scorable_requires_exact_en_lang_and_non_null_text(spark):
    other_lang_tweets = [
        tweet(2, "x", lang=lang) for lang in ("EN", "en ", "en-gb", "", None)
    ]
    df = create_df(spark, "tweets", [tweet(1, ""), tweet(3, None), *other_lang_tweets])
    assert_same_rows(filter_scorable(df).select("tweet_id"), [(1,)])


def test_long_text_is_scored_without_truncation(spark, lists):
    df = create_df(
        spark, "key int, body string, code string", [(1, "so " * 199_999 + "bad", "en")]
    )
    expected = (1, 200_000, 0.0, float(np.float32(1 / 200_000)), "negative")
    assert_same_rows(score_texts(df, lists, "key", "body", "code"), [expected])


def test_list_entries_cannot_inject_sql_or_regex(spark):
    # Synthetic entries that would break a SQL statement or regex if interpolated unescaped.
    unsafe_entries = ["') OR true --", "\\", "(", "a|b", ".*", "${x}", "a\tb"]
    lists = WordLists.from_words(spark, unsafe_entries, ["bad"], unsafe_entries)
    expected = [("a\tb ab", "a\tb ab", 0.5, 0.0, "positive")]
    assert_same_rows(scored(spark, lists, ["a\tb ab"]), expected)


def test_scoring_prunes_scan_and_avoids_shuffles_and_udfs(spark, awkward_dir):
    plan = physical_plan(score_tweets(spark, awkward_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(lang,en)" in plan
    assert "struct<tweet_id:bigint,lang:string,text:string>" in plan


EDITS = [
    make_edit(1, timestamp_at(20), "add", "neg", "meh"),
    make_edit(2, timestamp_at(10), "remove", "neg", "meh"),
    make_edit(3, timestamp_at(30), "add", "neg", "bad"),
    make_edit(4, timestamp_at(30), "remove", "neg", "bad"),
    make_edit(5, timestamp_at(0), "Add", "pos", "meh"),
    make_edit(6, timestamp_at(0), "add", "stop", "meh"),
]


def test_applies_latest_edit_per_entry(spark, lists):
    revised_df = apply_edits(lists, create_df(spark, "lexicon_edits", EDITS))
    original_entries = {(row["polarity"], row["word"]) for row in lexicon()}
    expected = original_entries - {("neg", "bad")} | {("neg", "meh")}
    assert_same_rows(revised_df.select("polarity", "word"), expected)


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_edits_take_effect_at_their_timestamp(spark, lists, inline_limit):
    arrivals = [
        ("meh bad", timestamp_at(seconds)) for seconds in (19.999, 20, 29.999, 30)
    ]
    tweets_df = create_df(spark, "tweet_text string, arrived_at timestamp", arrivals)
    edits_df = create_df(spark, "lexicon_edits", EDITS)
    result_df = score_as_of(tweets_df, lists, edits_df, inline_limit=inline_limit)
    expected = [
        (timestamp_at(19.999), ["bad"]),
        (timestamp_at(20), ["meh", "bad"]),
        (timestamp_at(29.999), ["meh", "bad"]),
    ]
    assert_same_rows(
        result_df.select("arrived_at", "negative_words"),
        [*expected, (timestamp_at(30), ["meh"])],
    )
