"""Tests for matching track terms against tweet text."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodline.operators.tracking import with_matched_terms
from moodline.sources.track_terms import TrackTerms
from tests import plain
from tests.compare import assert_same_rows
from tests.rows import create_df

TRACKING_ENTRIES = [
    "abc",
    " ABC ",
    "night  train",
    "c++",
    "a.c",
    "#tag",
    '"q',
    "é",
    "☕",
    "x_1",
    "",
    " ",
]

EXPECTED_MATCHES = {
    "#ABC!": ["abc"],
    "abc-d éabc": ["abc"],
    "abcs abc_2 2abc": [],
    "Train at\nNIGHT": ["night train"],
    "night trains": [],
    "C++, a.c": ["a.c", "c++"],
    "c++11 abc#tag": ["abc"],
    '"q #tag': ['"q', "#tag"],
    "É ☕☕": ["☕"],
    "é x_1": ["x_1", "é"],
    "": [],
}

TEXT_FRAGMENTS = [
    "abc",
    "ABC",
    "night",
    "Train",
    "c",
    "a",
    "tag",
    "q",
    "x",
    *'  ++..#"_1éÉ☕\nK',
]


def match_texts(spark, terms, texts):
    df = with_matched_terms(
        create_df(spark, "tweet_text string", [(text,) for text in texts]), terms
    )
    return df.select("tweet_text", F.sort_array("terms"))


@pytest.fixture(scope="module")
def terms(spark):
    return TrackTerms.from_entries(spark, TRACKING_ENTRIES)


def test_matches_expected_terms_in_known_examples(spark, terms):
    assert_same_rows(
        match_texts(spark, terms, EXPECTED_MATCHES), EXPECTED_MATCHES.items()
    )


def test_terms_above_inline_limit_produce_same_matches(spark):
    entries_df = create_df(
        spark, "term string", [(entry,) for entry in TRACKING_ENTRIES]
    )
    table_terms = TrackTerms.from_table(entries_df, inline_limit=2)
    assert table_terms.inline is None
    assert_same_rows(
        match_texts(spark, table_terms, EXPECTED_MATCHES), EXPECTED_MATCHES.items()
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join), min_size=60
    )
)
def test_terms_match_reference_on_random_texts(spark, terms, texts):
    expected = [
        (text, sorted(plain.matching_terms(text, TRACKING_ENTRIES))) for text in texts
    ]
    assert_same_rows(match_texts(spark, terms, texts), expected)


def test_null_text_matches_no_terms(spark, terms):
    assert match_texts(spark, terms, [None]).first()[1] in (None, [])


def test_deduplicates_normalized_terms(spark):
    assert list(TrackTerms.from_entries(spark, ["tea", " TEA"] * 2_000).inline) == [
        "tea"
    ]
