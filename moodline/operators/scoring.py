"""Sentiment scoring: normalize text, remove stop words, and compare positive/negative word ratios.

With word lists small enough to inline, this is a pure projection that needs no shuffle and works
on streams.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import text
from moodline.functions.arrays import once, named_struct
from moodline.functions.measures import label
from moodline.operators.joins import lookup_by_key_array, lookup
from moodline.sources.word_lists import NEG, POS, STOP, WordLists
from moodline.workspace import materialize

LANGUAGE = "en"

SCORE_COLUMNS = ("positive_score", "negative_score", "sentiment")
RESULT_COLUMNS = ("tweet_id", "tweet_text", "tweet_keywords", *SCORE_COLUMNS)
COUNT_COLUMNS = ("n_tokens", "positive_hits", "negative_hits")

# Matches stop list entries with wildcards, where each dot stands for any single letter.
_WILDCARD_ENTRY_PATTERN = r"[a-z]*\.[a-z.]*"


def filter_scorable(
    df: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Return rows with non-null text and a language code of exactly `en`."""
    return df.filter((F.col(lang_column) == LANGUAGE) & F.col(text_column).isNotNull())


def score(
    df: DataFrame, word_lists: WordLists, text_column: str = "tweet_text"
) -> DataFrame:
    """Add the columns of `with_keywords`, `with_hits` and `with_scores`."""
    return with_scores(
        with_hits(with_keywords(df, word_lists, text_column), word_lists)
    )


def label_if_english(tweets: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add `sentiment` to every row, leaving it null for rows that `filter_scorable` would drop."""
    english_text = F.when(F.col("lang") == LANGUAGE, F.col("text"))
    scored = score(tweets.withColumn("tweet_text", english_text), word_lists)
    sentiment = F.when(F.col("tweet_keywords").isNotNull(), F.col("sentiment"))
    return scored.select(*tweets.columns, sentiment.alias("sentiment"))


def with_keywords(
    df: DataFrame, word_lists: WordLists, text_column: str = "tweet_text"
) -> DataFrame:
    """Add `clean_text` (normalized) and `tweet_keywords` (stop words removed, all spaces kept)."""
    df = df.withColumn("clean_text", text.normalize(text_column))
    df, is_stop_word = build_stop_word_condition(
        df, text.words("clean_text"), word_lists
    )
    keywords = text.delete_words("clean_text", is_stop_word)
    return df.withColumn("tweet_keywords", once(keywords)).drop(f"_{STOP}")


def with_hits(
    df: DataFrame, word_lists: WordLists, keywords_column: str = "tweet_keywords"
) -> DataFrame:
    """Add `tokens`, the matching `positive_words` and `negative_words`, and their counts."""
    tokens = F.col("tokens")
    df = df.withColumn("tokens", text.tokens(keywords_column))
    df, is_positive = build_membership_condition(df, tokens, word_lists, POS)
    df, is_negative = build_membership_condition(df, tokens, word_lists, NEG)
    return count_hits(df, is_positive, is_negative)


def count_hits(df: DataFrame, is_positive: str, is_negative: str) -> DataFrame:
    """Find and count the hits among `tokens`, given two SQL conditions on a token `w`."""
    hits = F.expr(f"""struct(
        size(tokens) AS n_tokens,
        filter(tokens, w -> {is_positive}) AS positive,
        filter(tokens, w -> {is_negative}) AS negative)""")
    columns = {
        "positive_words": F.col("_hits.positive"),
        "negative_words": F.col("_hits.negative"),
        "n_tokens": F.expr("bigint(_hits.n_tokens)"),
        "positive_hits": F.expr("bigint(size(_hits.positive))"),
        "negative_hits": F.expr("bigint(size(_hits.negative))"),
    }
    counted = df.withColumn("_hits", once(hits)).withColumns(columns)
    return counted.drop("_hits", f"_{POS}", f"_{NEG}")


def with_scores(df: DataFrame) -> DataFrame:
    """Add `positive_score`, `negative_score` and `sentiment`, computed from the counts.

    Ties are positive. A text without tokens has NaN scores and is negative.
    """

    def hit_ratio(hits_column: str) -> Column:
        return F.expr(
            f"float(coalesce(try_divide({hits_column}, n_tokens), double('NaN')))"
        )

    return df.withColumns(
        {
            "positive_score": hit_ratio("positive_hits"),
            "negative_score": hit_ratio("negative_hits"),
            "sentiment": label(
                F.expr("n_tokens > 0 AND positive_hits >= negative_hits")
            ),
        }
    )


def hit_words() -> Column:
    """Return a scored row's hits as an array of (polarity, word) structs, including duplicates."""

    def tag_polarity(column: str, polarity: str) -> Column:
        return F.transform(
            column, lambda word: named_struct(polarity=F.lit(polarity), word=word)
        )

    return F.concat(
        tag_polarity("positive_words", POS), tag_polarity("negative_words", NEG)
    )


def build_membership_condition(
    df: DataFrame, candidates: Column, word_lists: WordLists, polarity: str
) -> tuple[DataFrame, str]:
    """Build a SQL condition testing whether `w`, one of `candidates`, is in the `polarity` list.

    Return the DataFrame, with any lookup column the condition needs, and the condition.
    """
    if word_lists.inline is not None:
        return df, text.sql_in_predicate(word_lists.inline[polarity])
    return _build_membership_via_join(
        df, candidates, word_lists.words(polarity), polarity
    )


def build_stop_word_condition(
    df: DataFrame, words: Column, word_lists: WordLists
) -> tuple[DataFrame, str]:
    """Like `build_membership_condition`, for the stop list, where a dot matches any one letter."""
    if word_lists.inline is None:
        entries = word_lists.words(STOP)
        vocabulary = df.select(F.explode(words).alias("word")).distinct()
        return _build_membership_via_join(
            df, words, entries.union(_match_wildcard_entries(vocabulary, entries)), STOP
        )
    is_exact_match = text.sql_in_predicate(word_lists.inline[STOP])
    wildcards = [
        entry
        for entry in word_lists.inline[STOP]
        if re.fullmatch(_WILDCARD_ENTRY_PATTERN, entry)
    ]
    if not wildcards:
        return df, is_exact_match
    lengths = ", ".join(map(str, sorted({len(entry) for entry in wildcards})))
    pattern = "|".join(sorted(wildcards)).replace(".", "[a-z]")
    return (
        df,
        f"{is_exact_match} OR (octet_length(w) IN ({lengths}) AND w RLIKE '^(?:{pattern})$')",
    )


def _build_membership_via_join(
    df: DataFrame, candidates: Column, words: DataFrame, polarity: str
) -> tuple[DataFrame, str]:
    matches_column = f"_{polarity}"
    return (
        lookup_by_key_array(df, candidates, words, "word", matches_column),
        f"array_contains({matches_column}.word, w)",
    )


def _match_wildcard_entries(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Return words that match a wildcard entry, trying every wildcard mask of the same length."""
    wildcards = entries.filter(F.col("word").rlike(rf"\A{_WILDCARD_ENTRY_PATTERN}\z"))
    length = F.length("word").alias("length")
    masks = wildcards.select(
        length, F.regexp_replace("word", "[a-z]", "a").alias("dots")
    )
    masked_chars = (
        "zip_with(split(word, ''), split(dots, ''), (w, d) -> if(d = '.', d, w))"
    )
    return (
        lookup(
            words.select("word", length),
            materialize(masks.distinct()),
            "length",
            "inner",
        )
        .select("word", F.array_join(F.expr(masked_chars), "").alias("entry"))
        .join(wildcards.toDF("entry"), "entry", "left_semi")
        .select("word")
        .distinct()
    )
