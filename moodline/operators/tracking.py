"""Match text against tracked keyword terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.arrays import once
from moodline.functions.text import WORD_CHARACTERS
from moodline.sources.track_terms import TrackTerms


def with_matched_terms(
    df: DataFrame, terms: TrackTerms, text_column: str = "tweet_text"
) -> DataFrame:
    """Add `terms`, the distinct terms that the raw text matches.

    A text matches if each word of the term occurs in it, ignoring ASCII case, with no ASCII letter,
    digit or underscore directly before or after it.
    """
    normalized = F.lower(F.regexp_replace(text_column, f"[^{WORD_CHARACTERS} ]", " "))
    # The leading space gives every text an empty token, the lookup key for terms such as emoji.
    tokens = F.split(F.concat(F.lit(" "), normalized), " ")
    matches = F.filter(
        "_candidates",
        lambda term: F.forall(term["patterns"], lambda p: F.rlike(text_column, p)),
    )
    return (
        terms.attach(df, tokens, "_candidates")
        .withColumn("terms", once(F.array_distinct(matches["term"])))
        .drop("_candidates")
    )


def filter_tracked(
    df: DataFrame, terms: TrackTerms, text_column: str = "tweet_text"
) -> DataFrame:
    """Return rows that match at least one tracked term, with the matches in `terms`."""
    return with_matched_terms(df, terms, text_column).filter(F.size("terms") > 0)
