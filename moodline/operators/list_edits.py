"""Apply edits to the positive and negative word lists, in full or as of each row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions import text
from moodline.operators.picking import last_per_key
from moodline.operators.scoring import (
    count_hits,
    build_membership_condition,
    with_keywords,
    with_scores,
)
from moodline.operators.token_table import INLINE_LIMIT, TokenTable
from moodline.sources.word_lists import NEG, POS, WordLists

_ENTRY_KEY = ["polarity", "word"]


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return add/remove edits to the positive and negative lists, with the sort keys first."""
    is_valid = F.col("polarity").isin(POS, NEG) & F.col("edit_kind").isin(
        "add", "remove"
    )
    return edits.filter(is_valid).select(
        F.unix_micros("effective_at").alias("effective_micros"),
        "edit_no",
        *_ENTRY_KEY,
        (F.col("edit_kind") == "add").alias("listed"),
    )


def apply_edits(word_lists: WordLists, edits: DataFrame) -> DataFrame:
    """Apply the latest edit to each word list entry. Added entries have a null `line_no`."""
    return (
        word_lists.entries.join(_get_latest_edits(edits), _ENTRY_KEY, "full")
        .filter(F.coalesce("listed", F.lit(True)))
        .select("word", "polarity", "line_no")
    )


def get_changed_entries(word_lists: WordLists, edits: DataFrame) -> DataFrame:
    """Return the net changes to the lists. `listed` is true for additions, false for removals."""
    existing = word_lists.entries.select(
        *_ENTRY_KEY, F.lit(True).alias("present")
    ).distinct()
    return (
        _get_latest_edits(edits)
        .join(existing, _ENTRY_KEY, "left")
        .filter(F.col("listed") == F.col("present").isNull())
        .select(*_ENTRY_KEY, "listed")
    )


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    return last_per_key(
        filter_valid_edits(edits), _ENTRY_KEY, ["effective_micros", "edit_no"]
    )


def score_as_of(
    df: DataFrame,
    word_lists: WordLists,
    edits: DataFrame,
    time_column: str = "arrived_at",
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Score each row against the word lists with the edits in effect as of its `time_column`."""
    tokens = F.col("tokens")
    df = with_keywords(df, word_lists).withColumn(
        "tokens", text.tokens("tweet_keywords")
    )
    df = TokenTable.load(filter_valid_edits(edits), "word", inline_limit).attach(
        df, tokens, "_edits"
    )
    in_effect = F.filter(
        "_edits", lambda e: e["effective_micros"] <= F.unix_micros(time_column)
    )
    df = df.withColumn("_edits", in_effect)
    conditions = []
    for polarity in (POS, NEG):
        df, in_base_list = build_membership_condition(df, tokens, word_lists, polarity)
        latest_edit = (
            f"array_max(filter(_edits, e -> e.word = w AND e.polarity = '{polarity}'))"
        )
        conditions.append(f"coalesce({latest_edit}.listed, {in_base_list})")
    return with_scores(count_hits(df, *conditions)).drop("_edits")
