"""Tracked keywords. A term is one or more words, all of which must occur in a matching text."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.arrays import named_struct
from moodline.functions.text import WORD_CHARACTERS, ascii_lower
from moodline.operators.token_table import INLINE_LIMIT, TokenTable


class TrackTerms(TokenTable):
    """Lookup table for term matching, with the columns `term`, `anchor` and `patterns`.

    The anchor is a term's longest token of letters, digits and underscores. Any matching text
    contains it as a whole token, so one set lookup per token narrows down the candidate terms.
    The patterns are the regular expressions that the text must also match.
    """

    @classmethod
    def from_table(
        cls, entries: DataFrame, inline_limit: int = INLINE_LIMIT
    ) -> TrackTerms:
        """Build the lookup table from the `term` column, ignoring blank entries."""
        words = F.array_remove(F.split(ascii_lower(F.col("term")), " "), "")
        tokens = F.split("term", f"[^{WORD_CHARACTERS}]")
        by_length = F.transform(
            tokens, lambda t: named_struct(length=F.length(t), run=t)
        )
        non_anchor_words = F.filter(
            F.split("term", " "), lambda word: word != F.col("anchor")
        )
        table = (
            entries.select(F.array_join(words, " ").alias("term"))
            .filter(F.col("term") != "")
            .withColumn("anchor", F.array_max(by_length)["run"])
            .withColumn("patterns", F.transform(non_anchor_words, _whole_word_pattern))
        )
        return cls.load(table, "anchor", inline_limit)

    @classmethod
    def from_entries(cls, spark: SparkSession, entries: Iterable[str]) -> TrackTerms:
        terms = pa.array(list(entries), pa.string())
        return cls.from_table(spark.createDataFrame(pa.table({"term": terms})))


def _whole_word_pattern(word: Column) -> Column:
    escaped = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    # Without the Unicode flag, Java's (?i) is case-insensitive for ASCII letters only.
    prefix = f"(?<![{WORD_CHARACTERS}])(?i:"
    suffix = f")(?![{WORD_CHARACTERS}])"
    return F.concat(F.lit(prefix), escaped, F.lit(suffix))
