"""Positive, negative and stop word lists. Entries are used as is, not trimmed or case-folded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.files import SharedPath
from moodline.functions.text import lines

POS = "pos"
NEG = "neg"
STOP = "stop"
POLARITIES = (POS, NEG, STOP)

# Up to this many entries are inlined in the query plan as hash sets; larger lists use a join.
INLINE_LIMIT = 100_000


class WordListError(ValueError):
    """Raised when a required word list is missing or empty."""

    def __init__(self, polarities: Iterable[str]):
        super().__init__(f"missing or empty word list: {', '.join(polarities)}")


@dataclass(frozen=True)
class WordLists:
    """Validated word lists. `inline` maps polarity to words, or is None above the inline limit."""

    entries: DataFrame
    inline: Mapping[str, frozenset[str]] | None

    @classmethod
    def from_table(
        cls,
        lexicon: DataFrame,
        inline_limit: int = INLINE_LIMIT,
        needed: Sequence[str] = POLARITIES,
    ) -> WordLists:
        """Load the `needed` lists from rows of (word, polarity, line_no), ignoring other rows."""
        entries = lexicon.filter(
            F.col("polarity").isin(*needed) & F.col("word").isNotNull()
        )
        head = entries.select("polarity", "word").take(inline_limit + 1)
        if len(head) > inline_limit:
            present = entries.select("polarity").distinct().collect()
            _require_polarities((row.polarity for row in present), needed)
            return cls(entries, None)
        _require_polarities((polarity for polarity, _ in head), needed)
        return cls(
            entries,
            {p: frozenset(w for polarity, w in head if polarity == p) for p in needed},
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, positive: str, negative: str, stop: str
    ) -> WordLists:
        """Load each list from a UTF-8 file with one entry per line."""
        paths = dict(zip(POLARITIES, (positive, negative, stop)))
        _require_polarities(
            p for p, path in paths.items() if SharedPath(spark, path).exists()
        )
        dfs = (
            spark.read.text(path, wholetext=True)
            .select(F.posexplode(lines(F.col("value"))).alias("index", "word"))
            .select(
                "word",
                F.lit(polarity).alias("polarity"),
                (F.col("index") + 1).cast("long").alias("line_no"),
            )
            for polarity, path in paths.items()
        )
        return cls.from_table(reduce(DataFrame.union, dfs))

    @classmethod
    def from_words(
        cls,
        spark: SparkSession,
        positive: Iterable[str],
        negative: Iterable[str],
        stop: Iterable[str],
    ) -> WordLists:
        """Build the lists from in-memory collections."""
        rows = [
            {"word": word, "polarity": polarity, "line_no": line_no}
            for polarity, words in zip(POLARITIES, (positive, negative, stop))
            for line_no, word in enumerate(words, start=1)
        ]
        _require_polarities(row["polarity"] for row in rows)
        return cls.from_table(spark.createDataFrame(pa.Table.from_pylist(rows)))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None) -> WordLists:
        """Load from a directory with `pos.txt`, `neg.txt` and `stop.txt`, or from a Parquet table.

        If `path` is None, the short English lists bundled with the package are used.
        """
        filenames = [f"{polarity}.txt" for polarity in POLARITIES]
        if path is None:
            folder = resources.files("moodline") / "conf" / "lists"
            return cls.from_words(
                spark, *((folder / n).read_text().splitlines() for n in filenames)
            )
        if set(filenames) & set(SharedPath(spark, path).names()):
            return cls.from_files(spark, *(f"{path}/{name}" for name in filenames))
        return cls.from_table(spark.read.parquet(path))

    def words(self, *polarities: str) -> DataFrame:
        """Return the distinct entries for the given polarities in a `word` column."""
        return (
            self.entries.filter(F.col("polarity").isin(*polarities))
            .select("word")
            .distinct()
        )

    def polar_words(self) -> DataFrame:
        """Return the distinct positive and negative words with `in_pos` and `in_neg` flags."""
        polarity = F.col("polarity")
        return (
            self.entries.filter(polarity != STOP)
            .groupBy("word")
            .agg(
                F.bool_or(polarity == POS).alias("in_pos"),
                F.bool_or(polarity == NEG).alias("in_neg"),
            )
        )


def _require_polarities(
    present: Iterable[str], needed: Sequence[str] = POLARITIES
) -> None:
    found = set(present)
    if not found.issuperset(needed):
        raise WordListError(polarity for polarity in needed if polarity not in found)
