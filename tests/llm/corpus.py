"""Builders for small test corpora. All words, hosts and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.tables import SCHEMAS
from tests.rows import create_df

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo zu".split()

# Column names that the operators use for their own intermediate or output columns.
CLASHING_NAMES = (
    """row key host lines kept clean_text n_words fingerprint component_id blob spans
    tokens seed position ids size shard slot group score training block""".split()
)


def generate_text(seed: int, n_words: int, line_words: int = 20) -> str:
    """Generate synthetic text in which word trigrams rarely repeat."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


# Nulls, empty and long texts, unusual characters, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\f\r"),
    (4, "One"),
    (5, "two  Words"),
    (6, "É é\u00a0x 😀 \x00 \x1f\u2028 İ ß 中文 a\u0301 it's <|endoftext|>  end "),
    (7, generate_text(1, 80)),
    (7, generate_text(1, 80)),
    (8, generate_text(1, 80)),
    (9, generate_text(2, 70)),
    (9, generate_text(3, 90)),
    (None, generate_text(4, 60)),
    (None, None),
    (-10, "again and " * 400),
    (11, generate_text(5, 30_000)),
    (12, "x" * 100_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    return create_df(spark, SCHEMAS["documents"], rows).repartition(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return docs_df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
