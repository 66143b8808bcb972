"""Near-duplicate removal by SimHash (Charikar, 2002) over word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodline.llm.columns import (
    apply_arrow_udf,
    content_hash,
    text_or_empty,
    row_struct,
)
from moodline.llm.pivot_search import find_spanning_edges
from moodline.operators.graph import connected_components
from moodline.operators.joins import lookup
from moodline.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit present in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each
    time. Text with fewer than `shingle_words` words is one shingle; blank or null text hashes to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(t.as_py() or b"", shingle_words) for t in encoded], pa.int64()
        )

    return apply_arrow_udf(simhash_batch, "bigint", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the minimum id in the connected component, or null if all its
    ids are null. Blank texts form one group. Duplicate rows are preserved, other columns are
    ignored, and empty input returns an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    min_ids = _min_per_component(fingerprints, F.col("doc_id"), max_distance)
    grouped = lookup(fingerprints, materialize(min_ids), "fingerprint")
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per `group_near_duplicates` group, preserving all columns.

    Keeps the row with the lowest id, sorting nulls last and breaking ties by content hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    key = content_hash(F.col("doc_id"), text_or_empty()).alias("key")
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    representatives = _min_per_component(
        docs.select("doc_id", key, fingerprint_col), sort_key, max_distance
    )
    distinct_docs = docs.select(key, row_struct()).dropDuplicates(["key"])
    return distinct_docs.join(
        representatives.select("least.key").distinct(), "key"
    ).select("row.*")


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return (fingerprint, least), where `least` is the minimum `value` in the connected component."""
    fingerprint_mins = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    components = connected_components(
        find_spanning_edges(fingerprint_mins.select("fingerprint"), max_distance)
    )
    members = materialize(
        fingerprint_mins.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    component_mins = materialize(
        members.groupBy("component").agg(F.min("least").alias("leader"))
    )
    members_with_min = lookup(members.drop("least"), component_mins, "component")
    return fingerprint_mins.join(members_with_min, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "least").alias("least")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
