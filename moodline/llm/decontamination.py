"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, 2002), using only SQL expressions.

N-gram hashing misses a passage if every n-th word is changed. A spaced seed hashes only the tokens
at the set bits of a mask, so a small family of masks guarantees a hit for any placement of a few
substitutions. The benchmark and corpus are joined on the seed hash, and each candidate hit is then
verified by comparing the surrounding tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.arrays import once
from moodline.llm.columns import content_hash, text_or_empty, row_struct
from moodline.operators.joins import lookup
from moodline.operators.pruning import apply_bloom_filter
from moodline.workspace import materialize

# Kana and Chinese characters are written without spaces, so each is treated as one token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks that detect every `window` of aligned tokens with at most `substitutions` mismatches.

    Shorter items allow proportionally fewer mismatches. Detecting them also requires `short_masks`.
    """

    masks: tuple[str, ...] = ("111101", "1100111", "110001011")
    window: int = 13
    substitutions: int = 3
    min_item_tokens: int = 8
    short_masks: tuple[str, ...] = ("101111", "11010011")

    def __post_init__(self) -> None:
        if (
            not min(map(len, self.all_masks))
            <= self.min_item_tokens
            <= self.window
            <= 31
        ):
            raise ValueError("needs: shortest mask <= min_item_tokens <= window <= 31")
        self._prove(self.masks, self.window)
        for length in range(self.min_item_tokens, self.window):
            self._prove(self.all_masks, length)

    def _prove(self, masks: tuple[str, ...], length: int) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in masks
            for shift in range(length - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(length), self.substitutions * length // self.window
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window of {length} with changes at {mismatches}"
                )

    @property
    def all_masks(self) -> tuple[str, ...]:
        return self.masks + self.short_masks

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.all_masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return (doc_id, contaminated, item_ids, n_hits, best_match) for each (doc_id, text) row.

    `benchmark` has columns (item_id, text). Tokens are lowercased alphanumeric sequences. A document
    is contaminated if an ungapped alignment with an item contains a `window` with at most
    `substitutions` mismatches; positions outside either text count as mismatches. Items shorter
    than the window are compared in full with a proportional mismatch limit, rounded down: by
    default one for 8 tokens and two for 9 to 12. Items below `min_item_tokens` are too generic and
    are skipped. `n_hits` is the number of positions with a verified seed, and `best_match` is the
    number of matching tokens in the best window. `item_ids` lists every item that contains a
    matched passage.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Ids are passed
    through, duplicate rows are preserved, and other columns are ignored.
    """
    item_seeds = _benchmark_seeds(benchmark, seeds)
    hits = materialize(_verified_hits(docs, item_seeds, seeds))
    overlaps = (
        hits.groupBy("key")
        .agg(
            F.size(F.collect_set("position")).cast("long").alias("n_hits"),
            F.max("matches").alias("best_match"),
        )
        .join(_find_leaked_items(hits, item_seeds), "key", "left")
    )
    return lookup(
        docs.select(_key(), row_struct()), materialize(overlaps), "key"
    ).select(
        "row.doc_id",
        F.col("n_hits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("n_hits").alias("n_hits"),
        F.zeroifnull("best_match").alias("best_match"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    hits = _verified_hits(docs, _benchmark_seeds(benchmark, seeds), seeds)
    contaminated_keys = materialize(hits.select("key").distinct())
    return lookup(
        docs.select(_key(), row_struct()), contaminated_keys, "key", "left_anti"
    ).select("row.*")


def _key() -> Column:
    return content_hash(text_or_empty()).alias("key")


def _verified_hits(
    docs: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return (key, position, passage, matches) for each verified seed hit.

    Passages shared by multiple items are deduplicated before comparison.
    """
    distinct_seeds = materialize(
        item_seeds.select("seed", "item_context", "needed", "passage").distinct()
    )
    masks = seeds.masks if item_seeds.filter("short").isEmpty() else seeds.all_masks
    doc_seeds = _explode_seeds(
        docs.select(_key(), _padded_tokens(seeds, pad=0)), seeds, masks
    )
    # A size-bounded Bloom filter drops nearly all seeds before any materialization or shuffle.
    candidates = apply_bloom_filter(doc_seeds, distinct_seeds, "seed")
    candidates = candidates.select("key", "position", "seed", _context_tokens(seeds))
    return (
        lookup(materialize(candidates), distinct_seeds, "seed", "inner")
        .withColumn("equal", once(_match_bitmask(seeds)))
        .withColumn("matches", _max_window_matches(seeds))
        .filter(F.col("matches") >= F.col("needed"))
        .select("key", "position", "passage", "matches")
    )


def _find_leaked_items(hits: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return (key, item_ids), listing every item that contains a passage found in the document."""
    passage_items = materialize(
        item_seeds.groupBy("passage").agg(F.collect_set("item_id").alias("ids"))
    )
    return (
        lookup(
            hits.select("key", "passage").distinct(), passage_items, "passage", "inner"
        )
        .select("key", F.explode("ids").alias("item_id"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compute each item's seeds. Seeds with the same context and threshold share a `passage` hash."""
    n_tokens = F.size("tokens") - seeds.lead - seeds.window
    window_size = F.least(n_tokens, F.lit(seeds.window))
    items = (
        benchmark.select("item_id", _padded_tokens(seeds, pad=1))
        .filter(n_tokens >= seeds.min_item_tokens)
        .withColumn("short", n_tokens < seeds.window)
        .withColumn(
            "needed",
            window_size - F.floor(seeds.substitutions * window_size / seeds.window),
        )
    )
    return materialize(
        _explode_seeds(items.filter(~F.col("short")), seeds, seeds.masks)
        .unionByName(_explode_seeds(items.filter("short"), seeds, seeds.all_masks))
        .select(
            "item_id",
            "short",
            "seed",
            _context_tokens(seeds).alias("item_context"),
            "needed",
        )
        .withColumn("passage", content_hash(F.col("item_context"), F.col("needed")))
    )


def _padded_tokens(seeds: SpacedSeeds, pad: int) -> Column:
    """Hash the text's tokens and pad both ends so that context slices stay in bounds."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN), 0)
    pad_token = F.lit(pad).cast("long")
    return F.concat(
        F.array_repeat(pad_token, seeds.lead),
        F.transform(words, lambda word: F.xxhash64(word)),
        F.array_repeat(pad_token, seeds.window),
    ).alias("tokens")


def _explode_seeds(
    tokenized: DataFrame, seeds: SpacedSeeds, masks: tuple[str, ...]
) -> DataFrame:
    """Explode to one row per token `position` and mask, with the hash in `seed`."""
    position = F.col("position")
    hashes = [
        F.xxhash64(
            F.lit(mask_id),
            *(F.get("tokens", position + offset) for offset in _mask_offsets(mask)),
        )
        for mask_id, mask in enumerate(masks)
    ]
    return (
        tokenized.select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .filter(position.between(seeds.lead, F.size("tokens") - seeds.window - 1))
        .withColumn("seed", F.explode(F.array(*hashes)))
    )


def _context_tokens(seeds: SpacedSeeds) -> Column:
    start = F.col("position") - seeds.lead + 1
    return F.slice("tokens", start, seeds.lead + seeds.window).alias("context")


def _match_bitmask(seeds: SpacedSeeds) -> Column:
    """Build a bitmask of the positions where the document and item contexts match."""
    bits = (
        F.shiftleft((F.get("context", i) == F.get("item_context", i)).cast("long"), i)
        for i in range(seeds.lead + seeds.window)
    )
    return sum(bits, F.lit(0))


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    window_masks = ((2**seeds.window - 1) << start for start in range(seeds.lead + 1))
    return F.array_max(
        F.array(*(F.bit_count(F.col("equal").bitwiseAND(w)) for w in window_masks))
    )
