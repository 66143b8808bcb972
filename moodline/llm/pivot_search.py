"""An exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

A fingerprint's coordinates are its distances to reference fingerprints, the pivots. Two kinds of
pivot prune the search, and neither causes false negatives:

- Routing pivots have two bits set each, all disjoint. Relative to the distance to zero, such a
  coordinate changes only if one of its own two bits flips, so fingerprints within r bits agree in
  all but r of these coordinates. With the coordinates split into bands, they share a cell for at
  least one combination of all but r bands. The cell is the shuffle key.
- Filtering pivots are random. By the triangle inequality no coordinate of two fingerprints differs
  by more than their distance, so pairs within a cell are pruned by their maximum coordinate
  difference. The exact distance is computed only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.operators.joins import lookup
from moodline.workspace import materialize

ROUTING_PIVOTS = np.array([0b11 << shift for shift in range(0, 64, 2)], np.uint64)
FILTERING_PIVOTS = np.random.default_rng(0).integers(0, 2**64, 16, np.uint64)

# Larger cells are split into slices of about this size, and each slice pair is searched separately.
MEMBERS_PER_SLICE = 512

# Bands per cell key. At a distance of three bits each fingerprint gets 35 cells, and thirty billion
# unrelated fingerprints give a few hundred per cell. Fewer bands give fewer but larger cells.
CELL_BANDS = 4

_TILES_PER_BATCH = 1_024


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    cell_bands: int = CELL_BANDS,
    members_per_slice: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct values. Each task reduces its matches
    to a spanning forest, so a dense cluster of near-duplicates never emits all of its pairs.
    """
    if not 0 <= max_distance <= len(ROUTING_PIVOTS) - cell_bands:
        raise ValueError(
            f"max_distance must be from 0 to {len(ROUTING_PIVOTS) - cell_bands}"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILES_PER_BATCH):
                tiles = batch["members"][start : start + _TILES_PER_BATCH]
                yield pa.record_batch(
                    list(_search_tiles(tiles, max_distance)), names=["a", "b"]
                )

    cells = _assign_cells(fingerprints, max_distance + cell_bands, max_distance)
    return _build_tiles(cells, members_per_slice).mapInArrow(
        search_partition, "a bigint, b bigint"
    )


def _assign_cells(
    fingerprints: DataFrame, n_bands: int, max_distance: int
) -> DataFrame:
    fingerprint = F.col("fingerprint")
    pivots = ROUTING_PIVOTS.view(np.int64).tolist()
    coordinates = [
        F.bit_count(fingerprint.bitwiseXOR(pivot)) - F.bit_count(fingerprint)
        for pivot in pivots
    ]
    band_hashes = {
        f"band_{band}": F.xxhash64(*coordinates[band::n_bands])
        for band in range(n_bands)
    }
    band_combinations = enumerate(combinations(band_hashes, n_bands - max_distance))
    cells = F.array(
        *(
            F.xxhash64(F.lit(index), *band_cols)
            for index, band_cols in band_combinations
        )
    )
    return fingerprints.withColumns(band_hashes).select(
        fingerprint, F.explode(cells).alias("cell")
    )


def _build_tiles(cells: DataFrame, members_per_slice: int) -> DataFrame:
    """Build `members` arrays of bounded size, such that any two members of a cell share an array."""
    slice_count = F.ceil(F.count("*") / members_per_slice).alias("slices")
    oversized_cells = materialize(
        cells.groupBy("cell").agg(slice_count).filter(F.col("slices") > 1)
    )
    n_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.pmod(F.xxhash64("fingerprint"), n_slices)
    other_slice = F.col("other")
    return (
        lookup(cells, oversized_cells, "cell")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .groupBy(
            "cell", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )


def _search_tiles(
    tiles: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sweep each tile along its first coordinate and return a spanning forest of the matches."""
    fingerprints = tiles.flatten().to_numpy().view(np.uint64)
    distances = np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in FILTERING_PIVOTS]
    )
    # Offset the tiles along the sweep line so that no candidate pair spans two tiles.
    sweep_keys = (
        256 * np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
        + distances[:, 0]
    )
    order = np.argsort(sweep_keys)
    fingerprints, distances, sweep_keys = (
        fingerprints[order],
        distances[order].view(np.int8),
        sweep_keys[order],
    )
    window_ends = np.searchsorted(sweep_keys, sweep_keys + max_distance, side="right")

    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < window_ends[left]]):
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return distinct[non_roots].view(np.int64), distinct[roots[non_roots]].view(np.int64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair, compressing paths so every node points to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
