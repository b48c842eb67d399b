"""DartMinHash (Christiani, 2020) signatures for estimating weighted Jaccard similarity.

For each element, hashing generates a unit-rate Poisson process of points ("darts") over the
(weight, rank) quadrant. A dart hits a set if it lies below the weight of its element in that set.
Each dart maps to one signature coordinate, which stores the minimum rank among its hits. Two
signatures match in a coordinate with probability equal to the similarity of their sets.

The weight axis is split into regions that double in width, and each region into unit-area cells,
so only a few low-rank cells are evaluated. The cost is the number of elements plus k log k darts,
rather than their product.
"""

from __future__ import annotations

import math

import numpy as np

from corate.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
)
from corate.llm.words import WeightedSets

# CDF of the Poisson distribution with mean 1, scaled to thresholds for 32-bit hashes.
_POISSON_CDF = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint64)
_SETS_PER_BATCH = 64


def _compute_min_ranks(
    sets: WeightedSets, expected_hits: float, num_hashes: int
) -> np.ndarray:
    """Return each coordinate's minimum rank over about ``expected_hits`` darts, or inf if none."""
    region_counts = np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    element_idx = lengths_to_row_indices(region_counts)
    level = concat_ranges(0, region_counts)
    set_idx = lengths_to_row_indices(sets.sizes)[element_idx]
    width = np.exp2(level)
    # Per region: the fraction of its width below the weight, and the rank cutoff in cells.
    covered_fraction = (sets.weights[element_idx] + 1) / width - 1
    max_height = (expected_hits / sets.totals())[set_idx] * width
    region_seed = mix64(
        sets.elements[element_idx] + level.astype(np.uint64) * GOLDEN_RATIO_64
    )

    cell_counts = np.ceil(max_height).astype(np.int64)
    cell_region = lengths_to_row_indices(cell_counts)
    cell_row = concat_ranges(0, cell_counts)
    cell_seed = mix64(
        region_seed[cell_region] + cell_row.astype(np.uint64) * GOLDEN_RATIO_64
    )
    dart_counts = np.searchsorted(_POISSON_CDF, cell_seed >> 32)

    cell_idx = lengths_to_row_indices(dart_counts)
    region_idx = cell_region[cell_idx]
    # A dart's hash encodes its rank offset, its weight offset and its signature coordinate.
    dart_hash = mix64(
        cell_seed[cell_idx]
        + concat_ranges(1, dart_counts).astype(np.uint64) * GOLDEN_RATIO_64
    )
    height = cell_row[cell_idx] + (dart_hash >> 32) / 2**32
    is_hit = (height <= max_height[region_idx]) & (
        (dart_hash >> 16 & 0xFFFF) / 2**16 < covered_fraction[region_idx]
    )
    region_idx = region_idx[is_hit]
    coordinate = ((dart_hash[is_hit] & 0xFFFF) * num_hashes >> 16).astype(np.int64)

    min_ranks = np.full(len(sets.sizes) * num_hashes, np.inf)
    np.minimum.at(
        min_ranks,
        set_idx[region_idx] * num_hashes + coordinate,
        height[is_hit] / width[region_idx],
    )
    return min_ranks.reshape(-1, num_hashes)


def dart_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return ``num_hashes`` ranks per set (inf for an empty set). Weights must be positive."""
    signatures = np.full((len(sets.sizes), num_hashes), np.inf)
    non_empty = np.flatnonzero(sets.sizes)
    for start in range(0, len(non_empty), _SETS_PER_BATCH):
        pending = non_empty[start : start + _SETS_PER_BATCH]
        expected_hits = num_hashes * (math.log(num_hashes) + 2)
        while len(pending):
            signatures[pending] = _compute_min_ranks(
                sets.take(pending), expected_hits, num_hashes
            )
            pending = pending[np.isinf(signatures[pending]).any(axis=1)]
            expected_hits = 2 * expected_hits
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key, so that matching bands share a key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for coordinates in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + coordinates)
    return keys.view(np.int64)
