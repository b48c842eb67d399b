"""Exact weighted Jaccard similarity of texts: intersection over union of their shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from corate.llm.arrays import lengths_to_offsets, lengths_to_row_indices, lookup_sorted
from corate.llm.blocks import TextBlock, iter_row_ranges
from corate.llm.darts import lsh_band_keys, dart_minhash_signatures
from corate.llm.words import WeightedSets, pack_shingle_keys, shingle_sets


def _keep_cross_class_elements(sets: WeightedSets, labels: np.ndarray) -> WeightedSets:
    """Keep only the elements that occur under multiple labels, reindexed from 0."""
    row_indices = lengths_to_row_indices(sets.sizes)
    codes, uniques = pd.factorize(sets.elements)
    sample_label = np.zeros(len(uniques), labels.dtype)
    sample_label[codes] = labels[row_indices]
    is_shared = np.zeros(len(uniques), bool)
    is_shared[codes[sample_label[codes] != labels[row_indices]]] = True
    keep_mask = is_shared[codes]
    sizes = np.bincount(row_indices[keep_mask], minlength=len(labels))
    return WeightedSets(
        sizes, is_shared.cumsum()[codes[keep_mask]] - 1, sets.weights[keep_mask]
    )


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Finds near-duplicate candidates with MinHash LSH and verifies them by exact similarity.

    Attributes:
        threshold: Minimum weighted Jaccard similarity. Shingles are weighted by occurrence count.
        bands: Number of LSH bands. Two texts are compared if their signatures match in any band.
            With the defaults, the false negative rate at the threshold is 1 in 17,000.
        band_size: Number of signature values per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def _reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection / np.maximum(union, 1) >= self.threshold

    def buckets(self, block: TextBlock) -> pa.Array:
        """Return the LSH band keys of each text. Texts without words get an empty list."""
        sets = shingle_sets(block, self.shingle_words)
        has_words = sets.sizes > 0
        signatures = dart_minhash_signatures(sets, self.bands * self.band_size)[
            has_words
        ]
        offsets = lengths_to_offsets(has_words * self.bands).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, lsh_band_keys(signatures, self.bands).ravel()
        )

    def are_alike(self, left_texts: TextBlock, right_texts: TextBlock) -> np.ndarray:
        """Return whether each pair of texts at the same index meets the similarity threshold."""
        is_match = np.zeros(len(left_texts), bool)
        for start, end in iter_row_ranges(left_texts.offsets + right_texts.offsets):
            left, right = (
                shingle_sets(side.part(start, end), self.shingle_words)
                for side in (left_texts, right_texts)
            )
            left_keys, right_keys = (
                pack_shingle_keys(s.elements, s.sizes) for s in (left, right)
            )
            min_weights = np.minimum(
                left.weights, lookup_sorted(right_keys, right.weights, left_keys)
            )
            intersection = np.bincount(
                lengths_to_row_indices(left.sizes), min_weights, end - start
            )
            is_match[start:end] = self._reached(
                intersection, left.totals() + right.totals() - intersection
            )
        return is_match

    def joining_links(
        self, texts: TextBlock, labels: np.ndarray, is_probe: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return a minimal set of edges between labels connecting each probe to all its matches.

        Texts whose overlap with all other classes combined is below the threshold are pruned
        before comparison, so texts that share only boilerplate cost a single pass.
        """
        sets = shingle_sets(texts, self.shingle_words)
        shared = _keep_cross_class_elements(sets, labels)
        totals = sets.totals()
        candidates = np.flatnonzero(self._reached(shared.totals(), totals))
        shared = shared.take(candidates)
        totals = totals[candidates]
        labels = labels[candidates]
        offsets = lengths_to_offsets(shared.sizes)
        edges = []
        probe_weights = np.zeros(len(sets.elements), shared.weights.dtype)
        for probe in np.flatnonzero(is_probe[candidates]):
            probe_slice, label = (
                slice(offsets[probe], offsets[probe + 1]),
                labels[probe],
            )
            if (labels == label).all():
                break
            probe_weights[shared.elements[probe_slice]] = shared.weights[probe_slice]
            min_weights = np.minimum(probe_weights[shared.elements], shared.weights)
            probe_weights[shared.elements[probe_slice]] = 0
            intersection = np.add.reduceat(min_weights, offsets[:-1])
            is_match = self._reached(
                intersection, totals + totals[probe] - intersection
            )
            matched_labels = np.unique(labels[is_match & (labels != label)])
            edges += [(int(label), other) for other in matched_labels.tolist()]
            labels[np.isin(labels, matched_labels)] = label
        return edges
