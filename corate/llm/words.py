"""Tokenize texts into hashed words and word shingles.

A word is a run of digits, letters and non-ASCII characters. Only ASCII letters are case-folded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from corate.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from corate.llm.blocks import BLOCK_ROWS, TextBlock

# Maps each byte to its lowercase form, or to 0 if it is a word delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 127 or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)
# Shingle hashes are truncated so that a 64-bit key also fits the text's row index in its block.
SHINGLE_BITS = 64 - (BLOCK_ROWS - 1).bit_length()


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of all words in a block, in order, with the word ``counts`` per text."""

    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> WordSpans:
        """Tokenize the texts in a block."""
        folded = np.insert(_CASE_FOLD_TABLE[block.data], block.offsets, 0)
        in_word = folded != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        counts = np.diff(
            np.searchsorted(starts, block.offsets + np.arange(len(block) + 1))
        )
        return cls(folded, starts, ends - starts, counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        return hash_spans(self.folded, self.starts, self.lengths.clip(0, prefix_bytes))


@dataclass(frozen=True)
class WeightedSets:
    """Concatenated sparse vectors: their ``sizes``, and sorted ``elements`` with ``weights``."""

    sizes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            lengths_to_row_indices(self.sizes), self.weights, len(self.sizes)
        )

    def take(self, indices: np.ndarray) -> WeightedSets:
        """Return the sets at the given indices."""
        positions = concat_ranges(
            lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return WeightedSets(
            self.sizes[indices], self.elements[positions], self.weights[positions]
        )


def pack_shingle_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack a block's shingle hashes into keys, with each text's row index in the high bits."""
    return lengths_to_row_indices(sizes).astype(np.uint64) << SHINGLE_BITS | shingles


def _count_shingles(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = WordSpans.of(block)
    padded_lengths = np.maximum(words.counts, shingle_size)
    text_starts = lengths_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()

    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[i : i + len(rolling_hashes)]
        )
    counts = np.where(words.counts > 0, padded_lengths - shingle_size + 1, 0)
    shingles = (
        mix64(rolling_hashes[concat_ranges(text_starts, counts)]) >> 64 - SHINGLE_BITS
    )

    keys = np.sort(pack_shingle_keys(shingles, counts))
    run_starts = np.flatnonzero(run_start_mask(keys))
    sizes = np.diff(np.searchsorted(run_starts, lengths_to_offsets(counts)))
    return (
        sizes,
        keys[run_starts] & (1 << SHINGLE_BITS) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def shingle_sets(block: TextBlock, shingle_size: int) -> WeightedSets:
    """Return each text's shingles of ``shingle_size`` words, weighted by frequency in that text.

    A shorter text produces a single shingle, and a text with no words produces the empty set.
    """
    parts = [_count_shingles(part, shingle_size) for part in block.parts()]
    return WeightedSets(*(np.concatenate(column) for column in zip(*parts)))
