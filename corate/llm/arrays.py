"""NumPy helpers for ragged arrays, represented as a flat array plus row lengths."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks for the lowest n bytes of a 64-bit word, for n from 0 to 8.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so each output bit depends on every uint64 input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default=0
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def sliding_machine_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the machine word starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    word_counts = (lengths + 7) >> 3
    word_offsets = lengths_to_offsets(word_counts)
    word_indices = concat_ranges(0, word_counts)
    words = sliding_machine_words(data)[
        np.repeat(starts, word_counts) + 8 * word_indices
    ]
    words[word_offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths - 8 * (word_counts - 1)]
    words += word_indices.astype(np.uint64) * GOLDEN_RATIO_64
    return mix64(
        np.add.reduceat(mix64(words), word_offsets[:-1]) + lengths.astype(np.uint64)
    )
