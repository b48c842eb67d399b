"""Depth-limited most-significant-digit (MSD) radix sort of suffixes.

A window is the first ``depth`` bytes of a suffix. Its leading digit is its anchor (a minimizer):
the minimum hash over its substrings of a fixed length, at least half the window size. The
remaining digits are its bytes. Equal windows have equal digits, so the groups left after the last
pass are exactly the duplicate windows. Adjacent windows usually have the same anchor and are
stored together as a run, so their overlapping bytes are stored only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from corate.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    run_start_mask,
    hash_spans,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    sliding_machine_words,
)
from corate.llm.blocks import TextBlock

# Cap the windows per run so that one bit per window fits in a 32-bit mask.
MAX_WINDOWS_PER_RUN = 32
_DIGIT_BYTES = 4
_WINDOWS_PER_SLICE = 1 << 15


def refine_suffix_groups(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine groups of suffixes one radix digit at a time, up to ``depth`` bytes.

    Suffixes in singleton groups are unique and are dropped. Returns the indices of the remaining
    suffixes in sorted order, and their final group ids.
    """
    digits = sliding_machine_words(data, ">u4")
    members = np.arange(len(starts))
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(offset + _DIGIT_BYTES - depth, 0)
        keys = (
            groups.astype(np.uint64) << 32
            | digits[starts[members] + offset] >> excess_bits
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        members = members[order][is_tied]
        groups = is_group_start.cumsum()[is_tied]
    return members, groups


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    """Compute the anchor of every full window in ``data``."""
    # A substring must not anchor more windows than fit in one run, or it would appear duplicated.
    substring_length = max((depth + 1) // 2, depth - MAX_WINDOWS_PER_RUN + 1)
    words = sliding_machine_words(data).copy()
    num_hashes = len(data) - substring_length + 1
    hashes = np.full(num_hashes, GOLDEN_RATIO_64)
    for offset in range(0, substring_length, 8):
        hashes ^= (
            words[offset : offset + num_hashes]
            & LOW_BYTE_MASKS[min(substring_length - offset, 8)]
        )
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO_64
    covered = 1
    substrings_per_window = depth - substring_length + 1
    while covered < substrings_per_window:
        step = min(covered, substrings_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def locate_runs(
    block: TextBlock, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start offset, window count and anchor. Runs never cross text boundaries."""
    starts = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for slice_start in range(0, len(block.data) - depth + 1, _WINDOWS_PER_SLICE):
        slice_anchors = _compute_anchors(
            block.data[slice_start : slice_start + _WINDOWS_PER_SLICE + depth - 1],
            depth,
        )
        positions = np.flatnonzero(run_start_mask(slice_anchors))
        starts.append(slice_start + positions)
        anchors.append(slice_anchors[positions])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    starts = starts[run_start_mask(anchors)]
    anchors = anchors[run_start_mask(anchors)]

    ends = np.maximum(block.offsets[1:] - depth + 1, block.offsets[:-1])
    boundaries = np.sort(np.concatenate([starts, block.offsets, ends]), kind="stable")
    boundaries = boundaries[run_start_mask(boundaries)]
    in_bounds = (
        boundaries[:-1]
        < ends[np.searchsorted(block.offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    anchors = mix64(anchors[np.searchsorted(starts, run_starts, "right") - 1])

    split_counts = -(-window_counts // MAX_WINDOWS_PER_RUN)
    parents = lengths_to_row_indices(split_counts)
    window_offsets = concat_ranges(0, split_counts) * MAX_WINDOWS_PER_RUN
    return (
        run_starts[parents] + window_offsets,
        np.minimum(window_counts[parents] - window_offsets, MAX_WINDOWS_PER_RUN),
        anchors[parents],
    )


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive windows, stored independently of their source texts.

    Attributes:
        cells: One fixed-width row per run: its window count, its bytes, then zero padding.
        anchors: The leading radix digit shared by each run's windows.
        owners: The document id of each run.
    """

    cells: np.ndarray
    anchors: np.ndarray
    owners: np.ndarray

    @staticmethod
    def cells_of(
        data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Copy runs from ``data`` into fixed-width rows."""
        width = depth + MAX_WINDOWS_PER_RUN
        cells = sliding_window_view(np.pad(data, (1, width)), width)[starts]
        valid_masks = (
            np.arange(width) < depth + np.arange(MAX_WINDOWS_PER_RUN + 1)[:, None]
        )
        cells *= valid_masks.view(np.uint8)[window_counts]
        cells[:, 0] = window_counts
        return cells

    @property
    def depth(self) -> int:
        """The window size in bytes."""
        return self.cells.shape[1] - MAX_WINDOWS_PER_RUN

    @property
    def windows(self) -> np.ndarray:
        """The number of windows in each run."""
        return self.cells[:, 0].astype(np.int64)

    def _start_in_cells(
        self, run_indices: np.ndarray, window_offsets: np.ndarray
    ) -> np.ndarray:
        return run_indices * self.cells.shape[1] + 1 + window_offsets

    def have_company(self) -> np.ndarray:
        """Return whether each run shares its anchor with another run."""
        return pd.Series(self.anchors).duplicated(keep=False).to_numpy()

    def distinct(self) -> tuple[WindowRuns, np.ndarray]:
        """Return the distinct runs, each with its smallest document id, and the inverse indices."""
        row_type = pa.binary(self.cells.shape[1])
        cells = np.ascontiguousarray(self.cells)
        rows = pa.Array.from_buffers(
            row_type, len(cells), [None, pa.py_buffer(cells.ravel())]
        )
        inverse = rows.dictionary_encode().indices.to_numpy()
        representatives = np.zeros(inverse.max(initial=-1) + 1, np.int64)
        representatives[inverse] = np.arange(len(inverse))
        doc_ids = self.owners[representatives]
        np.minimum.at(doc_ids, inverse, self.owners)
        return (
            WindowRuns(cells[representatives], self.anchors[representatives], doc_ids),
            inverse,
        )

    def inherit(
        self, distinct: WindowRuns, inverse: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Map the distinct runs' masks back to these runs, fully marking copies in later documents."""
        return np.where(
            self.owners > distinct.owners[inverse],
            (1 << self.windows) - 1,
            masks[inverse],
        )

    def select(
        self, keep_mask: np.ndarray, split_mask: np.ndarray
    ) -> tuple[WindowRuns, np.ndarray, np.ndarray]:
        """Filter runs by ``keep_mask``, splitting those in ``split_mask`` into single windows.

        Split windows use their own hash as their anchor. Also returns each output run's parent
        index and the offset of its first window within that parent.
        """
        piece_counts = np.where(split_mask, self.windows, 1) * keep_mask
        parents = lengths_to_row_indices(piece_counts)
        window_offsets = concat_ranges(0, piece_counts)
        data = self.cells.ravel()
        starts = self._start_in_cells(parents, window_offsets)
        is_split = split_mask[parents]
        cells = WindowRuns.cells_of(
            data, starts, np.where(is_split, 1, self.windows[parents]), self.depth
        )
        anchors = self.anchors[parents]
        anchors[is_split] = hash_spans(
            data, starts[is_split], np.full(is_split.sum(), self.depth)
        )
        return WindowRuns(cells, anchors, self.owners[parents]), parents, window_offsets

    def repeated_windows(self) -> np.ndarray:
        """Return a bitmask per run of the windows that also occur under a smaller document id."""
        distinct, inverse = self.distinct()
        candidate_counts = distinct.windows * distinct.have_company()
        run_indices = lengths_to_row_indices(candidate_counts)
        window_offsets = concat_ranges(0, candidate_counts)
        members, groups = refine_suffix_groups(
            distinct.cells.ravel(),
            distinct._start_in_cells(run_indices, window_offsets),
            pd.factorize(distinct.anchors)[0][run_indices],
            self.depth,
        )
        doc_ids = distinct.owners[run_indices[members]]
        is_group_start = run_start_mask(groups)
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))
        duplicates = members[doc_ids > min_doc_ids[is_group_start.cumsum() - 1]]
        masks = np.zeros(len(distinct.owners), np.int64)
        np.add.at(masks, run_indices[duplicates], 1 << window_offsets[duplicates])
        return self.inherit(distinct, inverse, masks)
