"""Vectorized byte-pair encoding (BPE) for batches of pre-tokens.

The symbols of all pre-tokens are stored in one flat array. Each iteration finds the lowest-rank
pair in each pre-token and merges its occurrences. Pre-tokens with no mergeable pairs left are
removed from the active set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from corate.llm.arrays import lengths_to_offsets, concat_ranges


def _drop_overlapping_matches(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. match in each run of overlapping pairs, as in ``aaaaa``."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) % 2 == 0]


class MergeTable:
    """A vocabulary's BPE merge rules in rank order, as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray) -> None:
        left, right, merged = merges.astype(np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)
        self._no_pair = len(merged)

        ranks = np.arange(len(merged))
        rank_by_token = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(rank_by_token, merged, ranks)
        if (
            not self._pairs.is_unique
            or (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any()
        ):
            raise ValueError(
                "every merge must be listed once, after those that make its parts"
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = self._no_pair
        return ranks

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fully merge non-empty sequences. Return the token ids and the count per sequence."""
        output_offsets = lengths_to_offsets(lengths)[:-1]
        tokens = np.empty_like(symbols)
        counts = np.zeros_like(lengths)
        active = np.arange(len(lengths))
        symbols = symbols.copy()
        # ranks[i] is the rank of the pair formed by symbol i and the next symbol in its sequence.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_pair
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == self._no_pair
            done_positions = concat_ranges(offsets[:-1][done], lengths[done])
            tokens[concat_ranges(output_offsets[active[done]], lengths[done])] = (
                symbols[done_positions]
            )
            counts[active[done]] = lengths[done]

            target_ranks = np.repeat(np.where(done, -1, min_ranks), lengths)
            merge_positions = _drop_overlapping_matches(
                np.flatnonzero(ranks == target_ranks)
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            ranks[merge_positions] = -1
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_positions] = keep_mask[merge_positions + 1] = False
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[~done]
            active = active[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            updated = np.flatnonzero(ranks < 0)
            ranks[updated] = self._ranks(
                symbols[updated], symbols.take(updated + 1, mode="clip")
            )
            ranks[updated - 1] = self._ranks(symbols[updated - 1], symbols[updated])
        return tokens[concat_ranges(output_offsets, counts)], counts
