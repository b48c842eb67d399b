"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

Packs items of a few hundred distinct sizes into as few bins as possible. A pattern gives the
number of items of each size in one bin. A linear program chooses how often to use each pattern,
and a knapsack subproblem uses its dual prices to find improving patterns. The cost depends on the
number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-9
# Stop once the objective is within this relative gap, plus one bin, of a proven lower bound.
_OPTIMALITY_GAP = 2e-4


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size. ``sizes`` must be ascending.

    A single unbounded knapsack pass finds the best pattern for every remaining capacity.
    """
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for remaining in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, remaining, "right")
        candidate_values = (
            best_values[remaining - sizes[:num_feasible]] + prices[:num_feasible]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            best_values[remaining], best_patterns[remaining] = (
                candidate_values[best_idx],
                best_patterns[remaining - sizes[best_idx]],
            )
            best_patterns[remaining, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _first_fit_pattern(
    sizes: np.ndarray, remaining_demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one bin greedily with the largest remaining items (first-fit decreasing)."""
    pattern = np.zeros_like(remaining_demand)
    free_capacity = capacity
    while len(
        feasible := np.flatnonzero(
            (remaining_demand > pattern) & (sizes <= free_capacity)
        )
    ):
        largest_idx = feasible[-1]
        pattern[largest_idx] = min(
            remaining_demand[largest_idx], free_capacity // sizes[largest_idx]
        )
        free_capacity -= pattern[largest_idx] * sizes[largest_idx]
    return pattern


def _greedy_basis(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial feasible basis of first-fit patterns, each exhausting one size's demand."""
    basis = []
    remaining_demand = demands.copy()
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        pattern = _first_fit_pattern(sizes, has_demand * capacity, capacity)
        nonzero = np.flatnonzero(pattern)
        limiting_idx = nonzero[(remaining_demand[nonzero] / pattern[nonzero]).argmin()]
        remaining_demand -= (
            pattern * remaining_demand[limiting_idx] / pattern[limiting_idx]
        )
        has_demand[limiting_idx] = False
        basis.append(pattern)
    return np.array(basis, float)


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (one per row) and their fractional bin counts.

    Minimizes the bins needed to meet the demands, using the revised simplex method. Each demand
    is perturbed upward by a different tiny amount to prevent cycling.
    """
    perturbed_demands = demands * (1 + 1e-10) + 1e-5 * np.random.default_rng(0).random(
        len(sizes)
    )
    basis = _greedy_basis(sizes, perturbed_demands, capacity)
    basis_inv = np.linalg.inv(basis.T)
    bin_counts = np.maximum(basis_inv @ perturbed_demands, 0)
    lower_bound = sizes @ perturbed_demands / capacity
    while True:
        prices = basis_inv.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        values = candidates @ prices
        lower_bound = max(lower_bound, bin_counts.sum() / values.max())
        if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP) + 1:
            return basis.astype(np.int64), bin_counts
        pivot_threshold = 1 + (values.max() - 1) / 4
        while values.max() > pivot_threshold:
            entering = candidates[values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            eligible_rows = np.flatnonzero(
                direction > _EPSILON * direction.max() + _EPSILON
            )
            leaving = eligible_rows[
                (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step_size = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            bin_counts = np.maximum(bin_counts - step_size * direction, 0)
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
            prices -= (values.max() - 1) * pivot_row
            values = candidates @ prices


def plan_bins(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield patterns with integer bin counts that together meet the demands exactly.

    The LP solution is rounded down. The remainder, less than one bin per size, is packed by
    first fit.
    """
    if not len(sizes):
        return
    remaining_demand = demands.astype(np.int64)

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> int:
        num_bins = int(
            min(max_bins, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min())
        )
        remaining_demand[:] -= num_bins * pattern
        return num_bins

    for pattern, fractional_bins in zip(*solve_relaxation(sizes, demands, capacity)):
        if num_bins := allocate_bins(pattern, fractional_bins + 1e-3):
            yield pattern, num_bins
    while remaining_demand.any():
        pattern = _first_fit_pattern(sizes, remaining_demand, capacity)
        yield pattern, allocate_bins(pattern, np.inf)
