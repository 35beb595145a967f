"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram, so runtime depends on the number of distinct lengths, not of items.
``demand[n]`` is the number of items of length ``n``, and the last index is the bin capacity.
A pattern is a vector of the same shape that gives the item counts for one bin.
"""

from collections.abc import Iterator

import numpy as np

# Stop once the bin count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 1e-4
_PIVOT_TOLERANCE = 1e-7
# Number of pivots between the Newton steps that correct rounding errors in the basis inverse.
_PIVOTS_PER_CORRECTION = 400


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that satisfy the demand exactly.

    The solution of the LP relaxation is rounded down, leaving less than one bin per pattern.
    The remaining items are packed with first-fit decreasing.
    """
    patterns, bin_counts = solve_relaxation(demand)
    remaining, plan = demand.astype(np.int64), []
    for pattern, fractional_bins in zip(patterns, bin_counts):
        n_bins = min(
            int(fractional_bins), (remaining[pattern > 0] // pattern[pattern > 0]).min()
        )
        if n_bins > 0:
            plan.append((pattern, int(n_bins)))
            remaining -= n_bins * pattern
    return plan + list(_first_fit_decreasing(remaining))


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method without enumerating all patterns. The basis gives a dual price
    for each length, and a knapsack subproblem finds patterns whose value exceeds their cost of one
    bin. The entering column is chosen by the steepest-edge rule. Iteration stops when the objective
    is within the optimality gap of a lower bound, or when rounding errors prevent progress.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    rhs = demand[lengths] + np.random.default_rng(0).uniform(0, 1e-4, len(lengths))
    basis = np.diag(capacity // lengths)
    inverse = np.diag(1 / (capacity // lengths))
    lower_bound = lengths @ rhs / capacity
    prev_objective = np.inf
    while True:
        inverse = 2 * inverse - inverse @ basis @ inverse
        bin_counts = inverse @ rhs
        if (
            not lower_bound * (1 + _OPTIMALITY_GAP)
            < bin_counts.sum()
            < prev_objective - _PIVOT_TOLERANCE
        ):
            break
        prev_objective = bin_counts.sum()
        for _ in range(_PIVOTS_PER_CORRECTION):
            prices = inverse.sum(axis=0)
            bin_counts = np.maximum(inverse @ rhs, 0)
            columns = find_best_patterns(lengths, prices, capacity)
            pattern_values = columns @ prices
            lower_bound = max(lower_bound, bin_counts.sum() / pattern_values.max())
            if bin_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
                break
            directions = np.einsum("ck,rk->cr", columns, inverse)
            entering = np.argmax(
                (pattern_values - 1) / np.linalg.norm(directions, axis=1)
            )
            direction = directions[entering]
            eligible_rows = np.flatnonzero(direction > _PIVOT_TOLERANCE)
            leaving = eligible_rows[
                np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            inverse[leaving], basis[:, leaving] = pivot_row, columns[entering]

    patterns = np.zeros((len(lengths), len(demand)), np.int64)
    patterns[:, lengths] = basis.T
    return patterns, bin_counts


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, as counts aligned with ``lengths``.

    A single dynamic programming pass solves the unbounded knapsack for every residual capacity.
    """
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    best_values = np.zeros(capacity)
    item_counts = np.zeros((capacity, capacity + 1))
    for size in range(1, capacity):
        candidate_values = best_values[:size] + price_by_length[size:0:-1]
        prev_size = candidate_values.argmax()
        best_values[size], item_counts[size] = (
            candidate_values[prev_size],
            item_counts[prev_size],
        )
        item_counts[size, size - prev_size] += 1
    return item_counts[capacity - lengths][:, lengths] * (prices > 0) + np.eye(
        len(lengths)
    )


def _first_fit_decreasing(remaining: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = len(remaining) - 1
        for length in np.flatnonzero(remaining)[::-1]:
            pattern[length] = min(remaining[length], free_capacity // length)
            free_capacity -= pattern[length] * length
        n_bins = (remaining[pattern > 0] // pattern[pattern > 0]).min()
        remaining = remaining - n_bins * pattern
        yield pattern, int(n_bins)
