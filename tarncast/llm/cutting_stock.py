"""Solve the cutting-stock problem using column generation (Gilmore and Gomory, 1961).

The problem size depends on the number of distinct widths, not the number of pieces, so it is small for any corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# The LP solver stops once the optimality gap is within the relative tolerance or the absolute tolerance in bins.
TOLERANCE = 1e-4
_NEGLIGIBLE_BINS = 0.25


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return pattern counts that meet the demand exactly. A pattern is a tuple of widths that fits within `capacity`.

    The LP solution is rounded down, then rounded up where the remaining demand allows. The few leftover pieces are
    packed using best-fit decreasing.
    """
    pattern_counts: Counter[tuple[int, ...]] = Counter()
    if not demand:
        return pattern_counts
    widths = np.array(sorted(demand))
    remaining_demand = np.array([demand[width] for width in widths])
    patterns, usage = solve_lp_relaxation(widths, remaining_demand, capacity)
    order = np.argsort(np.floor(usage) - usage, kind="stable")
    for target_counts in (np.floor(usage), usage % 1 > TOLERANCE):
        for pattern, count in zip(patterns[order], target_counts[order]):
            if (
                count := int(
                    min(count, *(remaining_demand[pattern > 0] // pattern[pattern > 0]))
                )
            ) > 0:
                pattern_counts[
                    tuple(np.repeat(widths, pattern)[::-1].tolist())
                ] += count
                remaining_demand -= count * pattern
    pattern_counts.update(
        _pack_best_fit(np.repeat(widths, remaining_demand)[::-1].tolist(), capacity)
    )
    return pattern_counts


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the number of bins, allowing fractional pattern counts. Return the patterns as rows, and their usage.

    Uses the revised simplex method. Given the dual price of each width, a knapsack subproblem finds patterns with
    negative reduced cost, meaning that their value exceeds the cost of one bin.
    """
    # Perturb each demand by a distinct small amount to avoid degeneracy, which can make the simplex method cycle.
    perturbed_demand = demand + 1e-6 * np.sqrt(np.arange(2, len(widths) + 2)) * max(
        1, demand.max() / 1e6
    )
    patterns = _build_initial_basis(widths, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ widths / capacity
    while True:
        basis_inverse = np.linalg.inv(patterns.T)
        usage = np.maximum(basis_inverse @ perturbed_demand, 0)
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_problem(widths, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, usage.sum() / candidate_values.max())
        if usage.sum() - lower_bound <= max(TOLERANCE * lower_bound, _NEGLIGIBLE_BINS):
            return patterns, usage
        repricing_threshold = 1 + (candidate_values.max() - 1) / 4
        for _ in widths:
            entering = candidates[candidate_values.argmax()]
            nonzero_indices = np.flatnonzero(entering)
            direction = basis_inverse[:, nonzero_indices] @ entering[nonzero_indices]
            ratios = np.divide(
                usage,
                direction,
                out=np.full(len(usage), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            usage = np.maximum(usage - ratios[leaving] * direction, 0)
            pivot_row = basis_inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            patterns[leaving], usage[leaving], basis_inverse[leaving] = (
                entering,
                ratios[leaving],
                pivot_row,
            )
            if (
                candidate_values := candidates @ basis_inverse.sum(axis=0)
            ).max() <= repricing_threshold:
                break


def _build_initial_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis. Each pattern is filled widest first and exhausts one width, ensuring linear independence."""
    patterns = np.zeros((len(widths), len(widths)), int)
    remaining_demand = demand.copy()
    is_active = np.ones(len(widths), bool)
    for pattern in patterns:
        remaining_capacity = capacity
        while (
            fitting_indices := np.flatnonzero(
                is_active & (widths <= remaining_capacity)
            )
        ).size:
            pattern[fitting_indices[-1]], remaining_capacity = divmod(
                remaining_capacity, widths[fitting_indices[-1]]
            )
        nonzero_indices = np.flatnonzero(pattern)
        exhausted_index = nonzero_indices[
            (remaining_demand[nonzero_indices] / pattern[nonzero_indices]).argmin()
        ]
        remaining_demand -= (
            remaining_demand[exhausted_index] / pattern[exhausted_index] * pattern
        )
        is_active[exhausted_index] = False
    return patterns


def _solve_pricing_problem(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each width, using a single unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(widths)))
    for size, n_fitting in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), "right")
    ):
        if n_fitting:
            candidate_values = (
                best_values[size - widths[:n_fitting]] + dual_prices[:n_fitting]
            )
            if candidate_values[best_index := candidate_values.argmax()] > 0:
                best_values[size], best_patterns[size] = (
                    candidate_values[best_index],
                    best_patterns[size - widths[best_index]],
                )
                best_patterns[size, best_index] += 1
    return best_patterns[capacity - widths] + np.eye(len(widths))


def _pack_best_fit(pieces: list[int], capacity: int) -> list[tuple[int, ...]]:
    bins = [[] for _ in pieces]
    remaining_capacity = np.full(len(pieces), capacity)
    for width in pieces:
        best_bin = np.where(
            remaining_capacity >= width, remaining_capacity, capacity + 1
        ).argmin()
        bins[best_bin].append(width)
        remaining_capacity[best_bin] -= width
    return [tuple(widths) for widths in bins if widths]
