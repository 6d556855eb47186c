"""Solve the cutting-stock problem with column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each size go into one bin. A linear program chooses how often to use each
known pattern, and a knapsack subproblem over its dual prices generates better ones. The input is a histogram, so the
cost depends on the number of distinct sizes, not on the number of pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = 1e-9
INITIAL_DAMPING = 0.9

# Stop once the lower bound proves that no plan saves more than this fraction of the bins, or half a bin.
RELATIVE_GAP = 1e-4

# Guards against a stalled search. Stopping early is safe because every intermediate plan is feasible.
MAX_PRICING_ITERATIONS = 2000


class CuttingPlan(NamedTuple):
    """A ``patterns`` matrix (one row per pattern, one column per size) and each pattern's bin count in ``uses``."""

    patterns: np.ndarray
    uses: np.ndarray


def plan_cuts(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> CuttingPlan:
    """Return an integer plan that packs exactly ``demand`` pieces of each size. ``sizes`` must be ascending.

    The LP solution is rounded down, then up where enough pieces remain. The few leftover pieces are packed
    greedily.
    """
    patterns, fractional_uses = solve_relaxation(sizes, demand, capacity)
    uses = np.zeros(len(patterns), np.int64)
    remaining = demand.astype(np.int64)
    for target_uses in (
        np.floor(fractional_uses + 1e-3),
        np.ceil(fractional_uses - 1e-3),
    ):
        for index in np.argsort(-(fractional_uses % 1), kind="stable"):
            increment = max(
                0,
                min(
                    int(target_uses[index]) - uses[index],
                    _max_pattern_uses(patterns[index], remaining),
                ),
            )
            uses[index] += increment
            remaining -= increment * patterns[index]

    patterns = list(patterns[uses > 0])
    uses = list(uses[uses > 0])
    while remaining.any():
        patterns.append(_find_best_fit_pattern(sizes, remaining, capacity))
        uses.append(_max_pattern_uses(patterns[-1], remaining))
        remaining -= uses[-1] * patterns[-1]
    return CuttingPlan(
        np.array(patterns, np.int64).reshape(len(uses), len(sizes)),
        np.array(uses, np.int64),
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Minimise the bin count of the LP relaxation, using the revised simplex method with column generation.

    Dual prices oscillate from one basis to the next, so columns are priced at a weighted average of the current
    prices and those that gave the best lower bound (Wentges, 1997).
    """
    # Perturb the demand to avoid ties in the ratio test, which could make the simplex method cycle.
    patterns, uses = _build_initial_basis(
        sizes,
        demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes)),
        capacity,
    )
    basis_inverse = np.linalg.inv(patterns.T)
    best_prices = sizes / capacity
    damping = INITIAL_DAMPING
    for _ in range(MAX_PRICING_ITERATIONS if len(sizes) else 0):
        prices = basis_inverse.sum(axis=0)
        smoothed_prices = damping * best_prices + (1 - damping) * prices
        candidates = _price_patterns(sizes, smoothed_prices, capacity)
        best_prices = max(
            best_prices,
            smoothed_prices / (candidates @ smoothed_prices).max(),
            key=demand.dot,
        )
        if uses.sum() - demand @ best_prices <= max(0.5, RELATIVE_GAP * uses.sum()):
            break
        if (candidates @ prices).max() <= 1 + EPSILON:
            damping /= 2
        while (values := candidates @ prices).max(initial=0) > 1 + EPSILON:
            entering = candidates[values.argmax()]
            leaving = _pivot(basis_inverse, uses, entering)
            patterns[leaving] = entering
            prices -= (values.max() - 1) * basis_inverse[leaving]
            candidates = candidates[(values > 1) & (values < values.max())]
    return CuttingPlan(patterns, uses)


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Build patterns greedily, largest size first. Each exhausts one size, so they are linearly independent."""
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    uses = np.zeros(len(sizes))
    remaining = demand.copy()
    pending = list(reversed(range(len(sizes))))
    for index, pattern in enumerate(patterns):
        free_space = capacity
        for piece in pending:
            pattern[piece], free_space = divmod(free_space, sizes[piece])
        nonzero = np.flatnonzero(pattern)
        bottleneck = nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()]
        uses[index] = max(remaining[bottleneck], 0) / pattern[bottleneck]
        remaining -= uses[index] * pattern
        pending.remove(bottleneck)
    return CuttingPlan(patterns, uses)


def _price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-value pattern containing it. One unbounded knapsack covers all sizes."""
    values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        candidate_values = (
            values[space - sizes[: n_fitting[space]]] + prices[: n_fitting[space]]
        )
        piece = candidate_values.argmax()
        if candidate_values[piece] > values[space - 1]:
            values[space], best_patterns[space] = (
                candidate_values[piece],
                best_patterns[space - sizes[piece]],
            )
            best_patterns[space, piece] += 1
        else:
            values[space], best_patterns[space] = (
                values[space - 1],
                best_patterns[space - 1],
            )
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(basis_inverse: np.ndarray, uses: np.ndarray, entering: np.ndarray) -> int:
    """Pivot a pattern into the basis and return the leaving row. Updates ``basis_inverse`` and ``uses`` in place."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inverse[:, nonzero] @ entering[nonzero]
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[(uses[eligible_rows] / direction[eligible_rows]).argmin()]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step = uses[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > EPSILON**1.5)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(uses - step * direction, 0, out=uses)
    basis_inverse[leaving], uses[leaving] = pivot_row, step
    return leaving


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return (remaining[pattern > 0] // pattern[pattern > 0]).min()


def _find_best_fit_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the least wasteful pattern that contains the largest remaining piece, preferring larger pieces."""
    largest, *others = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining, capacity // sizes)
    )[::-1].tolist()
    capacity_mask = (2 << int(capacity - sizes[largest])) - 1

    # Subset-sum bitsets: bit n of an entry is set if some subset of the pieces so far sums to n.
    subset_sums = [1]
    for piece in others:
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << int(sizes[piece])) & capacity_mask
        )
    selected = [largest]
    total = subset_sums.pop().bit_length() - 1
    for piece, sums_without_piece in zip(reversed(others), reversed(subset_sums)):
        if not sums_without_piece >> total & 1:
            selected.append(piece)
            total -= int(sizes[piece])
    return np.bincount(selected, minlength=len(sizes))
