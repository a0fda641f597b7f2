"""Cutting-stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each length are packed into one sequence. The problem size
depends only on the number of distinct lengths, not on the number of items.
"""

from collections.abc import Mapping

import numpy as np

TOLERANCE = 1e-9
# The LP solver stops once the objective is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-3
MAX_PRICING_ITERATIONS = 1_000


def build_length_classes(
    histogram: Mapping[int, int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a histogram to at most ``max_classes`` lengths and their counts.

    Each step merges the length that needs the least total padding into the next larger length.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    while len(lengths) > max_classes:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths, counts = np.delete(lengths, merge_idx), np.delete(counts, merge_idx)
    return lengths, counts


def plan_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, sequence count) pairs that together pack exactly ``counts`` items.

    The LP solution is rounded down, then up where enough items remain. The residual, less than one
    sequence per length, is packed greedily, longest item first.
    """
    if not len(lengths):
        return []
    patterns, usage = solve_lp_relaxation(lengths, counts, capacity)
    remaining, plan = counts.copy(), []

    def add_pattern(pattern: np.ndarray, max_sequences: int) -> None:
        in_pattern = pattern > 0
        n_sequences = min(
            max_sequences, int((remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if n_sequences > 0:
            remaining[:] -= n_sequences * pattern
            plan.append((pattern, n_sequences))

    for pattern, pattern_usage in zip(patterns, usage):
        add_pattern(pattern, int(pattern_usage))
    for i in np.argsort(-(usage % 1), kind="stable"):
        add_pattern(patterns[i], round(usage[i] % 1))
    while remaining.any():
        add_pattern(
            _build_greedy_pattern(lengths, remaining, capacity), int(remaining.max())
        )
    return plan


def solve_lp_relaxation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional usage that minimize the sequence count.

    Uses the revised simplex method, generating columns from a knapsack problem over the dual prices.
    """
    patterns, usage, basis_inv = _build_initial_basis(lengths, counts, capacity)
    lower_bound = lengths @ counts / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        duals = basis_inv.sum(axis=0)
        candidates = _solve_pricing_problem(lengths, duals, capacity)
        lower_bound = max(lower_bound, duals @ counts / (candidates @ duals).max())
        if usage.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        for _ in lengths:
            values = candidates @ duals
            entering = values.argmax()
            if values[entering] <= 1 + TOLERANCE:
                break
            direction = basis_inv @ candidates[entering]
            ratios = np.where(
                direction > TOLERANCE, usage / np.maximum(direction, TOLERANCE), np.inf
            )
            # Break ratio-test ties by the largest pivot for numerical stability.
            leaving = np.argmax(
                np.where(ratios <= ratios.min() + TOLERANCE, direction, 0)
            )
            pivot_row = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            usage = np.maximum(usage - direction * ratios[leaving], 0)
            basis_inv[leaving], usage[leaving], patterns[leaving] = (
                pivot_row,
                ratios[leaving],
                candidates[entering],
            )
            duals = duals + (1 - values[entering]) * pivot_row
    return patterns, usage


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(lengths)
    for i in np.flatnonzero(available)[::-1]:
        pattern[i] = min(available[i], capacity // lengths[i])
        capacity -= pattern[i] * lengths[i]
    return pattern


def _build_initial_basis(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return greedy patterns, their usage, and the inverse of the basis with them as columns.

    Each pattern exhausts one length, so the basis is triangular and can be inverted by substitution.
    General inversion can deadlock in OpenBLAS 0.3.30 after a fork, which happens when Spark starts.
    """
    remaining = counts.astype(float)
    available = capacity // lengths
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    usage = np.zeros(len(lengths))
    basis_inv = np.zeros(patterns.shape)
    for i in range(len(lengths)):
        patterns[i] = pattern = _build_greedy_pattern(lengths, available, capacity)
        ratios = np.where(pattern > 0, remaining / np.maximum(pattern, 1), np.inf)
        exhausted_idx = ratios.argmin()
        available[exhausted_idx], usage[i] = 0, ratios[exhausted_idx]
        remaining = np.maximum(remaining - usage[i] * pattern, 0)
        basis_inv[i, exhausted_idx] = 1
        basis_inv[i] = (
            basis_inv[i] - patterns[:i, exhausted_idx] @ basis_inv[:i]
        ) / pattern[exhausted_idx]
    return patterns, usage, basis_inv


def _solve_pricing_problem(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using one unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for i, (length, value) in enumerate(zip(lengths.tolist(), duals.tolist())):
        if value <= best_value[length]:
            continue
        while length <= capacity:
            candidate_value = best_value[:-length] + value
            last_item[length:][candidate_value > best_value[length:]] = i
            np.maximum(best_value[length:], candidate_value, out=best_value[length:])
            length, value = 2 * length, 2 * value

    patterns = np.eye(len(lengths))
    remaining_capacity = capacity - lengths
    while len(unfilled := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        items = last_item[remaining_capacity[unfilled]]
        patterns[unfilled, items] += 1
        remaining_capacity[unfilled] -= lengths[items]
    return patterns
