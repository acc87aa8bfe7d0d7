"""Compute a sequence packing plan from a histogram of piece lengths.

See Krell et al., "Efficient sequence packing without cross-contamination", 2021. Runtime and plan
size depend on the window size, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping

import numpy as np

# Maps a combination of piece lengths (descending) to the number of sequences that use it.
PackingPlan = dict[tuple[int, ...], int]

_MAX_WORKING_SETS = 25
_STEPS_PER_SET = 80


def plan_packing(histogram: Mapping[int, int], window: int) -> PackingPlan:
    """Return a plan that places every piece exactly once. Lengths must be from 1 to `window`."""
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {window}")
    counts = np.zeros(window + 1)
    counts[list(histogram)] = list(histogram.values())
    combinations = enumerate_exact_combinations(counts > 0)
    repeats = solve_repeat_counts(combinations, counts)

    plan, remaining = Counter(), Counter(histogram)
    selected = np.flatnonzero(repeats > 0.5)
    for i in selected[np.argsort(-repeats[selected], kind="stable")]:
        lengths = tuple(int(length) for length in combinations[i] if length)
        _allocate_combination(plan, remaining, lengths, round(repeats[i]))
    _pack_greedily(plan, remaining, window)
    return dict(plan)


def enumerate_exact_combinations(is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three available lengths that fill the window exactly.

    Each row is sorted in descending order and zero-padded.
    """
    window = len(is_present) - 1
    is_usable = np.r_[True, is_present[1:]]
    combinations = [np.zeros((0, 3), np.int64)]
    for first in np.flatnonzero(is_present):
        second = np.arange((window - first + 1) // 2, min(first, window - first) + 1)
        candidates = np.stack(
            [np.full_like(second, first), second, window - first - second], axis=1
        )
        combinations.append(candidates[is_usable[candidates].all(axis=1)])
    return np.concatenate(combinations)


def solve_repeat_counts(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram `counts` by non-negative least squares.

    The solution is sparse, so one working set is solved at a time. Each set contains the active
    combinations plus, for every length, the combination that would reduce the error fastest.
    """
    repeats = np.zeros(len(combinations))
    for _ in range(_MAX_WORKING_SETS):
        active = np.flatnonzero(repeats)
        gains = _compute_residual(combinations[active], repeats[active], counts)[
            combinations
        ].sum(axis=1)
        candidates = np.flatnonzero(gains > 1e-3)
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        _, first_occurrence = np.unique(combinations[candidates], return_index=True)
        working_set = np.union1d(active, candidates[first_occurrence // 3])
        repeats[working_set] = _projected_gradient_descent(
            combinations[working_set], repeats[working_set], counts
        )
    return repeats


def _compute_residual(
    combinations: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    residual = counts - np.bincount(
        combinations.ravel(), repeats.repeat(3), len(counts)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    combinations: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent with a safe step size per combination."""
    occurrences = np.bincount(combinations.ravel(), minlength=len(counts))
    occurrences[0] = 0
    step_size = 1 / occurrences[combinations].sum(axis=1)
    lookahead = repeats
    for iteration in range(_STEPS_PER_SET):
        neg_gradient = _compute_residual(combinations, lookahead, counts)[
            combinations
        ].sum(axis=1)
        previous = repeats
        repeats = np.maximum(lookahead + step_size * neg_gradient, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _allocate_combination(
    plan: Counter, remaining: Counter, lengths: tuple[int, ...], repeats: float
) -> None:
    """Add a combination to the plan up to `repeats` times, limited by the remaining pieces."""
    required = Counter(lengths)
    repeats = min(
        repeats, *(remaining[length] // copies for length, copies in required.items())
    )
    if repeats:
        plan[lengths] += repeats
        remaining.subtract(
            {length: copies * repeats for length, copies in required.items()}
        )


def _pack_greedily(plan: Counter, remaining: Counter, window: int) -> None:
    """Pack the remaining pieces with no depth limit, always adding the longest one that fits."""
    while lengths := sorted(+remaining):
        combination = []
        capacity = window
        index = len(lengths)
        while index := bisect_right(lengths, capacity, hi=index):
            index -= 1
            copies = min(capacity // lengths[index], remaining[lengths[index]])
            combination += [lengths[index]] * copies
            capacity -= lengths[index] * copies
        _allocate_combination(plan, remaining, tuple(combination), float("inf"))
