"""Plan sequence packing from a histogram of piece lengths.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Its cost depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

_ITERATIONS = 150


def plan_patterns(histogram: np.ndarray) -> Counter[tuple[int, ...]]:
    """Return a repeat count per packing pattern such that every piece gets exactly one slot.

    ``histogram[n]`` counts the pieces of length ``n``, up to the capacity. No piece may be empty.
    """
    patterns = enumerate_full_patterns(histogram)
    plan, residual = _round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    return plan + best_fit_decreasing(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three lengths that fill a sequence exactly.

    Each column of the result is one pattern, padded with zeros.
    """
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(usable)
    short, middle = np.meshgrid(
        lengths[3 * lengths <= capacity], lengths[2 * lengths <= capacity]
    )
    long = capacity - short - middle
    return np.stack([long, middle, short])[
        :, (short <= middle) & (middle <= long) & usable[long]
    ]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each length's squared error is divided by its count, so that rare lengths are fitted as well as
    common ones. The multiplicative updates of Daube-Witherspoon and Muehllehner (1986) reduce that
    error in every iteration, keep the counts non-negative, and avoid building a matrix.
    """
    weights = np.divide(1, histogram, out=np.zeros(len(histogram)), where=histogram > 0)
    target, repeats = np.count_nonzero(patterns, axis=0), np.ones(patterns.shape[1])
    for _ in range(_ITERATIONS):
        usage = (
            sum(np.bincount(lengths, repeats, len(histogram)) for lengths in patterns)
            * weights
        )
        repeats *= target / sum(usage[lengths] for lengths in patterns)
    return repeats


def _round_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter, list[int]]:
    """Return integer repeat counts, capped by the available pieces, and the residual histogram.

    Rounding the cumulative sum preserves the many small fractions that would each round to zero.
    """
    order = np.random.RandomState(0).permutation(len(repeats))
    rounded = np.diff(np.round(np.cumsum(repeats[order])), prepend=0).astype(np.int64)
    selected = zip(
        patterns.T[order][rounded > 0].tolist(), rounded[rounded > 0].tolist()
    )
    plan, residual = Counter(), histogram.tolist()
    for padded, count in sorted(selected, reverse=True):
        pattern = tuple(filter(None, padded))
        count = min(
            count, *(residual[length] // pattern.count(length) for length in pattern)
        )
        plan[pattern] = count
        for length in pattern:
            residual[length] -= count
    return plan, residual


def best_fit_decreasing(histogram: list[int]) -> Counter[tuple[int, ...]]:
    """Pack by best-fit decreasing, batching equal-length pieces and identical sequences."""
    capacity = len(histogram) - 1
    bins_by_space = defaultdict(list, {capacity: [((), sum(histogram))]})
    free_spaces = [capacity]

    def add_bins(free_space: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            bins_by_space[free_space].append((pattern, count))
            insort(free_spaces, free_space)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, count = bins_by_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_bin)
            add_bins(free_space, pattern, count - n_filled)
            add_bins(
                free_space - per_bin * length, pattern + (length,) * per_bin, n_filled
            )
            remaining -= per_bin * n_filled

    plan = Counter()
    for pattern, count in (
        entry for entries in bins_by_space.values() for entry in entries
    ):
        plan[pattern] += count if pattern else 0
    return +plan
