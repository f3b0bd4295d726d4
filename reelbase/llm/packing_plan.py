"""Plan sequence packing from a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The cost depends on the number of lengths, not on the size of the corpus.
"""

from collections.abc import Iterator

import numpy as np

Combination = tuple[int, ...]


def plan_sequences(histogram: np.ndarray, depth: int) -> list[tuple[Combination, int]]:
    """Return (length combination, repeat count) pairs that use every piece exactly once.

    ``histogram[n]`` counts the pieces of length ``n``; its last index is the sequence capacity.
    Repeat counts for all exact fills of up to ``depth`` pieces are fitted to the histogram and
    rounded. The remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = []

    def add_to_plan(combination: Combination, max_repeats: int) -> None:
        lengths, required_counts = np.unique(combination, return_counts=True)
        repeats = min(max_repeats, int((remaining[lengths] // required_counts).min()))
        if repeats:
            remaining[lengths] -= required_counts * repeats
            plan.append((combination, repeats))

    fills = list(generate_exact_fills(capacity, depth, capacity))
    fitted_counts = fit_repeat_counts(fills, histogram)
    for index in np.argsort(-fitted_counts, kind="stable")[
        : np.count_nonzero(fitted_counts)
    ]:
        add_to_plan(fills[index], round(fitted_counts[index]))
    while remaining.any():
        add_to_plan(_fill_longest_first(remaining, capacity), int(remaining.max()))
    return plan


def generate_exact_fills(
    capacity: int, depth: int, max_length: int
) -> Iterator[Combination]:
    """Yield all non-increasing tuples of up to ``depth`` lengths that sum to ``capacity``.

    No length exceeds ``max_length``.
    """
    if capacity == 0:
        yield ()
    elif depth:
        for first in range(min(capacity, max_length), (capacity - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in generate_exact_fills(capacity - first, depth - 1, first)
            )


def fit_repeat_counts(fills: list[Combination], histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each fill to the histogram by non-negative least squares (NNLS).

    The Lawson-Hanson active-set method selects no more combinations than there are lengths, so
    rounding the counts introduces little error.
    """
    depth = max(map(len, fills))
    padded_fills = np.array([(*fill, *[0] * (depth - len(fill))) for fill in fills])
    target = histogram[1:].astype(float)

    def build_packing_matrix(fill_indices: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(histogram), len(fill_indices)))
        np.add.at(
            counts,
            (padded_fills[fill_indices], np.arange(len(fill_indices))[:, None]),
            1,
        )
        return counts[1:]

    active, repeats = np.zeros(0, int), np.zeros(0)
    # The standard iteration limit guards against cycling caused by rounding errors.
    for _ in range(3 * len(fills)):
        gains = np.append(0, target - build_packing_matrix(active) @ repeats)[
            padded_fills
        ].sum(axis=1)
        gains[active] = 0
        if gains.max() <= 1e-6 * target.max():
            break
        active = np.append(active, gains.argmax())
        repeats = np.append(repeats, 0)
        while True:
            matrix = build_packing_matrix(active)
            solution = np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
            negative_indices = np.flatnonzero(solution < 0)
            if not len(negative_indices):
                break
            # Move towards the unconstrained optimum until the first count reaches zero.
            step_sizes = (
                repeats[negative_indices] / (repeats - solution)[negative_indices]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            blocking_index = negative_indices[step_sizes.argmin()]
            active = np.delete(active, blocking_index)
            repeats = np.delete(repeats, blocking_index)
        repeats = solution
    return np.bincount(active, repeats, len(fills))


def _fill_longest_first(remaining: np.ndarray, capacity: int) -> Combination:
    """Greedily fill one sequence by adding the longest remaining piece that fits."""
    combination = []
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = min(int(remaining[length]), capacity // length)
        combination += [length] * count
        capacity -= length * count
    return tuple(combination)
