"""Plans how to pack pieces into fixed-size context windows, using only their length histogram.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The runtime
and the size of the plan depend on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_LENGTH_CLASSES = 512


class PackingPattern(NamedTuple):
    """The piece lengths that make up a sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that use each piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``, and its last index is the window size.
    Lengths are rounded up into at most 512 classes, and all combinations of up to three classes
    that fill the window are enumerated. Non-negative least squares then finds the repeat counts
    that best match the histogram. These are rounded, and any remaining pieces are packed greedily,
    with no limit on the number of pieces per sequence.
    """
    remaining = np.array(histogram, np.int64)
    window = len(remaining) - 1
    class_width = -(-window // MAX_LENGTH_CLASSES)
    num_classes = window // class_width
    plan = [_consume_pattern(remaining, [window])] if remaining[window] else []

    combinations = enumerate_combinations(num_classes)
    demand = np.append(
        0,
        remaining[1 : num_classes * class_width + 1]
        .reshape(num_classes, class_width)
        .sum(axis=1),
    )
    repeats = np.rint(solve_repeat_counts(combinations, demand)).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        plan += _expand_to_patterns(
            remaining, combinations[index], int(repeats[index]), class_width
        )
    return [*plan, *_pack_greedily(remaining)]


def enumerate_combinations(capacity: int) -> np.ndarray:
    """Return all non-increasing triples that sum to ``capacity``; 0 marks an unused slot."""
    small, middle = np.triu_indices(capacity // 2 + 1)
    large = capacity - small - middle
    return np.column_stack([large, middle, small])[large >= middle]


def solve_repeat_counts(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Solve for non-negative repeat counts whose class usage best fits ``demand`` (least squares).

    Uses the Lawson-Hanson active-set method. The design matrix has three entries per column and is
    never materialised; the inverse Gram matrix is updated as columns enter and leave the active set.
    """

    def compute_class_usage(
        columns: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        usage = np.bincount(
            combinations[columns].ravel(), np.repeat(coefficients, 3), len(demand)
        )
        usage[0] = 0
        return usage

    large, middle, small = np.ascontiguousarray(combinations.T)
    rhs = (demand[large] + demand[middle] + demand[small]).astype(float)
    active, coefficients, gram_inv = (
        np.zeros(0, np.int64),
        np.zeros(0),
        np.zeros((0, 0)),
    )
    for _ in range(10 * len(demand)):
        residual = demand - compute_class_usage(active, coefficients)
        neg_gradient = residual[large] + residual[middle] + residual[small]
        neg_gradient[active] = 0
        entering = neg_gradient.argmax(keepdims=True)
        column = compute_class_usage(entering, np.ones(1))
        dot_products = column[combinations[active]].sum(axis=1)
        projected = gram_inv @ dot_products
        schur_complement = column @ column - dot_products @ projected
        if neg_gradient.max() <= 1e-7 * demand.max() or schur_complement < 1e-9:
            break
        update_vector = np.append(projected, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active, coefficients = np.append(active, entering), np.append(coefficients, 0)

        while (unconstrained := gram_inv @ rhs[active]).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coefficients[infeasible] / (
                coefficients[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            coefficients = np.delete(
                coefficients + step_sizes.min() * (unconstrained - coefficients),
                leaving,
            ).clip(0)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
            active = np.delete(active, leaving)
        coefficients = unconstrained

    repeats = np.zeros(len(combinations))
    repeats[active] = coefficients
    return repeats


def _consume_pattern(
    remaining: np.ndarray, lengths: list[int], max_repeats: int | None = None
) -> PackingPattern:
    """Repeat a pattern up to ``max_repeats`` times, subtracting its pieces from ``remaining``."""
    length_counts = Counter(lengths)
    feasible_repeats = min(
        int(remaining[length]) // count for length, count in length_counts.items()
    )
    repeats = (
        feasible_repeats if max_repeats is None else min(feasible_repeats, max_repeats)
    )
    for length, count in length_counts.items():
        remaining[length] -= count * repeats
    return PackingPattern(tuple(sorted(lengths, reverse=True)), repeats)


def _expand_to_patterns(
    remaining: np.ndarray, classes: np.ndarray, repeats: int, class_width: int
) -> Iterator[PackingPattern]:
    """Expand length classes to exact lengths, preferring distinct ones, until a class runs out."""
    while repeats:
        lengths = []
        for max_length in (classes[classes > 0] * class_width).tolist():
            candidates = [
                n
                for n in range(max_length, max_length - class_width, -1)
                if remaining[n] > lengths.count(n)
            ]
            if not candidates:
                return
            lengths.append(min(candidates, key=lengths.count))
        pattern = _consume_pattern(remaining, lengths, repeats)
        repeats -= pattern.repeats
        yield pattern


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack longest-first, preferring a piece that fills the window alone or with one more piece.

    Duplicate documents have the same length, so a sequence repeats a length only if no other fits.
    """
    while remaining.any():
        available = remaining.copy()
        free_space = len(remaining) - 1
        lengths = []
        while len(candidates := np.flatnonzero(available[: free_space + 1])):
            if len(unused := np.setdiff1d(candidates, lengths)):
                candidates = unused
            complement_is_distinct = (2 * candidates != free_space) & ~np.isin(
                free_space - candidates, lengths
            )
            fills_window = (candidates == free_space) | (
                complement_is_distinct & (available[free_space - candidates] > 0)
            )
            length = int(
                candidates[fills_window][-1]
                if lengths and fills_window.any()
                else candidates[-1]
            )
            lengths.append(length)
            available[length] -= 1
            free_space -= length
        yield _consume_pattern(remaining, lengths)
