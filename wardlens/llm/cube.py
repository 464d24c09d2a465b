"""Implements the cube method of Deville and Tillé, "Efficient Balanced Sampling" (2004).

Samples are balanced on two totals: the number of units and the sum of their sizes. Both functions
take the inclusion probabilities of a bounded number of units and return updated probabilities.
"""

import numpy as np

LANDING_UNITS = 12


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1, preserving both totals, until at most ``LANDING_UNITS`` remain.

    For any three units, the cross product of their sizes with (1, 1, 1) spans the null space of the
    two constraints. Each triple moves forward or backward along it until it reaches a face of the
    unit cube, with the direction drawn to preserve each unit's expected value. Disjoint triples are
    updated together.
    """
    probabilities = probabilities.astype(float)
    while (
        len(undecided := np.flatnonzero((probabilities > 0) & (probabilities < 1)))
        > LANDING_UNITS
    ):
        num_triples = -(-(len(undecided) - LANDING_UNITS) // 3)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probabilities[triples]
        with np.errstate(divide="ignore"):
            forward_step = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward_step = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        is_forward = (
            rng.random(num_triples) * (forward_step + backward_step) < backward_step
        )
        updated = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )
        probabilities[triples] = np.where(
            np.abs(updated - updated.round()) < 1e-12, updated.round(), updated
        )
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the remaining undecided units by enumerating all outcomes.

    Among outcomes whose unit count is within one of the expected count, keep those closest to the
    expected total size, then sample one in proportion to its probability.
    """
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))
    current = probabilities[undecided]
    outcomes = np.arange(1 << len(current))[:, None] >> np.arange(len(current)) & 1
    outcomes = outcomes[np.abs((outcomes - current).sum(axis=1)) <= 1]
    size_errors = np.abs((outcomes - current) @ sizes[undecided])
    outcomes = outcomes[size_errors <= size_errors.min() + 1e-6]
    log_odds = outcomes @ np.log(current / (1 - current))
    decided = probabilities.copy()
    decided[undecided] = outcomes[np.argmax(log_odds + rng.gumbel(size=len(outcomes)))]
    return decided
