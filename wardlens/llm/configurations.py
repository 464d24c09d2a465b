"""Solves the bin-packing configuration LP for a length histogram and rounds the solution.

A configuration is a multiset of piece lengths that fits in one window. The linear program (Gilmore
and Gomory, 1961) minimizes the number of windows needed to cover the histogram, allowing fractional
use of configurations. It is solved by multiplicative weights, following Garg and Könemann (1998):
each length has a price, a knapsack solver finds the highest-priced configuration, a small amount of
it is added to the solution, and the prices of its lengths are reduced. Runtime depends on the
window size, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Target number of solver steps. Fewer distinct lengths give smaller steps, down to MIN_STEP_SIZE.
RELAXATION_STEPS = 8_000
MIN_STEP_SIZE = 1 / 400
# The solution is rounded to whole windows, so no step needs to cover less than this fraction of a piece.
MIN_STEP_USES = 0.5
# Number of lengths added to the knapsack between bound checks.
LENGTHS_AT_ONCE = 8

_GOLDEN_RATIO = (1 + 5**0.5) / 2

# The (length, piece count) pairs in a window, in descending order of length.
Configuration = tuple[tuple[int, int], ...]


class RelaxedSolution(NamedTuple):
    """Fractional ``uses`` of each configuration and a lower bound on the number of windows."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_configurations(histogram: np.ndarray) -> dict[Configuration, int]:
    """Return the number of windows per configuration, using every piece exactly once.

    ``histogram[n]`` is the number of pieces of length ``n``. The last index is the window size.
    """
    return round_fractional_solution(solve_relaxation(histogram).uses, histogram)


def solve_relaxation(histogram: np.ndarray) -> RelaxedSolution:
    """Solve the LP relaxation, covering the histogram exactly with fractional configurations.

    Each step either covers a fixed fraction of the demand for its configuration's bottleneck length
    or exhausts a length, so there are at most ``RELAXATION_STEPS`` steps plus one per length. Any
    price vector divided by the maximum configuration price is dual feasible and gives a lower bound.
    """
    demand = np.asarray(histogram, float)
    lengths = np.arange(len(demand))
    max_counts = np.minimum(histogram, lengths[-1] // lengths.clip(1))
    step_size = np.clip(np.count_nonzero(demand) / RELAXATION_STEPS, MIN_STEP_SIZE, 1)
    step_demand = np.maximum(step_size * demand, MIN_STEP_USES)
    prices = lengths / lengths[-1] * (demand > 0)
    remaining = demand.copy()
    uses = Counter()
    lower_bound = (demand * lengths).sum() / lengths[-1]
    while prices.any():
        prices /= prices.max()
        configuration, max_price = find_max_price_configuration(
            prices, max_counts, step_size / 2
        )
        lower_bound = max(lower_bound, (prices * demand).sum() / max_price)
        used_lengths, counts = np.array(configuration).T
        amount = (
            np.minimum(step_demand[used_lengths], remaining[used_lengths]) / counts
        ).min()
        uses[configuration] += amount
        remaining[used_lengths] -= amount * counts
        prices[used_lengths] *= np.exp(
            -amount * counts / demand[used_lengths] / np.sqrt(step_size)
        )
        prices[
            used_lengths[remaining[used_lengths] <= 1e-12 * demand[used_lengths]]
        ] = 0
    return RelaxedSolution(uses, lower_bound)


def find_max_price_configuration(
    prices: np.ndarray, max_counts: np.ndarray, tolerance: float = 0.0
) -> tuple[Configuration, float]:
    """Return the highest-priced configuration and an upper bound on any configuration's price.

    The configuration has at most ``max_counts[n]`` pieces of length ``n``. The search stops early
    once a completely full window is known to be within ``tolerance`` of the optimum.

    Dynamic programming finds the best price for each exact size using short pieces (up to half the
    window), in descending order of price per token. At most one long piece fits in a window, so it
    is chosen separately and combined with a set of short pieces.
    """
    window_size = len(prices) - 1
    # A length is dominated if a shorter one has a higher price and its count limit is never binding.
    dominating_prices = np.maximum.accumulate(
        prices * ((max_counts + 1) * np.arange(window_size + 1) > window_size)
    )
    candidates = np.flatnonzero(
        (max_counts > 0)
        & (prices > 0)
        & (prices >= (1 - tolerance) * dominating_prices)
    )
    short_lengths, long_lengths = np.split(
        candidates, [np.searchsorted(candidates, window_size // 2, "right")]
    )
    short_lengths = short_lengths[np.argsort(short_lengths / prices[short_lengths])]

    # Indexed by the total size of the short pieces: the price of the long piece that fills the rest
    # of the window exactly, and the price of the best long piece that fits.
    exact_fit = np.full(window_size + 1, -np.inf)
    exact_fit[window_size], exact_fit[window_size - long_lengths] = (
        0,
        prices[long_lengths],
    )
    any_fit = np.maximum.accumulate(exact_fit[::-1])[::-1]

    # Lagrangian bound: price the window at a per-token rate, then add each piece's surplus over it.
    critical_length = short_lengths[
        np.cumsum(short_lengths * max_counts[short_lengths]) > window_size
    ][:1]
    token_rate = (prices[critical_length] / critical_length).sum()
    surplus = prices - token_rate * np.arange(window_size + 1)
    upper_bound = token_rate * window_size + surplus[long_lengths].max(initial=0)
    upper_bound += (surplus[short_lengths].clip(0) * max_counts[short_lengths]).sum()

    # Jitter the order of lengths with similar density, since varied lengths fill a window sooner.
    short_lengths = short_lengths[
        np.argsort(
            short_lengths
            / prices[short_lengths]
            * (1 + tolerance * (short_lengths * _GOLDEN_RATIO % 1))
        )
    ]
    best_prices = np.append(0, np.full(window_size, -np.inf))
    bundles = []
    while (
        len(short_lengths)
        and (best_prices + exact_fit).max() < (1 - tolerance) * upper_bound
    ):
        batch, short_lengths = np.split(short_lengths, [LENGTHS_AT_ONCE])
        for length in batch.tolist():
            bundles += _update_knapsack(
                best_prices, length, prices[length], int(max_counts[length])
            )
        short_lengths = short_lengths[
            upper_bound + surplus[short_lengths] >= (best_prices + any_fit).max()
        ]
    if not len(short_lengths):
        upper_bound = (best_prices + any_fit).max()

    is_full = (best_prices + exact_fit).max() >= (1 - tolerance) * upper_bound
    size = int((best_prices + (exact_fit if is_full else any_fit)).argmax())
    long_length = window_size - size - int(exact_fit[size:].argmax()) * (not is_full)
    selected = Counter({long_length: 1} if long_length else {})
    for length, count, improved in reversed(bundles):
        if size >= count * length and improved[size - count * length]:
            selected[length] += count
            size -= count * length
    return _to_configuration(selected), upper_bound


def _update_knapsack(
    best_prices: np.ndarray, length: int, price: float, max_count: int
) -> Iterator[tuple]:
    """Update ``best_prices`` in place with bundles of 1, 2, 4, ... pieces (binary splitting).

    Yields each bundle's length, count and improvement mask for backtracking.
    """
    count = 1
    while count := min(count, max_count):
        size = count * length
        with_bundle = best_prices[:-size] + count * price
        yield length, count, with_bundle > best_prices[size:]
        np.maximum(best_prices[size:], with_bundle, out=best_prices[size:])
        max_count, count = max_count - count, 2 * count


def round_fractional_solution(
    uses: dict[Configuration, float], histogram: np.ndarray
) -> dict[Configuration, int]:
    """Round fractional uses to integer window counts that cover every piece exactly once.

    All uses are first rounded down. Full configurations are then rounded up, largest remainder
    first, while their pieces are available. Remaining pieces are placed by best-fit decreasing.
    """
    remaining = np.array(histogram, np.int64)
    window_size = len(histogram) - 1
    plan = Counter()

    def allocate_windows(configuration: Configuration, requested: int) -> None:
        num_windows = min(
            requested,
            *(int(remaining[length]) // count for length, count in configuration),
        )
        plan[configuration] += num_windows
        for length, count in configuration:
            remaining[length] -= num_windows * count

    for configuration, amount in uses.items():
        allocate_windows(configuration, int(amount + 1e-9))
    for configuration in sorted(uses, key=lambda config: plan[config] - uses[config]):
        if count_configuration_tokens(configuration) == window_size:
            allocate_windows(configuration, 1)
    return _add_remaining_best_fit(+plan, remaining)


def count_configuration_tokens(configuration: Configuration) -> int:
    """Return the total number of tokens in a configuration."""
    return sum(length * count for length, count in configuration)


def _to_configuration(counts: Counter) -> Configuration:
    return tuple(sorted(counts.items(), reverse=True))


def _add_remaining_best_fit(plan: Counter, remaining: np.ndarray) -> Counter:
    """Add the ``remaining`` pieces to the plan by best fit, updating identical windows in bulk."""
    window_size = len(remaining) - 1
    configs_by_gap = defaultdict(Counter)
    has_gap = np.zeros(window_size + 1, bool)

    def update_window_count(configuration: Configuration, delta: int) -> None:
        gap = window_size - count_configuration_tokens(configuration)
        configs_by_gap[gap][configuration] += delta
        if not configs_by_gap[gap][configuration]:
            del configs_by_gap[gap][configuration]
        has_gap[gap] = bool(configs_by_gap[gap])

    for configuration, num_windows in [*plan.items(), ((), int(remaining.sum()))]:
        update_window_count(configuration, num_windows)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        unplaced = int(remaining[length])
        while unplaced:
            gap = length + int(has_gap[length:].argmax())
            best_config, available = next(iter(configs_by_gap[gap].items()))
            count = min(gap // length, unplaced)
            num_windows = min(available, unplaced // count)
            update_window_count(best_config, -num_windows)
            update_window_count(
                _to_configuration(
                    Counter(dict(best_config)) + Counter({length: count})
                ),
                num_windows,
            )
            unplaced -= num_windows * count
    return Counter(
        {c: n for configs in configs_by_gap.values() for c, n in configs.items() if c}
    )
