"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one bin. The LP chooses how often to use each
configuration to cover the demand for every length with the fewest bins. Its size depends only on
the bin capacity, not on the number of items.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

_EPSILON = 1e-9
# Accept a configuration whose value is within this relative tolerance of the knapsack upper bound.
_PRICING_TOLERANCE = 1e-4
_REPAIRS_BEFORE_REFILL = 8
# Initial prices are slightly convex in length, which reserves short items for gaps that only they can fill.
_LENGTH_PREMIUM = 1.005


class _Knapsack:
    """Unbounded knapsack solver for any capacity. ``prices`` are indexed by length and may only decrease.

    Stale entries in the dynamic programming table therefore remain upper bounds. A search recomputes
    the entries it visits, and the table is rebuilt only when that is not enough.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self._bound = np.zeros(len(prices))
        self._refill(len(prices) - 1)

    def best_filling(self, capacity: int) -> list[int]:
        while True:
            for _ in range(_REPAIRS_BEFORE_REFILL):
                lengths = self._trace(capacity)
                if (
                    self.prices[lengths].sum()
                    >= (1 - _PRICING_TOLERANCE) * self._bound[capacity]
                ):
                    return lengths
            self._refill(capacity)

    def _refill(self, max_capacity: int) -> None:
        for capacity in range(1, max_capacity + 1):
            self._repair(capacity)

    def _repair(self, capacity: int) -> int:
        """Recompute one table entry and return the longest item length that attains its value."""
        values = self.prices[capacity:0:-1] + self._bound[:capacity]
        remaining = int(values.argmax())
        self._bound[capacity] = values[remaining]
        return capacity - remaining

    def _trace(self, capacity: int) -> list[int]:
        lengths = []
        while capacity:
            length = self._repair(capacity)
            capacity -= length
            if self.prices[length]:
                lengths.append(length)
        return lengths


def solve_fractional(
    demand: np.ndarray, num_phases: int = 8, decay: float = 0.01
) -> dict[Configuration, float]:
    """Return the fractional bin count per configuration, given ``demand[n]`` items of length n.

    Uses the multiplicative-weights scheme for concurrent demands (Garg and Könemann, 1998). Each phase
    covers another equal fraction of the demand for every length with the highest-value configurations
    that contain it. A length's price decays exponentially with its coverage, which biases the knapsack
    towards under-covered lengths. The bin capacity is ``len(demand) - 1``.
    """
    capacity = len(demand) - 1
    knapsack = _Knapsack(
        np.where(demand > 0, np.arange(capacity + 1.0) ** _LENGTH_PREMIUM, 0)
    )
    item_counts = demand.tolist()
    coverage = [0.0] * len(demand)
    bin_counts = Counter()
    for phase in range(1, num_phases + 1):
        for length in np.flatnonzero(demand)[::-1].tolist():
            while (deficit := phase / num_phases - coverage[length]) > _EPSILON:
                configuration = tuple(
                    sorted(
                        [length, *knapsack.best_filling(capacity - length)],
                        reverse=True,
                    )
                )
                gains = {
                    item: count / item_counts[item]
                    for item, count in Counter(configuration).items()
                }
                step = min(
                    deficit / gains[length],
                    *((1 - coverage[item]) / gain for item, gain in gains.items()),
                )
                bin_counts[configuration] += step
                for item, gain in gains.items():
                    coverage[item] += step * gain
                    knapsack.prices[item] *= (
                        (1 - decay) ** (step * gain)
                        if 1 - coverage[item] > _EPSILON
                        else 0
                    )
    return bin_counts


def plan_bins(demand: np.ndarray) -> dict[Configuration, int]:
    """Return integer bin counts per configuration that hold exactly ``demand[n]`` items of each length n.

    The fractional solution is rounded down, then remainders of at least 0.5 are rounded up while enough items
    remain. Leftover items, less than one bin per configuration, are packed with best-fit decreasing.
    """
    fractional = solve_fractional(demand)
    floored = [
        (configuration, int(count + _EPSILON))
        for configuration, count in fractional.items()
    ]
    round_ups = [
        (configuration, 1)
        for configuration, count in floored
        if fractional[configuration] - count >= 0.5
    ]
    remaining, plan = demand.copy(), Counter()
    for configuration, rounded in floored + round_ups:
        num_bins = min(
            rounded,
            *(
                int(remaining[length]) // count
                for length, count in Counter(configuration).items()
            ),
        )
        if num_bins:
            plan[configuration] += num_bins
            np.subtract.at(remaining, list(configuration), num_bins)
    return plan + Counter(_pack_best_fit(remaining))


def _pack_best_fit(demand: np.ndarray) -> list[Configuration]:
    capacity, bins = len(demand) - 1, []
    for length in np.repeat(np.arange(capacity + 1), demand)[::-1].tolist():
        best_index = bisect.bisect_left(bins, (length,))
        free_space, configuration = (
            bins.pop(best_index) if best_index < len(bins) else (capacity, ())
        )
        bisect.insort(bins, (free_space - length, (*configuration, length)))
    return [configuration for _, configuration in bins]
