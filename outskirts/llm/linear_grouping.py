"""Plan bin packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Items are identified only by their rank in descending length order, and identically packed bins are handled as one
range. The plan's size and cost therefore depend on the capacity rather than the number of items.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The LP solver stops once its solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4


class Placement(NamedTuple):
    """An assignment of ``n_items`` items of equal ``length``, starting at ``first_rank``, to consecutive bins.

    Starting at ``first_bin``, each bin holds ``per_bin`` of the items, packed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, large_fraction: float
) -> list[Placement]:
    """Assign every item in a length histogram to a bin. Lengths must be between 1 and ``capacity``.

    Items longer than ``large_fraction`` of the capacity are split into ``n_groups`` groups of equal count and rounded
    up to their group's maximum length. A linear programme chooses how many bins use each configuration of those sizes.
    The actual items then replace the rounded ones, and the remaining items are packed with best-fit decreasing.
    """
    bins = _Bins(histogram, capacity)
    # Exclude items that fill a whole bin: they are trivial to place and would only coarsen the groups.
    n_full = histogram.get(capacity, 0)
    n_large = sum(
        count
        for length, count in histogram.items()
        if large_fraction * capacity < length < capacity
    )
    n_groups = min(n_groups, n_large)
    boundaries = [
        n_full + n_large * group // max(n_groups, 1) for group in range(n_groups + 1)
    ]
    groups: dict[int, range] = {}
    for start, end in pairwise(boundaries):
        size = bins.length_at(start)
        groups[size] = range(groups[size].start if size in groups else start, end)

    pending = list(groups.values())
    if groups:
        for slots, n_bins in _solve_configuration_lp(
            np.array(list(groups)), np.array(list(map(len, pending))), capacity
        ):
            bins.substitute(slots, n_bins, pending)
    for ranks in (
        range(n_full),
        *pending,
        range(n_full + n_large, sum(histogram.values())),
    ):
        bins.best_fit(ranks)
    return bins.placements


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961).

    Uses the revised simplex method to cover the demand with the fewest bins. A knapsack over the dual prices generates
    configurations that would improve the basis. Yields each configuration's slots per size and its integer bin count.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal group counts would make most pivots degenerate, so perturb the demand slightly to break ties.
    solution = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    lower_bound = sizes.astype(float) @ demand / capacity
    while True:
        duals = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, solution.sum() / (candidates @ duals).max())
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        while (candidate_values := candidates @ duals).max() > 1 + _OPTIMALITY_GAP / 2:
            entering = candidates[candidate_values.argmax()]
            direction = inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
            duals = inverse.sum(axis=0)
    for slots, count in zip(basis, solution):
        yield {
            int(group): int(slots[group]) for group in np.flatnonzero(slots)
        }, math.floor(count + 0.01)


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value bin configuration that contains it, as slot counts per size."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    # Each DP entry depends only on capacities at least one item smaller, so a block of entries can be vectorized.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        for group in np.flatnonzero((duals > 0) & (sizes <= capacities[-1])):
            new_value = np.where(
                capacities >= sizes[group],
                value[capacities - sizes[group]] + duals[group],
                0,
            )
            improved = new_value > value[capacities]
            value[capacities[improved]], choice[capacities[improved]] = (
                new_value[improved],
                group,
            )
    slots = np.eye(len(sizes))
    capacities = capacity - sizes
    while (active := np.flatnonzero(choice[capacities] >= 0)).size:
        chosen = choice[capacities[active]]
        slots[active, chosen] += 1
        capacities[active] -= sizes[chosen]
    return slots


class _Bins:
    """Packing state: the placements so far, and ranges of bins indexed by free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._lengths = sorted(histogram, reverse=True)
        self._ends = np.cumsum([histogram[length] for length in self._lengths])
        self._by_room: dict[int, list[range]] = defaultdict(list)
        self._n_bins = 0

    def length_at(self, rank: int) -> int:
        """Return the length of the item at ``rank``."""
        return self._lengths[np.searchsorted(self._ends, rank, "right")]

    def substitute(
        self, slots: Mapping[int, int], n_bins: int, pending: list[range]
    ) -> None:
        """Open up to ``n_bins`` bins and fill each group's slots with its next items, removing them from ``pending``."""
        n_bins = min(
            n_bins, *(len(pending[group]) // count for group, count in slots.items())
        )
        slot_ranks = []
        for group, count in slots.items():
            for _ in range(count):
                slot_ranks.append(pending[group][:n_bins])
                pending[group] = pending[group][n_bins:]
        while slot_ranks[0]:
            bin_ids, space = (
                self._open(min(map(self._n_alike, slot_ranks))),
                self.capacity,
            )
            for ranks in slot_ranks:
                space = self._place(ranks.start, bin_ids, 1, space)
            self._release(bin_ids, space)
            slot_ranks = [ranks[len(bin_ids) :] for ranks in slot_ranks]

    def best_fit(self, ranks: range) -> None:
        """Place each item in the fullest bin that fits it, opening a new bin if none does."""
        while ranks:
            length, count = self.length_at(ranks.start), self._n_alike(ranks)
            space = min(
                (space for space in self._by_room if space >= length),
                default=self.capacity,
            )
            per_bin = min(space // length, count)
            bin_ids = (
                self._open(count // per_bin)
                if space == self.capacity
                else self._take(space, count // per_bin)
            )
            self._release(bin_ids, self._place(ranks.start, bin_ids, per_bin, space))
            ranks = ranks[per_bin * len(bin_ids) :]

    def _n_alike(self, ranks: range) -> int:
        """Count the items in ``ranks`` with the same length as the first."""
        return min(
            len(ranks),
            int(self._ends[np.searchsorted(self._ends, ranks.start, "right")])
            - ranks.start,
        )

    def _place(self, rank: int, bin_ids: range, per_bin: int, space: int) -> int:
        length = self.length_at(rank)
        self.placements.append(
            Placement(
                length,
                rank,
                per_bin * len(bin_ids),
                bin_ids.start,
                per_bin,
                self.capacity - space,
            )
        )
        return space - per_bin * length

    def _open(self, count: int) -> range:
        self._n_bins += count
        return range(self._n_bins - count, self._n_bins)

    def _take(self, space: int, max_bins: int) -> range:
        bin_ids = self._by_room[space].pop()
        self._release(bin_ids[max_bins:], space)
        if not self._by_room[space]:
            del self._by_room[space]
        return bin_ids[:max_bins]

    def _release(self, bin_ids: range, space: int) -> None:
        if bin_ids and space:
            self._by_room[space].append(bin_ids)
