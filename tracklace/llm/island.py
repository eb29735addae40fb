"""A single island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* is an array mapping each item to its bin, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

UNASSIGNED = -1

MAX_INJECTED_BINS = 12
MAX_EMPTIED_BINS = 4

# Noise applied to the best-fit decreasing sort order to add diversity, as a fraction of each item's length.
ORDER_NOISE = 0.2


class Island:
    """Evolves a population of packings for items with the given ``lengths``. Deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.fewest_possible = max(
            -(-self.lengths.sum() // capacity),
            np.count_nonzero(2 * self.lengths > capacity),
        )
        self._random = np.random.default_rng(seed)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: the bin count, with ties favouring free capacity concentrated in few bins."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants of it."""
        empty_packing = np.full(len(self.lengths), UNASSIGNED)
        return [
            self._best_fit(empty_packing, ORDER_NOISE if n else 0.0)
            for n in range(size)
        ]

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate ``n_children`` offspring and return the top ``size`` packings, best first.

        Stops early if a packing reaches the lower bound on the bin count.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(n_children):
            ranked = sorted(population)[:size]
            if ranked[0][0] == self.fewest_possible:
                break
            population = {cost: population[cost] for cost in ranked}
            receiver, donor = (
                population[ranked[self._random.integers(len(ranked), size=2).min()]]
                for _ in range(2)
            )
            child = self._best_fit(
                self._mutate(self._cross(receiver, donor)),
                ORDER_NOISE * self._random.random(),
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def _cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins and empty the receiver's bins that overlap them."""
        loads = self._loads(donor)
        candidate_bins = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(
            donor,
            self._random.choice(
                candidate_bins, self._random.integers(MAX_INJECTED_BINS) + 1
            ),
        )
        displaced = np.isin(receiver, receiver[injected])
        return np.where(
            injected,
            donor + receiver.max() + 1,
            np.where(displaced, UNASSIGNED, receiver),
        )

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few randomly chosen bins, weighted by their unused capacity."""
        loads = self._loads(packing)
        waste = np.where(loads > 0, self.capacity - loads + 1, 0)
        emptied = self._random.choice(
            len(loads),
            self._random.integers(MAX_EMPTIED_BINS + 1),
            p=waste / waste.sum(),
        )
        return np.where(np.isin(packing, emptied), UNASSIGNED, packing)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item, roughly longest first, in the fullest bin it fits, or else open a new bin."""
        packing, loads = packing.copy(), self._loads(packing)
        items = np.flatnonzero(packing == UNASSIGNED)
        items = items[
            np.argsort(
                -self.lengths[items] * self._random.normal(1, noise, len(items)),
                kind="stable",
            )
        ]
        free_capacities = self.capacity - loads
        usable_bins = np.flatnonzero(
            (loads > 0)
            & (free_capacities >= self.lengths[items].min(initial=self.capacity))
        )
        open_bins = sorted(
            zip(free_capacities[usable_bins].tolist(), usable_bins.tolist())
        )
        n_bins = len(loads)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_fit_index = bisect_left(open_bins, (length,))
            if best_fit_index < len(open_bins):
                free_capacity, bin_no = open_bins.pop(best_fit_index)
            else:
                free_capacity = self.capacity
                bin_no = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_no
            if free_capacity > length:
                insort(open_bins, (free_capacity - length, bin_no))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED, self.lengths)[1:].astype(np.int64)
