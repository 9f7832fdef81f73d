"""One island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A packing is encoded as an array with the bin id of each item.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 8
_BINS_TO_ELIMINATE = 8
_ORDER_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus best fit on perturbed orders."""
        noise = self.random.normal(1, _ORDER_NOISE, (count, len(self.lengths)))
        noise[0] = 1
        unassigned = np.full(len(self.lengths), _UNPLACED)
        return [
            self._best_fit(unassigned, np.argsort(-self.lengths * factor))
            for factor in noise
        ]

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Produce one child per generation and return the best ``size`` packings, best first."""
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            costs = sorted(population)[:size]
            population = {cost: population[cost] for cost in costs}
            rank_a, rank_b, donor = self.random.integers(len(costs), size=3)
            child = self.crossover(
                population[costs[min(rank_a, rank_b)]], population[costs[donor]]
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven bin loads.

        Uneven loads are better because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's fuller bins into the receiver.

        Receiver bins that would duplicate an item are removed. As a mutation, a few more are
        removed at random, weighted by free space. Displaced items are reinserted by best fit.
        """
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        candidate_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_selected = np.zeros(len(donor_loads), np.bool_)
        n_samples = self.random.integers(_MAX_INJECTED_BINS) + 1
        is_selected[self.random.choice(candidate_bins, n_samples)] = True
        is_injected = is_selected[donor]
        is_removed = np.zeros(len(receiver_loads), np.bool_)
        is_removed[receiver[is_injected]] = True
        removal_scores = (self.capacity - receiver_loads) * self.random.random(
            len(receiver_loads)
        )
        is_removed[np.argsort(removal_scores)[-_BINS_TO_ELIMINATE:]] = True
        new_bin_ids = np.cumsum(np.concatenate([~is_removed, is_selected])) - 1
        child = new_bin_ids[
            np.where(is_injected, len(receiver_loads) + donor, receiver)
        ]
        child[is_removed[receiver] & ~is_injected] = _UNPLACED
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(child, displaced[np.argsort(-self.lengths[displaced])])

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap each unplaced item with the shortest placed item whose bin has room for the swap.

        A swap must increase the bin's load, so the remaining items are shorter and easier to place.
        """
        free_space = self.capacity - self._fills(packing)
        placed = np.flatnonzero(packing != _UNPLACED)
        candidates = placed[free_space[packing[placed]] > 0]
        if not len(candidates):
            return
        bins = packing[candidates]
        lengths = self.lengths[candidates]
        for item in np.flatnonzero(packing == _UNPLACED):
            gains = self.lengths[item] - lengths
            gains[gains > free_space[bins]] = 0
            best_idx = gains.argmax()
            if gains[best_idx] > 0:
                packing[item], packing[candidates[best_idx]] = bins[best_idx], _UNPLACED
                candidates[best_idx], lengths[best_idx] = item, self.lengths[item]
                free_space[bins[best_idx]] -= gains[best_idx]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
        free_space = self.capacity - self._fills(packing)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        n_bins, assignments = len(free_space), []
        for length in self.lengths[items].tolist():
            idx = bisect_left(open_bins, (length,))
            if idx < len(open_bins):
                remaining, bin_id = open_bins.pop(idx)
            else:
                remaining = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
            assignments.append(bin_id)
        new_packing = packing.copy()
        new_packing[items] = assignments
        return new_packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.lengths)[1:].astype(np.int64)
