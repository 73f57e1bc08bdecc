"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array of each item's bin id. Genes are whole bins: crossover injects well-filled bins from one
parent, removes the other parent's bins that contain the same items, and reinserts the displaced items by best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 4
_DISSOLVED_BINS = 24
_SWAPS_PER_ITEM = 12
# Relative noise that perturbs the decreasing-length item order when generating the initial population.
_INITIAL_POPULATION_NOISE = 0.03


class Island:
    """Evolves a population of packings of the same items. Results are deterministic for the same arguments."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed % 2**64)
        self._fewest_bins = -(-self._lengths.sum() // capacity)

    def evolve(
        self, packings: Sequence[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return up to `population_size` of the fittest packings, best first.

        Stops early once the bin count reaches its lower bound.
        """
        population = sorted(packings or [self._founder(0)], key=self._unfitness)
        while len(population) < population_size and not self._is_optimal(population[0]):
            insort(
                population,
                self._founder(_INITIAL_POPULATION_NOISE),
                key=self._unfitness,
            )
        for _ in range(num_children):
            if self._is_optimal(population[0]):
                break
            recipient, donor = (
                population[self._random.integers(population_size, size=2).min()]
                for _ in range(2)
            )
            insort(population, self.child(recipient, donor), key=self._unfitness)
            del population[population_size:]
        return population[:population_size]

    def child(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross over two packings, then mutate by removing more of the recipient's bins, favouring emptier ones."""
        fullest_first = np.argsort(
            self._random.random(donor.max() + 1) - self._loads(donor)
        )
        injected = np.isin(donor, fullest_first[:_INJECTED_BINS])
        free_space = self._capacity - self._loads(recipient)
        mutated_bins = np.argsort(
            self._random.exponential(size=len(free_space)) / (free_space + 0.5)
        )[:_DISSOLVED_BINS]
        child = np.where(
            np.isin(recipient, np.append(recipient[injected], mutated_bins)),
            _UNASSIGNED,
            recipient,
        )
        child[injected] = recipient.max() + 1 + donor[injected]
        self._trade_up(child)
        self._fill_exactly(child)
        return self._best_fit(child, self._lengths)

    def _founder(self, noise: float) -> np.ndarray:
        priority = self._lengths * (
            1 + noise * self._random.standard_normal(len(self._lengths))
        )
        return self._best_fit(np.full(len(self._lengths), _UNASSIGNED), priority)

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with shorter assigned ones, so bins get fuller and the rest is easier to pack."""
        free_space = self._capacity - self._loads(packing)
        candidates = np.flatnonzero(
            (packing != _UNASSIGNED) & (free_space[packing] > 0)
        )
        bins = packing[candidates]
        candidate_lengths = self._lengths[candidates]
        for item in np.flatnonzero(packing == _UNASSIGNED):
            for _ in range(_SWAPS_PER_ITEM):
                gains = self._lengths[item] - candidate_lengths
                gains[gains > free_space[bins]] = 0
                if gains.max(initial=0) <= 0:
                    break
                best = gains.argmax()
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                free_space[bins[best]] -= gains[best]
                candidate_lengths[best] += gains[best]
                item, candidates[best] = candidates[best], item

    def _fill_exactly(self, packing: np.ndarray) -> None:
        """Open a new bin for each group of unassigned items that fills it exactly, trying the longest items first."""
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        pending = sorted(zip(self._lengths[unassigned].tolist(), unassigned.tolist()))
        next_bin_id = packing.max() + 1
        while pending:
            length, item = pending.pop()
            if indices := _solve_subset_sum(
                [other_length for other_length, _ in pending], self._capacity - length
            ):
                packing[[item, *(pending.pop(i)[1] for i in reversed(indices))]] = (
                    next_bin_id
                )
                next_bin_id += 1

    def _best_fit(self, packing: np.ndarray, priority: np.ndarray) -> np.ndarray:
        """Pack unassigned items by best fit in descending priority order, then renumber the bins consecutively."""
        loads = self._loads(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        next_bin_id = len(loads)
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        unassigned = unassigned[np.argsort(-priority[unassigned], kind="stable")]
        for item, length in zip(
            unassigned.tolist(), self._lengths[unassigned].tolist()
        ):
            if (best := bisect_left(open_bins, (length, 0))) < len(open_bins):
                free_space, bin_id = open_bins.pop(best)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            packing[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._lengths)[1:].astype(np.int64)

    def _unfitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then more uneven loads, as a near-empty bin is easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() + 1 == self._fewest_bins


def _solve_subset_sum(values: Sequence[int], target: int) -> list[int]:
    """Return the ascending indices of a subset that sums to `target`, preferring later values; empty if none exists."""
    # Bit s of reachable[n] is set if a subset of values[n:] sums to s.
    reachable = [1] * (len(values) + 1)
    mask = (2 << target) - 1
    for i in reversed(range(len(values))):
        reachable[i] = (reachable[i + 1] | reachable[i + 1] << values[i]) & mask
    indices = []
    if reachable[0] >> target:
        for i, value in enumerate(values):
            if not reachable[i + 1] >> target & 1:
                indices.append(i)
                target -= value
    return indices
