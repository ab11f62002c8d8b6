"""Bin packing for a bounded list of lengths: best-fit decreasing, refined by swap-based local search."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in. Equal lengths keep their input order."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_space, space_mask = defaultdict(list), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        # Bit r of `space_mask` is set if some bin has a remaining capacity of exactly r.
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing by local search over the non-full bins. Bins are renumbered from 0 and none are added.

    Each step swaps zero, one or two items of a bin for one item of another, and must increase the sum of squared
    bin loads. This shifts load from lighter bins to heavier ones until the lighter bins are empty. The search stops
    when no improving swap remains.
    """
    search = _SwapLocalSearch(lengths, bins, capacity)
    while search.sweep():
        pass
    return np.unique(search.bins, return_inverse=True)[1]


class _SwapLocalSearch:
    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths = lengths
        self.bins = bins.copy()
        self.capacity = capacity
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        self.loose = np.flatnonzero(self.fills[bins] < capacity)

    def sweep(self) -> bool:
        """Apply improving swaps to each bin, least loaded first. Return whether any swap was made."""
        improved = False
        for bin_id in np.argsort(self.fills, kind="stable").tolist():
            while 0 < self.fills[bin_id] < self.capacity and self._make_best_trade(
                bin_id
            ):
                improved = True
        return improved

    def _make_best_trade(self, bin_id: int) -> bool:
        item_bins = self.bins[self.loose]
        subsets = self._offers(self.loose[item_bins == bin_id])
        candidates = self.loose[item_bins != bin_id]
        if not len(candidates):
            return False
        totals = np.array(sorted(subsets))
        lengths = self.lengths[candidates]
        other_loads = self.fills[self.bins[candidates]]
        load = self.fills[bin_id]

        # The gain is convex in the load change, so only the smallest and largest feasible subsets can be optimal.
        lower = lengths - (self.capacity - load)
        upper = lengths + (self.capacity - other_loads)
        extremes = np.stack(
            [
                np.searchsorted(totals, lower),
                np.searchsorted(totals, upper, side="right") - 1,
            ]
        )
        outgoing_totals = totals[np.minimum(extremes, len(totals) - 1)]
        load_deltas = lengths - outgoing_totals
        gains = np.where(
            extremes[0] <= extremes[1],
            load_deltas * (load - other_loads + load_deltas),
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 0:
            return False

        item = candidates[best[1]]
        other_bin_id = self.bins[item]
        self.bins[item], self.bins[list(subsets[outgoing_totals[best]])] = (
            bin_id,
            other_bin_id,
        )
        self.fills[bin_id] += load_deltas[best]
        self.fills[other_bin_id] -= load_deltas[best]
        self.loose = self.loose[self.fills[self.bins[self.loose]] < self.capacity]
        return True

    def _offers(self, items: np.ndarray) -> dict[int, tuple[int, ...]]:
        """Map each achievable total length to a subset of at most two of a bin's items."""
        by_length = defaultdict(list)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            by_length[length].append(item)
        item_lengths = {
            item: length for length, group in by_length.items() for item in group[:2]
        }
        subsets = (
            subset for size in (2, 1, 0) for subset in combinations(item_lengths, size)
        )
        return {
            sum(item_lengths[item] for item in subset): subset for subset in subsets
        }
