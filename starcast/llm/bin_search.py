"""Bin packing within a single task: best-fit decreasing, followed by a swap-based local search.

The search shifts load from emptier bins to fuller ones. A fuller bin either takes an item from an emptier one, or
makes a one-for-one, two-for-one or one-for-two swap that increases its load. Every move increases the sum of squared
loads, so the search terminates. Bins that become empty are dropped.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

Bin = list[int]
Items = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def _singles_and_pairs(items: Bin) -> list[Items]:
    counts = Counter(items)
    pairs = (
        pair
        for pair in combinations_with_replacement(counts, 2)
        if pair[0] != pair[1] or counts[pair[0]] > 1
    )
    return [*((size,) for size in counts), *pairs]


class _SwapCandidates:
    """Swap candidates from the emptier bins, indexed by item count and total size. Bitmasks track available totals."""

    def __init__(self):
        self._totals = {1: 0, 2: 0}
        self._givers: dict[tuple[int, int], dict[int, Items]] = defaultdict(dict)

    def add(self, bin_id: int, items: Bin) -> None:
        for candidate in _singles_and_pairs(items):
            self._givers[len(candidate), sum(candidate)][bin_id] = candidate
            self._totals[len(candidate)] |= 1 << sum(candidate)

    def withdraw(self, bin_id: int, items: Bin) -> None:
        for candidate in _singles_and_pairs(items):
            donors = self._givers[len(candidate), sum(candidate)]
            if donors.pop(bin_id, None) and not donors:
                self._totals[len(candidate)] ^= 1 << sum(candidate)

    def best_trade(
        self, items: Bin, free_space: int
    ) -> tuple[Items, dict[int, Items]] | None:
        """Return the outgoing items and the candidates by donor bin for the swap that best fills a bin, or None."""
        best_gain, best_swap = 0, None
        for outgoing in [(), *_singles_and_pairs(items)]:
            fit_mask = (2 << (sum(outgoing) + free_space)) - 1
            for n_incoming in (1, 2) if len(outgoing) == 1 else (1,):
                total = (self._totals[n_incoming] & fit_mask).bit_length() - 1
                if total - sum(outgoing) > best_gain:
                    best_gain = total - sum(outgoing)
                    best_swap = (outgoing, self._givers[n_incoming, total])
        return best_swap


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Swap items in place between each underfull bin, fullest first, and emptier ones. Return whether any moved."""
    loads = [sum(items) for items in bins]
    candidates = _SwapCandidates()
    swapped = False
    heap = sorted(
        (-load, bin_id) for bin_id, load in enumerate(loads) if 0 < load < capacity
    )
    for _, bin_id in heap:
        candidates.add(bin_id, bins[bin_id])
    while heap:
        negated_load, receiver = heapq.heappop(heap)
        if -negated_load != loads[receiver]:
            heapq.heappush(heap, (-loads[receiver], receiver))
            continue
        candidates.withdraw(receiver, bins[receiver])
        while swap := candidates.best_trade(bins[receiver], capacity - loads[receiver]):
            outgoing, donors = swap
            donor = min(donors, key=loads.__getitem__)
            incoming = donors[donor]
            candidates.withdraw(donor, bins[donor])
            for source, target, sizes in (donor, receiver, incoming), (
                receiver,
                donor,
                outgoing,
            ):
                for size in sizes:
                    bins[source].remove(size)
                    bins[target].append(size)
                    loads[source], loads[target] = (
                        loads[source] - size,
                        loads[target] + size,
                    )
            candidates.add(donor, bins[donor])
            swapped = True
    return swapped


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Apply swaps until none increases the sum of squared loads, and return the non-empty bins."""
    bins = [list(items) for items in bins]
    while _run_swap_pass(bins, capacity):
        pass
    return [items for items in bins if items]
