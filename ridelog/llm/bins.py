"""Bin packing for one bounded shard: best-fit decreasing, then swaps between underfull bins."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable
from itertools import combinations


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        remaining, bin_id = open_bins.pop(pos)
        bins[bin_id].append(length)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins


def improve_by_swaps(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Improve a packing by local search over underfull bins and return the non-empty bins.

    In each exchange, a bin receives one or two items and gives back zero, one or two. An exchange
    is accepted if it increases the sum of squared bin loads, which concentrates the free capacity
    in fewer bins. The search stops at a local optimum, or when the number of bins reaches its
    lower bound.
    """
    index = _SwapIndex(bins, capacity)
    min_bins = -(-sum(index.fills) // capacity)
    improved = True
    while improved and sum(map(bool, index.fills)) > min_bins:
        improved = False
        for receiver in sorted(
            index.bundles, key=index.fills.__getitem__, reverse=True
        ):
            while index.top_up(receiver):
                improved = True
    return [lengths for lengths in index.bins if lengths]


class _SwapIndex:
    """Bins, with the one- and two-item subsets of each underfull bin indexed by total length."""

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins = [list(lengths) for lengths in bins]
        self.fills = [sum(lengths) for lengths in bins]
        self.bundles: dict[int, dict[int, tuple[int, ...]]] = {}
        self._capacity = capacity
        self._sellers: dict[int, list[tuple[int, int]]] = {}
        self._weights: list[int] = []
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def top_up(self, receiver: int) -> bool:
        """Apply the swap that most increases the receiver's load; return whether one was found."""
        if receiver not in self.bundles:
            return False
        load = self.fills[receiver]
        gain, best_swap = 0, None
        for out_weight, outgoing in [(0, ()), *self.bundles[receiver].items()]:
            pos = bisect_right(self._weights, out_weight + self._capacity - load) - 1
            while pos >= 0 and (weight := self._weights[pos]) - out_weight > gain:
                # The sum of squared loads grows iff the receiver ends up fuller than the donor was.
                donor = self._emptiest_seller(
                    weight, load + weight - out_weight, receiver
                )
                if donor is not None:
                    gain = weight - out_weight
                    best_swap = (donor, outgoing, self.bundles[donor][weight])
                pos -= 1
        if best_swap:
            donor, outgoing, incoming = best_swap
            self._trade(receiver, outgoing, incoming)
            self._trade(donor, incoming, outgoing)
        return best_swap is not None

    def _emptiest_seller(
        self, weight: int, load_limit: int, receiver: int
    ) -> int | None:
        donors = self._sellers[weight][:2]
        return next(
            (
                bin_id
                for load, bin_id in donors
                if load < load_limit and bin_id != receiver
            ),
            None,
        )

    def _trade(
        self, bin_id: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        for weight in self.bundles.pop(bin_id):
            donors = self._sellers[weight]
            del donors[bisect_left(donors, (self.fills[bin_id], bin_id))]
            if not donors:
                del self._weights[bisect_left(self._weights, weight)]
        for length in outgoing:
            self.bins[bin_id].remove(length)
        self.bins[bin_id] += incoming
        self.fills[bin_id] += sum(incoming) - sum(outgoing)
        self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        if not 0 < self.fills[bin_id] < self._capacity:
            return
        counts = Counter(self.bins[bin_id])
        equal_pairs = [
            (length, length) for length, count in counts.items() if count > 1
        ]
        subsets = [*combinations(counts, 2), *equal_pairs, *combinations(counts, 1)]
        self.bundles[bin_id] = {sum(subset): subset for subset in subsets}
        for weight in self.bundles[bin_id]:
            donors = self._sellers.setdefault(weight, [])
            if not donors:
                insort(self._weights, weight)
            insort(donors, (self.fills[bin_id], bin_id))
