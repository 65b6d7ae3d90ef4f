"""Bin packing by bin completion (Korf, 2002) for a bounded group of items within a single task.

The search fills one bin at a time, starting with the largest remaining item, and only tries undominated
completions. Improving on the incumbent solution puts an upper bound on total wasted capacity, so
branches that exceed it are pruned. Best-fit decreasing provides the initial incumbent.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Packing = list[list[int]]


def pack_items(sizes: Sequence[int], capacity: int, max_steps: int) -> Packing:
    """Return the item indices in each bin. The bin count is optimal unless the search reaches ``max_steps``."""
    if not all(1 <= size <= capacity for size in sizes):
        raise ValueError(f"sizes must be between 1 and {capacity}")
    best_packing = _BinCompletionSearch(sizes, capacity, max_steps).improve(
        pack_best_fit_decreasing(sizes, capacity)
    )
    indices_by_size = defaultdict(list)
    for index in reversed(range(len(sizes))):
        indices_by_size[sizes[index]].append(index)
    return [
        [indices_by_size[size].pop() for size in bin_items]
        for bin_items in best_packing
    ]


def pack_best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Packing:
    """Assign each item, largest first, to the tightest-fitting bin and return the item sizes in each bin."""
    bins: Packing = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            residual_capacity, bin_index = open_bins.pop(best_fit_index)
        else:
            residual_capacity, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if residual_capacity > size:
            insort(open_bins, (residual_capacity - size, bin_index))
    return bins


def compute_bin_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Lower-bound the bin count using residual capacity that small items cannot fill (Martello and Toth, 1990)."""
    sorted_sizes = np.sort(np.asarray(sizes, np.int64))
    residual_capacities = capacity - sorted_sizes[2 * sorted_sizes > capacity][::-1]
    fitting_size_totals = np.concatenate([[0], np.cumsum(sorted_sizes)])[
        np.searchsorted(sorted_sizes, residual_capacities, "right")
    ]
    waste = np.max(np.cumsum(residual_capacities) - fitting_size_totals, initial=0)
    return int(-(-(sorted_sizes.sum() + waste) // capacity))


class _BinCompletionSearch:
    """Depth-first branch and bound. A completion's items are removed from ``stock`` while its generator is suspended."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.total = sum(sizes)
        self.fewest = compute_bin_lower_bound(sizes, capacity)
        self.steps_left = max_steps
        self.stock = Counter(sizes)
        # Bitmask of available sizes: bit s is set while an unpacked item of size s remains.
        self.in_stock = sum(1 << size for size in self.stock)
        self.best: Packing = []

    def improve(self, incumbent: Packing) -> Packing:
        self.best = incumbent
        bins: Packing = []
        branches = [self._completions(wasted=0)]
        while branches and len(self.best) > self.fewest and self.steps_left > 0:
            del bins[len(branches) - 1 :]
            completion, wasted = next(branches[-1], (None, 0))
            if completion is None:
                branches.pop()
                continue
            bins.append(completion)
            if self.in_stock:
                branches.append(self._completions(wasted))
            elif len(bins) < len(self.best):
                self.best = list(bins)
        return self.best

    def _completions(self, wasted: int) -> Iterator[tuple[list[int], int]]:
        """Yield undominated completions containing the largest item, fullest first, with their cumulative waste."""
        largest_size = self._largest_up_to(self.capacity)
        residual_capacity = self.capacity - largest_size
        self._restock(largest_size, -1)
        for waste in range(residual_capacity + 1):
            if wasted + waste > (len(self.best) - 1) * self.capacity - self.total:
                break
            for subset in self._subsets(residual_capacity - waste, largest_size):
                if not self._is_dominated(subset, waste):
                    yield [largest_size, *subset], wasted + waste
        self._restock(largest_size, 1)

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield multisets of sizes up to ``max_size`` that sum to exactly ``target_sum``, largest sizes first."""
        if target_sum == 0:
            yield []
            return
        size = self._largest_up_to(min(target_sum, max_size))
        while size > 0 and self.steps_left > 0:
            for count in range(min(self.stock[size], target_sum // size), 0, -1):
                self.steps_left -= 1
                self._restock(size, -count)
                for subset in self._subsets(target_sum - count * size, size - 1):
                    yield [size] * count + subset
                self._restock(size, count)
            size = self._largest_up_to(size - 1)

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace smaller items without increasing waste."""
        seen_sizes, subset_sums = set(), set()
        for size in completion:
            subset_sums |= {
                size + partial_sum for partial_sum in seen_sizes | subset_sums
            }
            seen_sizes.add(size)
        return any(
            self._largest_up_to(size + waste) > size for size in seen_sizes | {0}
        ) or any(
            self._largest_up_to(subset_sum + waste) >= subset_sum
            for subset_sum in subset_sums
        )

    def _largest_up_to(self, max_size: int) -> int:
        return (self.in_stock & ((2 << max_size) - 1)).bit_length() - 1

    def _restock(self, size: int, delta: int) -> None:
        previous_count = self.stock[size]
        self.stock[size] = previous_count + delta
        if previous_count == 0 or previous_count + delta == 0:
            self.in_stock ^= 1 << size
