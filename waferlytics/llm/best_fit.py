"""Best-fit-decreasing bin packing, using a segment tree over the bins' remaining capacity."""

import numpy as np

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)


class BinCapacityTree:
    """A segment tree of bins by remaining capacity, with O(log capacity) best-fit lookup.

    Leaf ``r`` stores ``r`` if some bin has exactly that much capacity left, and 0 otherwise. Each
    internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``; return its ID and remaining capacity, or None."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._bins[remaining] else 0
        while node > 1:
            node //= 2
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of size 1 to ``capacity``, returning each item's bin ID and offset in the bin.

    Items are placed in descending order of size, with ties in input order.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins, num_bins = BinCapacityTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - remaining
        if remaining > size:
            open_bins.add(bin_id, remaining - size)
    return bin_ids, offsets
