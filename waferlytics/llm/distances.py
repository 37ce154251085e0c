"""Exact k-nearest-neighbour search within a block of vectors, batched over queries with BLAS.

A matrix product gives all squared distances at once, but suffers from catastrophic cancellation, so
it is unreliable for ranking. It is only used to prune rows that are too far away even allowing for
rounding error. Distances to the few remaining candidates are computed directly.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_QUERY_BATCH_SIZE = 64


class VectorBlock:
    """A non-empty block of vectors and their ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.ids = ids
        self._vectors = vectors.astype(np.float64)
        # Centring on one of the vectors keeps dot products small for a tightly clustered block.
        self._origin = self._vectors[len(ids) // 2]
        self._moved = self._vectors - self._origin
        self._squares = np.square(self._moved).sum(axis=1)
        self._rounding = 4 * (vectors.shape[1] + 4) * sys.float_info.epsilon

    def closest(
        self, queries: np.ndarray, windows: Sequence[slice], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indexes and distances of the ``k`` nearest rows in each query's window.

        Windows must be non-empty. Rows are sorted by distance, with ties broken by the smaller id.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            centered = queries[batch] - self._origin
            sq_norms = np.square(centered).sum(axis=1)
            dots = centered @ self._moved.T
            for query, window, sq_norm, query_dots in zip(
                queries[batch], windows[batch], sq_norms, dots
            ):
                sq_norm_sums = self._squares[window] + sq_norm
                candidates = window.start + self._contenders(
                    sq_norm_sums, query_dots[window], k
                )
                distances = np.sqrt(
                    np.square(self._vectors[candidates] - query).sum(axis=1)
                )
                top_k = np.lexsort((self.ids[candidates], distances))[:k]
                yield candidates[top_k], distances[top_k]

    def _contenders(
        self, sq_norm_sums: np.ndarray, dots: np.ndarray, k: int
    ) -> np.ndarray:
        approx = sq_norm_sums - 2 * dots
        error_bound = sq_norm_sums * self._rounding + sys.float_info.min
        kth = min(k, len(sq_norm_sums)) - 1
        # Negate the comparison so that rows whose dot product overflowed to NaN are kept.
        return np.flatnonzero(
            ~(approx - error_bound > np.partition(approx + error_bound, kth)[kth])
        )
