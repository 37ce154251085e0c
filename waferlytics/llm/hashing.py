"""Integer hashes and permutations that are deterministic across processes."""

import numpy as np

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FEISTEL_ROUNDS = 6


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit integers whose output bits appear independent."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    A Feistel network permutes values up to the next power of four and is reapplied until the result
    is in range (cycle walking), so the permutation is never materialised.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indexes, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        round_key = keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_key = splitmix64(round_key)
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        values[pending] = (left << shift) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
