"""Locality-preserving sort keys from shifted Hilbert curves over random projections."""

from dataclasses import dataclass

import numpy as np

from waferlytics.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fraction of each grid axis occupied by the data; the rest leaves room for the random shift.
_GRID_FILL_RATIO = 0.8


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as big-endian bytes.

    Follows Skilling, "Programming the Hilbert curve" (2004), for up to 16 bits per axis.
    """
    axes = coordinates.T.astype(np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    carry = np.zeros_like(axes[-1])
    for level in range(bits - 1, 0, -1):
        carry ^= (axes[-1] >> level & 1) * np.uint16((1 << level) - 1)
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint16)[:, None, None]
    key_bits = (
        ((axes ^ carry) >> levels & 1).astype(np.uint8).reshape(-1, len(coordinates))
    )
    return np.packbits(key_bits.T, axis=1)


@dataclass(frozen=True, eq=False)
class ShiftedCurve:
    """A Hilbert ordering defined by an orthogonal projection and a per-axis median, scale and shift."""

    directions: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    shift: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_axes: int, bits: int, rng: np.random.Generator
    ) -> "ShiftedCurve":
        """Draw a random projection and shift, and scale the grid to a sample of the vectors."""
        directions = np.linalg.qr(rng.normal(size=(sample.shape[1], num_axes))).Q
        p10, median, p90 = np.quantile(sample @ directions, [0.1, 0.5, 0.9], axis=0)
        spread = np.where(p90 > p10, (p90 - p10) / 2, 1.0)
        return cls(
            directions,
            median,
            spread,
            rng.uniform(0, 1 - _GRID_FILL_RATIO, len(median)),
            bits,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of key bytes per vector. Scaling by tanh keeps outliers on the grid."""
        scaled = 0.5 + 0.5 * np.tanh(
            (vectors @ self.directions - self.middle) / self.spread
        )
        return hilbert_keys(
            (scaled * _GRID_FILL_RATIO + self.shift) * (1 << self.bits), self.bits
        )
