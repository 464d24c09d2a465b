"""Computes sort keys for vectors using random projections and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

NUM_AXES = 15
BITS_PER_AXIS = 4


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates, up to 63 bits in total.

    This is a vectorized version of the transform in Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = np.array(coordinates.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = low_bits_mask * (axis >> level & 1)
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= invert_mask | swap_mask
    gray_code = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = gray_code << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


@dataclass(frozen=True)
class HilbertCurve:
    """A projection of unit vectors into the unit cube, with a grid offset given by ``shift``."""

    projection: np.ndarray
    shift: np.ndarray

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on this curve."""
        coordinates = (unit_vectors @ self.projection + self.shift) * (
            1 << BITS_PER_AXIS
        )
        return hilbert_keys(
            coordinates.clip(0, (1 << BITS_PER_AXIS) - 1), BITS_PER_AXIS
        )


def fit_curves(
    unit_vectors: np.ndarray, num_curves: int, seed: int
) -> list[HilbertCurve]:
    """Fit curves whose cubes are centred on a sample of vectors and six standard deviations wide.

    Each curve has its own random axes and is shifted along them by up to half a standard deviation,
    so neighbours separated by a cell boundary on one curve are likely to stay close on another.
    """
    rng = np.random.default_rng(seed)
    curves = []
    for _ in range(num_curves):
        axes, _ = np.linalg.qr(rng.normal(size=(unit_vectors.shape[1], NUM_AXES)))
        projection = axes / (6 * (unit_vectors @ axes).std(axis=0).max() + 1e-9)
        centre_offset = 0.5 - unit_vectors.mean(axis=0) @ projection
        curves.append(
            HilbertCurve(
                projection, centre_offset + rng.uniform(-1, 1, len(centre_offset)) / 12
            )
        )
    return curves
