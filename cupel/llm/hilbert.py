"""Compute sort keys for vectors using randomly projected and shifted Hilbert curves."""

import numpy as np

_KEY_BITS = 63
# Standard deviations the grid covers on each side of the mean, before the random shift.
_GRID_EXTENT = 4.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the coordinate bits now gives the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class ShiftedHilbertCurves:
    """A set of Hilbert curves, each with its own random projection and random grid shift.

    Nearby vectors separated by a cell boundary on one curve tend to stay close on another.
    ``sample`` is only used to centre and scale the grids; out-of-range vectors are clipped to the
    outermost cells.
    """

    def __init__(
        self, sample: np.ndarray, curves: int, dimensions: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        self._dimensions = min(dimensions, sample.shape[1], _KEY_BITS)
        self._bits = min(_KEY_BITS // self._dimensions, 31)
        shape = sample.shape[1], self._dimensions
        self._axes = np.hstack(
            [np.linalg.qr(rng.normal(size=shape))[0] for _ in range(curves)]
        )
        projected = sample @ self._axes
        self._spread = np.where(projected.std(axis=0) > 0, projected.std(axis=0), 1.0)
        shifts = rng.uniform(-0.5, 0.5, len(self._spread))
        self._centre = projected.mean(axis=0) + shifts * self._spread

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one Hilbert key per curve for each vector."""
        scaled = (vectors @ self._axes - self._centre) / (
            2 * _GRID_EXTENT * self._spread
        ) + 0.5
        cells = np.clip(scaled * 2**self._bits, 0, 2**self._bits - 1)
        keys = hilbert_keys(cells.reshape(-1, self._dimensions), self._bits)
        return keys.reshape(len(vectors), -1)
