"""Gaussian (RBF) kernel between cities and landmarks, computed in tiles without materializing the full matrix."""

from collections.abc import Iterator

import numpy as np

_TILE_ENTRIES = 1 << 21


def gaussian_kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    exponents = left @ (2 * gamma * right.T)
    exponents -= gamma * (left**2).sum(axis=1)[:, None]
    exponents -= gamma * (right**2).sum(axis=1)
    # Clamp the exponent: smaller values are negligible, and arithmetic near underflow is very slow.
    return np.exp(np.maximum(exponents, -100, out=exponents), out=exponents)


def kernel_tiles(
    features: np.ndarray, landmarks: np.ndarray, gamma: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``features`` along with their kernel values against all landmarks."""
    rows_per_tile = max(_TILE_ENTRIES // len(landmarks), 128)
    for row_slice in (
        slice(start, start + rows_per_tile)
        for start in range(0, len(features), rows_per_tile)
    ):
        yield row_slice, gaussian_kernel(features[row_slice], landmarks, gamma)
