"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the curve for each row of integer coordinates below 2**bits.

    Coordinates are turned into the curve's frame bit by bit, from the highest
    on, then Gray-coded and interleaved. Columns times bits may be 62 at most.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        half = 1 << level
        low = half - 1
        for k in range(dims):
            upper = (x[k] & half) > 0
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[k] ^= swap
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(dims):
            key = key << 1 | (x[k] >> level & 1)
    return key
