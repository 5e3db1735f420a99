"""MinHash values and bands over runs of shingle hashes."""

from __future__ import annotations

import math

import numpy as np

from streamtally.llm.words import mix

_random = np.random.default_rng(20260309)
MULTIPLIERS = _random.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2 ** 63, 256, dtype=np.uint64)


def band_shape(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """(bands, hashes in each) for which sets of ``similarity`` share a band with a chance of ``recall``.

    Takes the most hashes in a band, which has the fewest unlike sets
    collide, that need no more than ``most_hashes`` in all.
    """
    shape = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most_hashes:
            shape = bands, rows
    if shape is None:
        raise ValueError(f"{most_hashes} hashes don't reach a recall of {recall} at {similarity}")
    return shape


def minima(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each run of ``hashes``; runs begin at ``starts`` and none is empty."""
    return np.stack([np.minimum.reduceat((hashes + SHIFTS[k]) * MULTIPLIERS[k], starts) for k in range(count)])


def band_keys(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key per run and band; equal keys mean equal MinHash values in the same band."""
    return keys_of_minima(minima(hashes, starts, bands * rows), bands)


def keys_of_minima(values: np.ndarray, bands: int) -> np.ndarray:
    """:func:`band_keys` of MinHash values that are there already."""
    rows = len(values) // bands
    values = values.reshape(bands, rows, -1)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], values.shape[2], axis=1)
    for k in range(rows):
        keys = mix(keys * np.uint64(rows + 1) + values[:, k])
    return keys.T
