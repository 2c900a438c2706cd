"""NumPy helpers for runs, ranges and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

# Two odd 64-bit multipliers with well-mixed bits; each gives an independent hash of a window.
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the row count."""
    num_rows = len(columns[0])
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[0] = is_boundary[num_rows] = True
    for column in columns:
        is_boundary[1:num_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def min_per_run(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the minimum of each run, repeated for every element in the run."""
    return np.repeat(np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds))


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def rolling_hash(values: np.ndarray, window_size: int, lane: int = 0) -> np.ndarray:
    """Hash each sliding window to 64 bits. ``lane`` (0 or 1) selects an independent hash."""
    multiplier = _MULTIPLIERS[lane]
    hashes = values.astype(np.uint64)
    hashes *= multiplier
    for step in _doubling_steps(window_size):
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> Iterable[int]:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        yield step
        current_size += step
