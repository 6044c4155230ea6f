"""NumPy helpers for ragged arrays, stored as flat values plus the start offset of each group."""

from __future__ import annotations

import numpy as np


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums, with the total as the last element."""
    sums = np.empty(len(values) + 1, dtype)
    sums[0] = 0
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of integers or booleans. Empty groups sum to 0."""
    return np.diff(prefix_sums(values)[offsets])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = prefix_sums(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any window `[start, start + width)`."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(size)


def find_sorted(sorted_hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target hash in `sorted_hashes`, or -1 if it is not found."""
    positions = np.full(len(targets), -1)
    # Most lookups miss, so prefilter with a bitmap of the low bits, which is faster than searching.
    bitmask = np.uint64((16 << len(sorted_hashes).bit_length()) - 1)
    bitmap = np.zeros(int(bitmask) + 1, bool)
    bitmap[(sorted_hashes & bitmask).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(targets & bitmask).view(np.int64)])
    indices = np.searchsorted(sorted_hashes, targets[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    positions[candidates] = np.where(
        sorted_hashes[indices] == targets[candidates], indices, -1
    )
    return positions
