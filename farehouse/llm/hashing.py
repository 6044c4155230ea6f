"""64-bit content hashes for strings and sequences, deterministic across tasks."""

from __future__ import annotations

import numpy as np

from farehouse.llm.arrays import find_sorted, run_offsets, prefix_sums

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class StringHasher:
    """Hashes substrings that begin at the ascending `starts` and end before the next start."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        boundaries = np.concatenate([[0], starts, [len(codes)]])
        lengths = np.diff(boundaries)
        positions = np.arange(len(codes))
        positions -= np.repeat(boundaries[:-1], lengths)
        terms = (mix64(np.arange(lengths.max())) | np.uint64(1))[positions]
        terms *= codes + np.uint32(1)
        self._sums = prefix_sums(terms, np.uint64)
        self._before = self._sums[starts]

    def up_to(self, ends: np.ndarray) -> np.ndarray:
        return mix64(self._sums[ends] - self._before)


class RollingHasher:
    """Computes the rolling hash of any short slice of a hash sequence in constant time."""

    def __init__(self, names: np.ndarray):
        powers = np.full(len(names), _GOLDEN_GAMMA, np.uint64).cumprod()
        self._sums = prefix_sums(names * powers, np.uint64)
        self._shifts = np.full(
            len(names) + 1, pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def _salt_by_group(names: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return names + groups.astype(np.uint64)


def duplicate_mask_by_group(names: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes duplicated within their group, including first occurrences."""
    keys = _salt_by_group(names, groups)
    sorted_keys = np.sort(keys)
    return find_sorted(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys) >= 0


def distinct_indices_by_group(names: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct hash in each group."""
    keys = _salt_by_group(names, groups)
    order = np.argsort(keys)
    return order[run_offsets(keys[order])[:-1]]
