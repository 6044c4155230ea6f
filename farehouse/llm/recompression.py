"""Recompression: repeatedly replace runs and pairs of symbols with new symbols.

A new symbol is identified by a hash of its parts, which also determines whether it is the left or
right side of a pair. All tasks therefore derive the same symbols without sharing a dictionary.

Each symbol tracks its context: the range of words it depends on. The same context always produces
the same symbol. A symbol is interior to a window if the window contains its entire context, so
identical windows have identical interior symbols regardless of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from farehouse.llm.hashing import RollingHasher, mix64

ROUNDS = 4

# An anchor's top bits store its symbol's word count, capped at this value. Longer symbols are rare
# enough, and ranking them by hash alone lets more windows share an anchor.
_LONG_ENOUGH = 4
_LENGTH_BITS = 3


@dataclass(frozen=True)
class _Level:
    """The symbol sequence at one compression level.

    Symbol `i` has hash `names[i]`, spans words `edges[i]:edges[i + 1]` and has context
    `lows[i]:highs[i]`.
    """

    names: np.ndarray
    edges: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def consulting(self, extend_left: np.ndarray, extend_right: np.ndarray) -> _Level:
        """Extend the contexts of the flagged symbols to include their neighbours' contexts."""
        lows, highs = self.lows.copy(), self.highs.copy()
        for mask, current, neighbour in (
            (extend_left, slice(1, None), slice(None, -1)),
            (extend_right, slice(None, -1), slice(1, None)),
        ):
            lows[current] -= mask[current] * np.maximum(
                lows[current] - self.lows[neighbour], 0
            )
            highs[current] += mask[current] * np.maximum(
                self.highs[neighbour] - highs[current], 0
            )
        # Extend past the input bounds too, since another occurrence may have a neighbour there.
        lows[0] -= extend_left[0]
        highs[-1] += extend_right[-1]
        return _Level(self.names, self.edges, lows, highs)

    def merging(self, merge_with_previous: np.ndarray) -> tuple[_Level, np.ndarray]:
        """Merge the flagged symbols and return the next level with its new symbols' indices."""
        bounds = np.flatnonzero(np.concatenate([[True], ~merge_with_previous, [True]]))
        group_starts = bounds[:-1]
        group_sizes = np.diff(bounds)
        hashes = self.names[group_starts]
        lows = self.lows[group_starts]
        highs = self.highs[group_starts]
        source_idx = np.flatnonzero(merge_with_previous) + 1
        target_idx = source_idx - np.arange(1, len(source_idx) + 1)
        np.minimum.at(lows, target_idx, self.lows[source_idx])
        np.maximum.at(highs, target_idx, self.highs[source_idx])
        new_idx = np.flatnonzero(group_sizes > 1)
        partial_hashes = mix64(hashes[new_idx] + group_sizes[new_idx].astype(np.uint64))
        hashes[new_idx] = mix64(partial_hashes + self.names[bounds[new_idx + 1] - 1])
        return _Level(hashes, self.edges[bounds], lows, highs), new_idx


def _compress_runs(level: _Level, words: np.ndarray) -> tuple[_Level, np.ndarray]:
    starts, ends = level.edges[:-1], level.edges[1:]
    lows = np.minimum(level.lows, starts - 1)
    highs = np.maximum(level.highs, ends + 1)
    # One extra word of context on each side is usually enough to show that the neighbour differs.
    first_words = words.take(starts)
    last_words = words.take(ends - 1)
    level = _Level(level.names, level.edges, lows, highs).consulting(
        np.append(False, last_words[1:] == last_words[:-1]),
        np.append(first_words[1:] == first_words[:-1], False),
    )
    return level.merging(level.names[1:] == level.names[:-1])


def _compress_pairs(level: _Level, side_bit: int) -> tuple[_Level, np.ndarray]:
    is_left = level.names & np.uint64(1 << side_bit) != 0
    return level.consulting(~is_left, is_left).merging(is_left[:-1] & ~is_left[1:])


def _iter_new_symbols(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashes, word counts and context bounds of the symbols created at each step."""
    edges = np.arange(len(words) + 1, dtype=np.int32)
    level = _Level(words, edges, edges[:-1], edges[1:])
    for step in range(2 * ROUNDS):
        level, new_idx = (
            _compress_pairs(level, step) if step % 2 else _compress_runs(level, words)
        )
        lengths = level.edges[new_idx + 1] - level.edges[new_idx]
        yield level.names[new_idx], lengths, level.lows[new_idx], level.highs[new_idx]


def _max_covering_value(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if none covers it."""
    # Cover each range with two power-of-two blocks, then propagate maxima down to smaller blocks.
    powers = np.frexp(ends - starts)[1] - 1
    maxima = np.zeros(size, np.uint64)
    for power in range(powers.max(initial=0), -1, -1):
        block_size = 1 << power
        range_idx = np.flatnonzero(powers == power)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[range_idx], values[range_idx])
        np.maximum.at(maxima, ends[range_idx] - block_size, values[range_idx])
    return maxima


def anchor_windows(
    words: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of the `width`-word window at each position in `starts`.

    The anchor identifies the window's highest-ranked interior symbol and its context. Identical
    windows always share an anchor, as do most adjacent windows. A window with no interior symbol,
    such as one inside a long run, derives its anchor from its own hash.
    """
    hasher = RollingHasher(words)
    window_hashes = hasher.between(starts, starts + width)
    if not len(starts):
        return window_hashes, window_hashes
    symbol_hashes, lengths, lows, highs = map(
        np.concatenate, zip(*_iter_new_symbols(words))
    )
    valid_idx = np.flatnonzero(
        (lows >= 0) & (highs <= len(words)) & (highs - lows <= width)
    )
    lows = lows[valid_idx].astype(np.intp)
    highs = highs[valid_idx].astype(np.intp)
    ranks = (symbol_hashes[valid_idx] ^ hasher.between(lows, highs)) >> np.uint64(
        _LENGTH_BITS
    )
    ranks |= lengths[valid_idx].clip(max=_LONG_ENOUGH).astype(np.uint64) << np.uint64(
        64 - _LENGTH_BITS
    )
    anchors = _max_covering_value(
        ranks, (highs - width).clip(min=0), lows + 1, len(words)
    )[starts]
    return (
        np.where(anchors > 0, anchors, window_hashes >> np.uint64(_LENGTH_BITS)),
        window_hashes,
    )
