"""Approximate multi-pattern string matching using a q-gram filter and banded alignment.

A probe of `n` characters has `n - q + 1` q-grams, and one edit changes at most `q` of them. Text
within `k` edits of the probe therefore shares at least `n - q + 1 - k * q` q-grams with it, all on
`k + 1` adjacent diagonals (the q-gram lemma). Counting shared q-grams in overlapping bands of
diagonals filters out nearly all text with no false negatives. Only bands that meet the bound are
aligned.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import group_indices, concat_ranges, run_offsets, prefix_sums
from farehouse.llm.texts import Texts

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)

# Batch sizes for q-gram hits and alignments.
_HITS_AT_ONCE = 1 << 21
_ALIGNMENTS_AT_ONCE = 1 << 11


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate passage matching.

    A passage is split into probes of `probe_chars` characters with 50% overlap. It matches wherever
    any probe matches with at most `edit_rate` edits per character. An excerpt of 1.5 probe lengths
    always contains a full probe. A passage shorter than `probe_chars` is a single probe, and one
    shorter than `min_chars` is ignored. Matching is case-insensitive, and each run of
    non-alphanumeric characters counts as one space.
    """

    probe_chars: int = 80
    edit_rate: float = 0.1
    q: int = 8
    min_chars: int = 30

    def __post_init__(self) -> None:
        if (
            not self.q <= self.min_chars <= self.probe_chars
            or self.edit_rate * self.q >= 1
        ):
            raise ValueError(
                "the q-gram bound is void: lower q or edit_rate, or raise min_chars"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edits per probe, capped so that short probes keep an intact q-gram."""
        return np.minimum(
            (lengths * self.edit_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - self.q + 1 - self.edits(lengths) * self.q


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else _SPACE
    )


class NormalizedTexts:
    """Texts normalized for matching, with each character's original offset."""

    def __init__(self, texts: Texts):
        codes = texts.translated(_normalize_char)
        keep_mask = codes != _SPACE
        keep_mask[1:] |= codes[:-1] != _SPACE
        self.origins = np.flatnonzero(keep_mask)
        self.codes = codes[self.origins]
        offsets = np.searchsorted(self.origins, texts.offsets)
        # Every non-empty normalized text has one trailing space, which is excluded from its length.
        self.starts = offsets[:-1]
        self.lengths = (np.diff(offsets) - 1).clip(min=0)

    def qgrams(self, q: int, bits: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions can only increase hit counts."""
        hashes = np.zeros(max(len(self.codes) - q + 1, 0), np.uint32)
        for shift in range(q):
            hashes += self.codes[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return (hashes >> np.uint32(32 - bits)).astype(np.intp)


class PassageIndex:
    """Inverted index from q-grams to their positions in the passages' probes."""

    def __init__(self, passages: Texts, tolerance: MatchTolerance):
        normalized = NormalizedTexts(passages)
        self._tolerance = tolerance
        size = tolerance.probe_chars
        stride = max(tolerance.probe_chars // 2, 1)
        max_shifts = (normalized.lengths - size).clip(min=0)
        counts = np.where(
            normalized.lengths >= tolerance.min_chars, -(-max_shifts // stride) + 1, 0
        )
        self._passages = group_indices(prefix_sums(counts))
        shifts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            max_shifts[self._passages],
        )
        self._codes, self._starts = (
            normalized.codes,
            normalized.starts[self._passages] + shifts,
        )
        self._lengths = normalized.lengths[self._passages].clip(max=size)

        # A band is two adjacent lanes of `k + 1` diagonals, so a match always fits in one band.
        self._lane = int(tolerance.edits(np.array(size))) + 1
        qgram_counts = self._lengths - tolerance.q + 1
        self._bits = int(np.clip(int(qgram_counts.sum()).bit_length() + 5, 8, 24))
        positions = concat_ranges(self._starts, qgram_counts)
        slots = normalized.qgrams(tolerance.q, self._bits)[positions]
        order = np.argsort(slots)
        probes = group_indices(prefix_sums(qgram_counts))[order]
        self._probes = probes.astype(np.int32)
        self._places = (positions[order] - self._starts[probes]).astype(np.int32)
        self._slots = prefix_sums(
            np.bincount(slots, minlength=1 << self._bits), np.int32
        )
        self._is_used = np.diff(self._slots) > 0

    def search(self, texts: Texts) -> np.ndarray:
        """Return all matches as sorted (text, passage, start, end) rows.

        Offsets are in code points of the original text. Overlapping matches of the same passage
        are merged.
        """
        normalized = NormalizedTexts(texts)
        bands = self._promising_bands(normalized)
        batches = np.array_split(bands, len(bands) // _ALIGNMENTS_AT_ONCE + 1)
        text, passage, start, end = np.concatenate(
            [self._align(normalized, batch) for batch in batches]
        ).T
        order = np.lexsort((start, passage, text))
        text = text[order]
        passage = passage[order]
        start = start[order]
        end = end[order]
        # Shift each (text, passage) group into a disjoint range so intervals merge only within it.
        group_shifts = group_indices(run_offsets(text, passage)) * (
            len(normalized.codes) + 1
        )
        max_end = np.maximum.accumulate(end + group_shifts)
        first_idx = np.flatnonzero(start + group_shifts > np.append(-1, max_end)[:-1])
        start = start[first_idx]
        end = np.maximum.reduceat(end, first_idx)
        text_start = texts.offsets[text[first_idx]]
        span = (
            normalized.origins[start] - text_start,
            normalized.origins[end - 1] + 1 - text_start,
        )
        return np.column_stack([text[first_idx], passage[first_idx], *span])

    def _promising_bands(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return (text, probe, lowest diagonal) rows for the bands that pass the q-gram filter."""
        slots = normalized.qgrams(self._tolerance.q, self._bits)
        positions = np.flatnonzero(self._is_used[slots])
        posting_starts = self._slots[slots[positions]]
        counts = self._slots[slots[positions] + 1] - posting_starts

        # Align texts to lane boundaries and pad them so that no text affects another's bands.
        padding = self._tolerance.probe_chars // self._lane + 3
        first_lanes = prefix_sums(normalized.lengths // self._lane + padding + 2)[:-1]
        text_shifts = (first_lanes + padding) * self._lane - normalized.starts
        positions_per_text = np.diff(
            np.searchsorted(positions, normalized.starts), append=len(positions)
        )
        positions = positions + np.repeat(text_shifts, positions_per_text)

        band_keys = [np.empty(0, np.int64)]
        bounds = run_offsets(prefix_sums(counts)[:-1] // _HITS_AT_ONCE)
        for start, end in zip(bounds, bounds[1:]):
            # Batches overlap by more than a match's length, so one batch holds all of its q-grams.
            batch = slice(max(start - padding * self._lane, 0), end)
            postings = concat_ranges(posting_starts[batch], counts[batch])
            lanes = (
                np.repeat(positions[batch], counts[batch]) - self._places[postings]
            ) // self._lane
            band_keys.append(
                self._full_bands(self._probes[postings].astype(np.int64) << 32 | lanes)
            )
        probe, lane = np.divmod(np.unique(np.concatenate(band_keys)), 1 << 32)
        text = np.searchsorted(first_lanes, lane, side="right") - 1
        # The band starts at a shared q-gram, but edits can shift the alignment one lane lower.
        return np.column_stack(
            [text, probe, (lane - 1) * self._lane - text_shifts[text]]
        )

    def _full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return packed (probe, lane) keys whose hits plus the next lane's meet the q-gram bound."""
        hits.sort()
        offsets = run_offsets(hits)
        keys = hits[offsets[:-1]]
        counts = np.diff(offsets)
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        return keys[counts >= self._tolerance.least_shared(self._lengths)[keys >> 32]]

    def _align(self, normalized: NormalizedTexts, bands: np.ndarray) -> np.ndarray:
        """Return (text, passage, start, end) rows for bands that align within the edit limit.

        The edit distance matrix is filled row by row, vectorized across bands. Each cell stores
        `cost * band width + starting diagonal`.
        """
        text, probe, min_diagonal = bands.T
        width = 3 * self._lane
        lengths = self._lengths[probe]
        cost_limit = (self._tolerance.edits(lengths) + 1) * width
        text_start = normalized.starts[text]
        text_end = normalized.starts[text] + normalized.lengths[text]
        diagonals = np.arange(width)[:, None]
        cells = np.tile(diagonals, len(bands))
        final_cells = np.tile(cost_limit, (width, 1))
        active = np.arange(len(bands))
        for row in range(lengths.max(initial=0)):
            pos = min_diagonal[active] + row + diagonals
            probe_codes = self._codes[self._starts[probe[active]] + row]
            mismatch = normalized.codes.take(pos, mode="clip") != probe_codes
            next_cells = cells + width * (
                mismatch | (pos < text_start[active]) | (pos >= text_end[active])
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - width * diagonals)
                + width * diagonals
            )
            done = lengths[active] == row + 1
            final_cells[:, active[done]] = cells[:, done]
            still_active = ~done & (cells.min(axis=0) < cost_limit[active])
            cells = cells[:, still_active]
            active = active[still_active]
        best_cell = final_cells.min(axis=0)
        start = np.maximum(min_diagonal + best_cell % width, text_start)
        stop = np.minimum(min_diagonal + lengths + final_cells.argmin(axis=0), text_end)
        return np.column_stack([text, self._passages[probe], start, stop])[
            best_cell < cost_limit
        ]
