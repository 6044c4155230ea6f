"""Word shingle similarity: MinHash signatures, Bayesian pruning and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import group_indices, concat_ranges, prefix_sums
from farehouse.llm.hashing import RollingHasher, mix64
from farehouse.llm.statistics import binomial_cdf
from farehouse.llm.texts import Texts

# Target maximum number of elements in a temporary array.
_MAX_BATCH_ELEMENTS = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicates.

    Candidate pairs share at least `least_bands` signature bands. They are then compared `step`
    hashes at a time and pruned once the posterior probability of reaching the threshold falls below
    `tolerance`. Banding and each pruning step can cause false negatives, and one near-duplicate
    cluster can have millions of pairs near the threshold. With the defaults, the false negative
    rate at the threshold is below 1e-11.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 96
    band_size: int = 3
    step: int = 48
    tolerance: float = 1e-12

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def least_bands(self) -> int:
        """Minimum bands shared by a pair at the threshold, with probability >= 1 - `tolerance`."""
        cdf = binomial_cdf(self.bands, self.bands, self.threshold**self.band_size)
        return max(int((cdf < self.tolerance).sum()), 1)

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the number of shingles per text.

        A text with fewer than `shingle_words` words yields a single shingle.
        """
        words = texts.words()
        counts = (words.counts - self.shingle_words + 1).clip(min=1)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = starts + np.repeat(words.counts.clip(max=self.shingle_words), counts)
        return RollingHasher(texts.names(words)).between(starts, ends), counts

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the MinHash signatures, one row per text."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(self.hashes)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        starts = prefix_sums(counts)[:-1]
        batch_size = _MAX_BATCH_ELEMENTS // (len(values) + 1) + 1
        min_hashes = [
            np.minimum.reduceat(
                multipliers[offset : offset + batch_size] * values, starts, axis=1
            )
            for offset in range(0, self.hashes, batch_size)
        ]
        return np.ascontiguousarray(np.concatenate(min_hashes).T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each signature band, one row per text."""
        salted = signatures + (np.arange(self.hashes, dtype=np.uint64) << np.uint64(32))
        return (
            mix64(salted)
            .reshape(-1, self.bands, self.band_size)
            .sum(axis=2)
            .view(np.int64)
        )

    def least_matches(self) -> dict[int, int]:
        """Map the number of hashes compared to the minimum matches needed to remain a candidate.

        Under a uniform prior, `m` matches out of `n` give a Beta(m + 1, n - m + 1) posterior for
        the similarity. Its mass above the threshold equals the probability of at most `m` successes
        in `n + 1` trials.
        """
        return {
            n: int((binomial_cdf(n, n + 1, self.threshold) < self.tolerance).sum())
            for n in range(self.step, self.hashes + 1, self.step)
        }


def prune_candidates(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Return the row index `pairs` that meet `min_matches` at every signature comparison step."""
    matches, start = np.zeros(len(pairs), np.int64), 0
    for end, required in min_matches.items():
        chunk = signatures[:, start:end]
        matches += (chunk[pairs[:, 0]] == chunk[pairs[:, 1]]).sum(axis=1)
        is_candidate = matches >= required
        pairs = pairs[is_candidate]
        matches = matches[is_candidate]
        start = end
    return pairs


class ShingleSets:
    """Shingle sets of a small batch of texts, as bitsets over shingles shared by two or more."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        _, shingle_ids = np.unique(shingles, return_inverse=True)
        keys = np.sort(shingle_ids * len(counts) + group_indices(prefix_sums(counts)))
        shingle_ids, text_idx = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], len(counts)
        )
        self._sizes = np.bincount(text_idx, minlength=len(counts))
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        word_idx, bit_idx = np.divmod(
            prefix_sums(is_shared)[shingle_ids[shared_mask]], 64
        )
        self._bits = np.zeros((len(counts), is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = text_idx[shared_mask] * self._bits.shape[1] + word_idx
        np.add.at(
            self._bits.ravel(), flat_idx, np.uint64(1) << bit_idx.astype(np.uint64)
        )

    def jaccard(self, pairs: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity for each pair of row indices."""
        batches = np.array_split(
            pairs, len(pairs) * self._bits.shape[1] // _MAX_BATCH_ELEMENTS + 1
        )
        intersections = (
            self._bits[batch[:, 0]] & self._bits[batch[:, 1]] for batch in batches
        )
        n_shared = np.concatenate(
            [np.bitwise_count(bits).sum(1, np.int64) for bits in intersections]
        )
        return n_shared / (self._sizes[pairs].sum(axis=1) - n_shared)
