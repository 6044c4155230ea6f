"""Tests for the false negative rate of MinHash LSH banding and pruning."""

from __future__ import annotations

from fractions import Fraction
from math import comb

from farehouse.llm.minhash import SimilarityConfig


def binomial_probability_below(
    min_successes: int, trials: int, p: Fraction
) -> Fraction:
    return sum(
        comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(min_successes)
    )


def test_banding_and_pruning_false_negative_rate_is_within_bound():
    config = SimilarityConfig()
    threshold = Fraction(4, 5)
    band_match_prob = threshold**config.band_size
    false_negative_rate = binomial_probability_below(
        config.least_bands, config.bands, band_match_prob
    )
    for num_hashes, min_matches in config.least_matches().items():
        false_negative_rate += binomial_probability_below(
            min_matches, num_hashes, threshold
        )
    assert false_negative_rate < 1e-11
