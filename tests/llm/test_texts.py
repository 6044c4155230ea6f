"""Tests for array-backed texts, checked against Python string operations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.statistics import binomial_cdf, minimize
from farehouse.llm.texts import SLICE_BYTES, SLICE_ROWS, Spans, Texts, iter_slices
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("ab \t\n\r\x00\x1f\x85\xa0é😀"), max_size=5)


def extract_span_strings(texts: Texts, spans: Spans) -> list[list[str]]:
    strings = [
        "".join(map(chr, texts.codes[start:end]))
        for start, end in zip(spans.starts, spans.ends)
    ]
    return [strings[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_word_and_line_spans_match_python_reference(column):
    texts = Texts(pa.array(column, pa.string()))
    words = texts.words()
    assert extract_span_strings(texts, words) == list(map(words_of, column))
    expected_lines = [
        list(filter(words_of, (text or "").split("\n"))) for text in column
    ]
    assert extract_span_strings(texts, texts.lines(words)) == expected_lines

    word_hash_pairs = set(
        zip(sum(extract_span_strings(texts, words), []), texts.names(words))
    )
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(dict(word_hash_pairs).values()))
    )


def test_words_that_collide_under_rolling_hashes_get_distinct_hashes():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = Texts(pa.array([word, word.translate(str.maketrans("ab", "ba"))]))
    assert len(set(texts.names(texts.words()))) == 2


def test_slices_cover_batch_and_respect_size_limits():
    column = pa.array(["x" * 3 * SLICE_BYTES, *[None] * 3000, *["x" * 5000] * 200])
    chunks = [column[row_slice] for row_slice in iter_slices(column)]
    assert pa.concat_arrays(chunks) == column
    assert len(chunks[0]) == 1
    assert max(map(len, chunks)) <= SLICE_ROWS


def test_binomial_cdf_matches_cumulative_pmf():
    pmf = [math.comb(60, k) * 0.05**k * 0.95 ** (60 - k) for k in range(61)]
    assert binomial_cdf(60, 60, 0.05) == pytest.approx(np.cumsum(pmf))


def test_optimizer_solves_least_squares():
    inputs = np.random.default_rng(1).normal(size=(30, 5))
    targets = np.arange(30)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        residuals = inputs @ weights - targets
        return residuals @ residuals, 2 * residuals @ inputs

    assert minimize(compute_loss_and_gradient, 5) == pytest.approx(
        np.linalg.lstsq(inputs, targets)[0], abs=0.02
    )
