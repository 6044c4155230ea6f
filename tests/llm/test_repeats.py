"""Tests for passage deduplication, checked against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries, queries_sql
from farehouse.llm.hashing import mix64
from farehouse.llm.recompression import anchor_windows
from farehouse.llm.repeats import remove_repeats, deduplicate_passages
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_words,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
    words_of,
)


def remove_repeats_by_brute_force(
    texts: list[str | None], width: int
) -> list[list[str]]:
    tokenized = list(map(words_of, texts))
    windows_by_doc = [
        list(zip(*(words[shift:] for shift in range(width)))) for words in tokenized
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    deduplicated = []
    for words, windows in zip(tokenized, windows_by_doc):
        repeated_positions = {
            i + n
            for i, window in enumerate(windows)
            if counts[window] > 1
            for n in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in repeated_positions]
        )
    return deduplicated


def generate_repetitive_words(
    rng: random.Random, passages: list[list[str]]
) -> list[str]:
    """Concatenate random slices of shared passages, repeating some to form runs and periodic spans."""
    words = []
    for _ in range(rng.randrange(6)):
        passage = rng.choice(passages)
        start = rng.randrange(60)
        n_repeats = rng.choice([1, 1, 1, 2, 30])
        words += passage[start : start + rng.randint(1, 90 // n_repeats)] * n_repeats
    return words


def generate_shared_passages(rng: random.Random) -> list[list[str]]:
    return [generate_words(rng, 150) for _ in range(25)] + [rng.choices("xy", k=150)]


@settings(deadline=None, max_examples=60)
@given(st.integers(), st.sampled_from([1, 4, 9, 20, 35]))
def test_identical_windows_share_an_anchor_regardless_of_context(seed, width):
    rng, anchor_by_window = random.Random(seed), {}
    passages = generate_shared_passages(rng)[-3:]
    word_ids = {word: i for i, word in enumerate(sum(passages, []))}
    for words in (generate_repetitive_words(rng, passages) for _ in range(12)):
        hashes = mix64(np.array([word_ids[word] for word in words], np.int64))
        anchors, _ = anchor_windows(
            hashes, np.arange(max(len(words) - width + 1, 0)), width
        )
        for start, anchor in enumerate(anchors):
            assert (
                anchor_by_window.setdefault(tuple(words[start : start + width]), anchor)
                == anchor
            )


def test_anchors_cover_more_than_twelve_windows_on_average():
    anchors, _ = anchor_windows(mix64(np.arange(50_034)), np.arange(50_000), 35)
    assert len(set(anchors)) < 50_000 / 12


@pytest.mark.parametrize("width", [3, 12, 35])
def test_repeat_removal_matches_brute_force(spark, setting, width):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(width)
    passages = generate_shared_passages(rng)
    texts = [" ".join(generate_repetitive_words(rng, passages)) for _ in range(80)]
    actual = values(
        remove_repeats(make_documents(spark, texts), width),
        "doc_id",
        "text",
        "n_removed",
    )
    expected = remove_repeats_by_brute_force(texts, width)
    assert [words_of(text) for _, text, _ in actual] == expected
    assert [n for *_, n in actual] == [
        len(words_of(a)) - len(b) for a, b in zip(texts, expected)
    ]


def test_preserves_whitespace_and_repeats_shorter_than_window(spark):
    texts = [" a\tb c d\ne f\n", "b  c\nd", "e f x", "x e f"]
    deduplicated = deduplicate_passages(make_documents(spark, texts), 3)
    assert values(deduplicated, "doc_id", "text") == [
        (0, " a\te f\n"),
        (2, "e f x"),
        (3, "x e f"),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_doc_words, duplicate_words, unique_words = (
        generate_words(rng, count) for count in (120_000, 40, 40)
    )
    rows = [
        *((1, text) for text in BLANK_TEXTS),
        (2, " ".join(long_doc_words + long_doc_words[500:600])),
        *[(3, " ".join(duplicate_words))] * 2,
        (3, " ".join(unique_words)),
        (None, " ".join(long_doc_words[-36:] + ["é😀"])),
        *[(None, "too short")] * 2,
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows), "N_WORDS")
    actual = remove_repeats(docs).collect()
    expected_words = remove_repeats_by_brute_force([text for _, text in rows], 35)
    expected = [
        (doc_id, len(words_of(text)), *words)
        for (doc_id, text), words in zip(rows, expected_words)
    ]
    assert Counter((r.doc_id, r.n_words, *words_of(r.text)) for r in actual) == Counter(
        expected
    )
    assert {row.text for row in actual if row.doc_id == 1} == set(BLANK_TEXTS)
    assert preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample):
    result = queries.repeated_passages(spark, sample)
    assert_matches_sql(result, queries_sql.REPEATED_PASSAGES, sample)
