"""Tests for benchmark decontamination, using full edit distance matrices as the reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farehouse.llm import qgrams, queries
from farehouse.llm.decontamination import drop_contaminated, find_contamination
from farehouse.llm.qgrams import PassageIndex, MatchTolerance
from farehouse.llm.texts import Texts
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random character insertions, deletions and substitutions to `text`."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


def search(
    passages: list[str], texts: list[str], tolerance: MatchTolerance = MatchTolerance()
) -> np.ndarray:
    return PassageIndex(Texts(pa.array(passages)), tolerance).search(
        Texts(pa.array(texts))
    )


@settings(deadline=None, max_examples=60)
@given(st.integers())
@example(255)
def test_search_has_no_false_negatives_or_false_positives(seed):
    rng = random.Random(seed)
    tolerance = MatchTolerance(40, edit_rate=0.15, q=4, min_chars=10)

    def random_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices("abcd", k=rng.randint(min_length, max_length)))

    passages = [random_text(40, 10) for _ in range(3)] + [random_text(3, 2) * 12]
    copies = [add_typos(rng, passage, rng.randrange(9)) for passage in passages * 3]
    texts = [
        random_text(rng.choice([0, 30])) + copy + random_text(rng.choice([0, 30]))
        for copy in copies
    ]
    texts += [passages[0][:-5], passages[0][-5:]]
    expected = {
        (text_idx, passage_idx)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if substring_edit_distance(passage, text)
        <= tolerance.edits(np.array(len(passage)))
    }
    assert {
        (text_idx, passage_idx)
        for text_idx, passage_idx, *_ in search(passages, texts, tolerance)
    } == expected


def test_search_is_independent_of_hit_batch_size(monkeypatch):
    rng = random.Random(4)
    passages = [prose(rng) for _ in range(5)]
    texts = [
        " ".join(add_typos(rng, passage, 25) for passage in passages) for _ in range(4)
    ]
    expected = search(passages, texts)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 50)
    assert len(expected) >= 20
    assert search(passages, texts).tolist() == expected.tolist()


@pytest.mark.parametrize("block_chars", [700, 10**6], ids=["many blocks", "one block"])
def test_detects_edited_reformatted_and_partial_copies(spark, block_chars):
    rng = random.Random(1)
    items = [prose(rng) for _ in range(5)]
    copies = [
        items[0],
        items[1].upper().replace(" ", " ,\n "),
        add_typos(rng, items[2], 15),
        items[3][50:180],
        items[4][:50],
    ]
    texts = [f"Über 😀 {copy} {prose(rng)}" for copy in copies]
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    result = find_contamination(
        make_documents(spark, texts), benchmark, block_chars=block_chars
    )
    matches = [doc_matches for _, doc_matches in values(result, "doc_id", "matches")]
    assert [{match.item_id for match in doc_matches} for doc_matches in matches] == [
        {0},
        {1},
        {2},
        {3},
        set(),
    ]
    ((start, end, _),) = matches[0]
    assert texts[0][start:end] == items[0].removesuffix(".")


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    item, long_text = prose(rng), prose(rng, 6000)
    items = [*enumerate([*BLANK_TEXTS, "yes", "!" * 99]), *[(None, item)] * 2]
    rows = [
        *((1, text) for text in BLANK_TEXTS),
        (2, long_text),
        (3, long_text + item),
        *[(None, item)] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*rows, (4, "yes")]), "matches"
    )
    benchmark = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))

    annotated_rows = find_contamination(docs, benchmark).collect()
    assert [
        [match.item_id for match in row.matches]
        for row in annotated_rows
        if row.matches
    ] == [[None]] * 3
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 1, 1, 2, 4]
    assert preserves_conflicting_columns(annotated_rows + clean_rows)
    assert {row.matches for row in clean_rows} == {"own matches"}


def test_handles_empty_documents_or_benchmark(spark):
    text = prose(random.Random(3))
    assert (
        drop_contaminated(
            make_documents(spark, [text]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, text)])
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []


def test_rejects_tolerance_with_vacuous_qgram_bound():
    with pytest.raises(ValueError, match="void"):
        MatchTolerance(edit_rate=0.2)


def test_query_flags_all_exact_matches_with_few_false_positives(spark, sample):
    texts = dict(
        values(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    )
    items = values(queries.read_table(spark, sample, "benchmark"), "item_id", "text")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item_text in items
        if item_text in text
    }
    rows = values(queries.benchmark_contamination(spark, sample), "doc_id", "item_ids")
    flagged = {(doc_id, item_id) for doc_id, item_ids in rows for item_id in item_ids}
    assert exact_matches <= flagged
    assert 0 < len(flagged) <= 1.2 * len(exact_matches)
