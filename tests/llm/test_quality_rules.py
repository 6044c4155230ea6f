"""Tests for quality rules: metrics against a Python reference, thresholds against the risk bound."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from farehouse.llm import queries, queries_sql
from farehouse.llm.quality_rules import (
    CALIBRATION_STEPS,
    RiskBound,
    Rule,
    apply_rules,
    calibrate,
    compute_quality_metrics,
)
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    BLANK_TEXTS,
    assert_matches_sql,
    make_documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)

SYMBOLS_RULE = Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.0)
MEASURES_SCHEMA = (
    "doc_id bigint, stratum int, n_symbols bigint, n_words bigint, base_failed boolean"
)


def compute_expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a ",
        "é😀",
        "\n",
        "\r\n",
        "\t",
        "#",
        "|",
        "\xa0",
        "a b a b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [*BLANK_TEXTS, prose(rng, 3000) * 2]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = values(
        compute_quality_metrics(make_documents(spark, texts), "lang"), *columns
    )
    assert actual == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]


def test_calibration_selects_strictest_threshold_within_risk_bound_per_stratum(spark):
    sizes = dict(enumerate([10, *[300] * 20]))
    risk = RiskBound(false_rejection=0.2, confidence=0.9)
    rng = np.random.default_rng(1)
    symbol_counts = {
        stratum: rng.integers(0, 9973, size) for stratum, size in sizes.items()
    }
    metrics = [
        (stratum, int(n), 9973, False)
        for stratum in sizes
        for n in symbol_counts[stratum]
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(metrics)]
    labels = table(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(len(rows))])
    result = calibrate(
        table(spark, MEASURES_SCHEMA, rows + rows[:10] * 50),
        labels,
        risk,
        [SYMBOLS_RULE],
    )

    def meets_risk_bound(counts: np.ndarray, step: int) -> bool:
        n_rejected = (counts / 9973 > 1 - step / CALIBRATION_STEPS).sum()
        n = len(counts)
        p_value = sum(
            math.comb(n, k) * 0.2**k * 0.8 ** (n - k) for k in range(n_rejected + 1)
        )
        return p_value <= 0.1 / len(sizes)

    valid_steps = {
        s: [step for step in range(40) if meets_risk_bound(symbol_counts[s], step)]
        for s in sizes
    }
    selected_steps = dict(values(result, "stratum", "step"))
    assert selected_steps == {
        stratum: max(steps) for stratum, steps in valid_steps.items() if steps
    }
    # Symbol ratios are uniformly distributed, so step k has a true rejection rate of k percent.
    assert len(selected_steps) == 20
    assert 5 < min(selected_steps.values()) <= max(selected_steps.values()) <= 20


def test_calibrated_rules_apply_only_to_strata_with_enough_labels(spark, either_size):
    rng = random.Random(2)
    rows = [(n, prose(rng), "rare" if n < 5 else None) for n in range(150)]
    rows += [(200, junk(rng), "rare"), *[(None, junk(rng), None)] * 2]
    rows += [(201, text, "unlabelled") for text in BLANK_TEXTS]
    docs = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "kept", "n_words"
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [*((n, 1) for n in range(150)), (200, 0), (201, 1), (None, 1)],
    )
    result = apply_rules(docs, labels)
    assert values(result.where("kept"), "doc_id") == [*range(150), 200]
    failed_rules = values(result.where("doc_id IS NULL"), "failed_rules")
    assert ["symbols" in rule_names for rule_names in failed_rules] == [True, True]


@pytest.mark.parametrize(
    "texts", [[], [junk(random.Random(3))]], ids=["no rows", "no labels"]
)
def test_handles_empty_tables(spark, texts):
    result = apply_rules(make_documents(spark, texts), table(spark, LABELS_SCHEMA, []))
    assert values(result, "kept") == [True] * len(texts)


def test_query_matches_reference_sql_and_keeps_high_quality_documents(spark, sample):
    result = queries.rule_verdicts(spark, sample)
    assert_matches_sql(result, queries_sql.BASE_RULE_COUNTS, sample)
    labelled = result.join(queries.read_table(spark, sample, "labels"), "doc_id")
    confusion_matrix = Counter(
        values(labelled.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
