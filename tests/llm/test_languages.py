"""Tests for language identification on unseen texts, using synthetic vocabularies."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.languages import fit_language_model, ngram_counts
from farehouse.llm.texts import Texts
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    generate_words,
    table,
    with_conflicting_columns,
)

# Related languages share an alphabet and differ only in one frequent marker word.
LANGUAGES = {
    "cs": ("abcdeč", "jsem"),
    "sk": ("abcdeč", "som"),
    "pl": ("abcdeč", "jestem"),
    "ru": ("абвгде", "что"),
    "uk": ("абвгде", "що"),
    "made up": ("一二三四五", "的"),
}


def generate_text(rng: random.Random, lang: str, num_sentences: int = 3) -> str:
    alphabet, marker = LANGUAGES[lang]
    return " ".join(
        " ".join([marker, *generate_words(rng, 5, alphabet)])
        for _ in range(num_sentences)
    )


def identify_languages(spark, model, texts: list) -> list[tuple[str, float]]:
    docs = with_conflicting_columns(make_documents(spark, texts))
    return [
        prediction
        for _, prediction in sorted(
            docs.select("doc_id", model.identify("text")).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, lang), lang)
        for lang in [*LANGUAGES, *["cs"] * 5] * 60
    ]
    rows += [
        *rows[:1] * 100,
        (1, "text", None),
        *((1, text, "xx") for text in (*BLANK_TEXTS, "12 !")),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    return fit_language_model(docs, max_per_language=50)


def test_distinguishes_closely_related_languages(spark, model):
    rng = random.Random(2)
    languages = list(LANGUAGES) * 10
    predictions = identify_languages(
        spark, model, [generate_text(rng, lang) for lang in languages]
    )
    assert [lang for lang, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_trains_pairwise_classifiers_only_within_language_families(model):
    parameters = model.parameters.value
    pairs = {
        " ".join(parameters["languages"][n] for n in pair)
        for pair in parameters["pairs"]
    }
    assert pairs == {"cs pl", "cs sk", "pl sk", "ru uk"}


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, "cs", 50) + " " + generate_text(rng, "uk", 20_000)
    predictions = identify_languages(
        spark, model, [*BLANK_TEXTS, "12 😀 !", long_text, long_text, "q"]
    )
    assert predictions[:4] == [("und", 0)] * 4
    assert predictions[4] == predictions[5]
    assert predictions[4].lang == "uk"
    assert predictions[6].lang in LANGUAGES
    assert identify_languages(spark, model, []) == []


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    texts = ["Ab, c", None, "d", " éa  b "]
    unbatched_counts = [
        ngram_counts(Texts(pa.array([text], pa.string())), 8)[0].tolist()
        for text in texts
    ]
    assert ngram_counts(Texts(pa.array(texts)), 8).tolist() == unbatched_counts


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "a", "de")] * 99, ("de", 1))]
)
def test_fits_model_with_zero_or_one_language(spark, rows, answer):
    small_model = fit_language_model(
        table(spark, DOCUMENTS_SCHEMA, rows), max_per_language=1
    )
    assert identify_languages(spark, small_model, ["b"]) == [answer]


def test_rejects_too_many_languages(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "a", "de"), (2, "b", "en")])
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs, max_languages=1)


def test_query_accuracy_on_held_out_documents(spark, sample):
    predictions_df = queries.document_languages(spark, sample).where("held_out")
    labeled_df = predictions_df.join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    is_correct = [
        lang == predicted_lang
        for lang, predicted_lang in values(labeled_df, "lang", "lang_pred")
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
