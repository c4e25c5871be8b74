"""Test language identification on synthetic languages."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from furrow.llm import language_id
from furrow.llm.language_id import LanguageModel, drop_unidentified, identify_languages
from furrow.workspace import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_rows

LANGUAGES = [f"lang{number}" for number in range(7)]


def generate_text(language, seed, n_words=30):
    language_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(language_rng.choices("aeiouktnsrmlpé", k=2)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string").selectExpr(
        "*", "1 draw", "2 place"
    )


@pytest.fixture(scope="module")
def training(spark):
    # The first language has ten times as many documents as any other.
    doc_counts = dict.fromkeys(LANGUAGES, 30) | {LANGUAGES[0]: 300}
    rows = [
        (lang, generate_text(lang, n))
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return make_labelled_df(
        spark, [*rows, *rows[:9], (None, "text"), ("mute", None), ("digits", "123")]
    )


@pytest.fixture(scope="module")
def model(training):
    return language_id.fit_language_model(training, max_documents=140)


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 64])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codewords = language_id.make_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_three_classifier_errors():
    codewords = language_id.make_codewords(12)
    decoder = LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / 15), np.empty(0)
    )
    for flipped_bits in combinations(range(15), 3):
        outputs = codewords[5] * np.where(np.isin(range(15), flipped_bits), -1, 1)
        assert decoder.decode(outputs).argmax() == 5


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    outputs = np.array([1.0, -1.2])
    for reliabilities, expected_index in [([0.5, 0.5], 1), ([0.7, 0.3], 0)]:
        decoder = LanguageModel(
            [], codewords, np.array([reliabilities] * 2), np.empty(0)
        )
        assert decoder.decode(outputs).argmax() == expected_index


def test_classifies_held_out_texts_of_varying_length(spark, model):
    texts = [
        (lang, generate_text(lang, f"new {n}", 3 + n * n))
        for lang in LANGUAGES
        for n in range(20)
    ]
    docs_df = documents(spark, enumerate(text for _, text in texts))
    predictions = identify_languages(docs_df, model).toPandas().sort_values("doc_id")
    assert model.languages == LANGUAGES
    assert (predictions.lang_pred == [lang for lang, _ in texts]).mean() > 0.98
    assert predictions.ambiguous.mean() < 0.02 and predictions.score.between(0, 1).all()


def reference_prediction(model, text):
    """Predict (language, score) with plain loops over n-grams, classifiers and codewords."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    data = f" {text.lower()} ".encode()
    counts = Counter()
    ngrams = Counter(
        data[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(data) - n + 1)
    )
    for ngram, count in ngrams.items():
        ngram_hash = 0
        for byte in ngram:
            ngram_hash = (ngram_hash + byte) * 0x9E3779B1 % 2**32
        counts[ngram_hash >> 32 - language_id.FEATURE_BITS] += count
    total = counts.total()
    outputs = sum(
        model.weights[n].astype(float) * (c / total) ** 0.5 for n, c in counts.items()
    )
    likelihoods = {
        language: math.prod(
            (1 + math.exp(-b * o)) ** (-2 * r) for b, r, o in zip(*params, outputs)
        )
        for language, *params in zip(
            model.languages, model.codewords, model.reliabilities
        )
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


def test_edge_case_and_mixed_language_texts_match_reference(spark, model):
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        generate_text(a, 1, 4) + generate_text(b, 1, 3)
        for a, b in combinations(LANGUAGES, 2)
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        language, score = reference_prediction(model, texts[row.doc_id])
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_scales_to_three_hundred_languages(spark):
    languages = [f"tongue{n}" for n in range(300)]
    rows = [(lang, generate_text(lang, n)) for lang in languages for n in range(2)]
    model = language_id.fit_language_model(make_labelled_df(spark, rows))
    assert (
        sum(model.predict(generate_text(lang, "new"))[0] == lang for lang in languages)
        > 290
    )


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            generate_text("lang1", 0, 500) + generate_text("lang2", 0, 50_000)
        )[0]
        == "lang2"
    )


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = language_id.fit_language_model(
        training.repartition(5), max_documents=140
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_tied_prediction_is_ambiguous_and_dropped(spark, model):
    zero_weight_model = model._replace(weights=np.zeros_like(model.weights))
    docs_df = documents(spark, [(1, "anything")])
    assert identify_languages(docs_df, zero_weight_model).first().ambiguous
    assert drop_unidentified(docs_df, zero_weight_model).isEmpty()


@pytest.mark.parametrize("known", [[], ["only"]])
def test_edge_case_rows_with_zero_or_one_language(
    spark, odd_documents, no_documents, known
):
    model = language_id.fit_language_model(
        make_labelled_df(spark, [(lang, "word") for lang in known])
    )
    letter_mask = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    expected = [
        {"doc_id": doc_id, "lang_pred": "und", "score": 0.0, "ambiguous": False}
        | ({"lang_pred": "only", "score": 1.0} if known and has_letter else {})
        for (doc_id, _), has_letter in zip(EDGE_CASE_ROWS, letter_mask)
    ]
    assert_same_rows(identify_languages(odd_documents, model), expected)
    retained_rows = [
        row
        for row, has_letter in zip(collect_rows(odd_documents), letter_mask)
        if has_letter
    ]
    assert_same_rows(drop_unidentified(odd_documents, model), retained_rows)
    assert identify_languages(no_documents, model).isEmpty()
