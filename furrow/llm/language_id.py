"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a logistic classifier on hashed byte n-grams
separates the +1 languages from the -1 languages. The predicted language is the one whose codeword
has the lowest loss against the classifier outputs, with each bit weighted by its reliability for
that language (Escalera, Pujol and Radeva, "On the decoding process in ternary error-correcting
output codes", 2010). Codewords differ in half their bits, so the prediction tolerates a few
classifier errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from furrow.functions.values import translate
from furrow.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    encode_varints,
    release_memory,
    decode_varints,
)
from furrow.workspace import collect_bounded

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
# Train on excerpts of these word counts as well as full texts, for accuracy on short inputs.
EXCERPT_WORDS = (2, 5, 15)
EPOCHS, LEARNING_RATE = 3, 1.0

_LETTER_PATTERN = r"\p{L}"
_SAMPLE_HASH_RANGE = 2**62
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """ECOC model with per-language codewords and bit reliabilities, and per-bit feature weights."""

    languages: list[str]
    codewords: np.ndarray
    reliabilities: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert classifier logits into per-language probabilities that sum to 1."""
        losses = (self.reliabilities * np.logaddexp(0, -self.codewords * logits)).sum(
            axis=1
        )
        # Two codewords differ in half their bits, so twice the mean loss difference is the log odds.
        scores = np.exp(2 * (losses.min() - losses))
        return scores / scores.sum()

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Return the predicted language, its probability and its margin over the runner-up."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, 0.0
        features, values = extract_ngram_features(text)
        probabilities = self.decode(values @ self.weights[features])
        *_, second_best, best = 0.0, *sorted(probabilities)
        return self.languages[probabilities.argmax()], best, best - second_best


def fit_language_model(
    labelled_docs: DataFrame, max_documents: int = 4_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` distinct rows.

    Rows are sampled by text hash with an equal quota per language, so the model does not depend on
    partitioning. Rows with a null ``lang`` or no letters are ignored; if none remain, the model
    has no languages. At most ``max_documents`` languages are supported.
    """
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(col("text").rlike(_LETTER_PATTERN))
    )
    valid_docs = valid_docs.withColumn(
        "draw", pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
    )
    distinct_counts = valid_docs.groupBy("lang").agg(count_distinct("draw"))
    lang_counts = dict(
        collect_bounded(
            distinct_counts, max_documents, "languages, one for each document"
        )
    )
    languages = sorted(lang_counts)
    codewords = make_codewords(len(lang_counts))

    examples = _build_training_examples(
        _sample_per_language(
            valid_docs, lang_counts, max_documents // max(len(lang_counts), 1)
        )
    ).toArrow()
    order = pc.sort_indices(
        examples, [(name, "ascending") for name in ("draw", "lang", "excerpt")]
    )
    labels = np.array(
        [languages.index(lang.as_py()) for lang in examples["lang"].take(order)], int
    )
    decoded = [
        vector
        for chunk in examples["ngrams"].chunks
        for vector in _decode_features(chunk)
    ]
    vectors = [decoded[row] for row in order.to_pylist()]
    weights, is_correct = _fit_bit_classifiers(vectors, codewords[labels])

    # Reliability is each bit's accuracy with add-one smoothing, normalized per language.
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, is_correct)
    return LanguageModel(
        languages,
        codewords,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row.

    Predictions use only the full ``text``. A prediction is ambiguous if its margin over the
    runner-up is less than ``min_margin``; exact ties go to the first language by name. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Duplicate rows, null IDs and very long texts get no special handling, other columns
    are ignored, and empty input returns no rows.
    """
    predictions = docs.select("doc_id", _predict_language(model).alias("guess"))
    is_ambiguous = (col("guess.score") > 0) & (col("guess.lead") < min_margin)
    return predictions.select(
        "doc_id", "guess.lang_pred", "guess.score", is_ambiguous.alias("ambiguous")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Drop rows with no letters or an ambiguous prediction, preserving all columns.

    If the model has no languages, only rows with no letters are dropped.
    """
    docs_with_letters = docs.filter(col("text").rlike(_LETTER_PATTERN))
    return (
        docs_with_letters.filter(_predict_language(model).lead >= min_margin)
        if model.languages
        else docs_with_letters
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix in which any two rows differ in at least half their positions.

    Uses an exhaustive code (every binary split) for up to five languages, and rows of a Hadamard
    matrix otherwise.
    """
    if n_languages <= 1:
        return np.ones((n_languages, 1))
    if n_languages <= 5:
        code = np.array(
            [(1.0, *rest) for rest in product((1.0, -1.0), repeat=n_languages - 1)]
        ).T
    else:
        columns = np.arange(max(16, 2 ** (n_languages - 1).bit_length()))
        code = 1.0 - 2 * (np.bitwise_count(columns[:n_languages, None] & columns) % 2)
    return code[:, code.min(axis=0) < 0]


def extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased text's byte n-gram hashes and square-rooted relative frequencies."""
    features, counts = _count_ngrams(text)
    return features, _sqrt_normalize(counts)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    hashes = np.zeros(len(data) + 1, np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(data))):
        hashes = (hashes[:-1] + data[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(
            hashes >> np.uint32(32 - FEATURE_BITS), minlength=len(counts)
        )
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double, lead double")
    def predict(texts: pa.Array) -> pa.Array:
        release_memory()
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "lead": pa.float64()}
        )
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return predict("text")


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Select the ``quota`` distinct texts with the lowest ``draw`` hash for each language.

    Rows are prefiltered by hash so that only slightly more than the quota are shuffled.
    """
    oversample_size = quota + 5 * math.sqrt(quota) + 20
    fractions = translate(
        "lang", {lang: oversample_size / count for lang, count in lang_counts.items()}
    )
    candidates = docs.filter(
        col("draw") / _SAMPLE_HASH_RANGE < fractions.cast("double")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= quota)


def _build_training_examples(sample: DataFrame) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts, seeds = chunk["text"].to_pylist(), chunk["draw"].to_pylist()
            for length in (0, *EXCERPT_WORDS):
                excerpts = (
                    _sample_excerpt(text, length, seed)
                    for text, seed in zip(texts, seeds)
                )
                columns = {
                    "lang": chunk["lang"],
                    "draw": chunk["draw"],
                    "excerpt": [length] * len(chunk),
                    "ngrams": _encode_features(excerpts),
                }
                yield pa.record_batch(columns)

    return sample.mapInArrow(
        featurize, "lang string, draw bigint, excerpt bigint, ngrams binary"
    )


def _encode_features(texts: Iterable[str]) -> pa.Array:
    """Varint-encode each text's delta-encoded feature indices, followed by their counts.

    Most values fit in one byte. This matters because the driver JVM holds several copies of
    collected data and is slow to release the memory.
    """
    ngram_counts = map(_count_ngrams, texts)
    rows = [
        np.concatenate([np.diff(features, prepend=0), counts])
        for features, counts in ngram_counts
    ]
    return encode_varints(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def _decode_features(encoded: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode :func:`_encode_features` output into :func:`extract_ngram_features` vectors."""
    for row in range(len(encoded)):
        deltas, counts = decode_varints(encoded.slice(row, 1)).reshape(2, -1)
        yield deltas.cumsum().astype(np.int16), _sqrt_normalize(counts)


def _sample_excerpt(text: str, length: int, seed: int) -> str:
    """Return ``length`` words at an offset set by ``seed``, or the full text if ``length`` is 0."""
    if not length:
        return text
    words = text.split()
    start = seed // length % max(len(words) - length + 1, 1)
    return " ".join(words[start : start + length])


def _fit_bit_classifiers(
    vectors: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic classifier for each column of ``targets`` using AdaGrad.

    Returns the weights and a mask of the bits predicted correctly for each example just before it
    was first trained on (progressive validation).
    """
    weights = np.zeros((2**FEATURE_BITS, targets.shape[1]), np.float32)
    squared_grad_sums = np.full(len(weights), 1e-3, np.float32)
    is_correct = np.zeros(targets.shape, bool)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for example_idx in rng.permutation(len(vectors)):
            features, values = vectors[example_idx]
            active_weights = weights[features]
            margins = targets[example_idx] * (values @ active_weights)
            if epoch == 0:
                is_correct[example_idx] = margins > 0
            errors = (targets[example_idx] * np.exp(-np.logaddexp(0, margins))).astype(
                np.float32
            )
            squared_grad_sums[features] += values**2 * np.mean(errors**2)
            steps = LEARNING_RATE * values / np.sqrt(squared_grad_sums[features])
            weights[features] = active_weights + steps[:, None] * errors
    return weights, is_correct
