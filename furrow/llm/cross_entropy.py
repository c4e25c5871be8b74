"""Score documents by the cross-entropy difference between target and background language models.

This implements Moore and Lewis ("Intelligent selection of language model training data", 2010).
The target model is trained on selected documents and the background model on the whole corpus.
The models differ only in their training data: both are bigram models with the same vocabulary and
smoothing, and the background counts are scaled to the size of the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from furrow.llm.batches import (
    iter_chunks,
    hash_words,
    with_small_batches,
    lengths_to_offsets,
    plain_words,
    find_run_starts,
    get_utf8_texts,
)
from furrow.llm.counting import (
    CHUNK_ROW_SCHEMA,
    Tally,
    sum_by_key,
    serialize_chunk,
    count_chunks,
    with_chunk_ids,
    finalize_with_totals,
)
from furrow.llm.tables import (
    bind_to_session,
    with_shuffle_cleanup,
    store,
    materialize_at,
)
from furrow.operators.ranking import with_running_total
from furrow.workspace import scratch_path, scratch_scope

# Smoothing strength: in each context, the unigram prior counts as this many observed bigrams.
PRIOR_WEIGHT = 1_000.0
# Rarer words map to the unknown token, so each model can estimate the out-of-vocabulary rate.
MIN_TARGET_COUNT = 2

# Column index of each model in the count arrays.
BACKGROUND, TARGET = 0, 1

_WORD_HASH_BITS = 62
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15
# Reserved ids for the unknown, start-of-text and wildcard tokens. Vocabulary ids follow.
_UNKNOWN, _START, _ANY, _FIRST_WORD = range(4)
_SCORES_SCHEMA = "doc_id bigint, is_target boolean, n_tokens bigint, target_loss double, background_loss double"


def compute_cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame
) -> DataFrame:
    """Score every row of ``docs`` against the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``is_target``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits
    per token, and their difference as ``score``. Lower scores are closer to the target. Scoring is
    leave-one-out: a document's own counts are subtracted from both models, so target documents
    have no advantage.

    As in the paper, the vocabulary contains every word that occurs at least twice in the target,
    regardless of corpus size. All other words are counted and scored as a single unknown token.
    The vocabulary and all counts stay distributed. Words are keyed by 62-bit hashes, and bigrams
    by their word ids.

    A null text or a text without words has 0 tokens and null losses. The score is null if the
    target has no words. Duplicate rows are each counted and scored. A null id is never in the
    target. Texts are never truncated, empty input returns no rows, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    result_path = scratch_path(spark, "losses")
    with scratch_scope(spark):
        counts_path = scratch_path(spark, "bigrams")
        with scratch_scope(spark):
            targets = store(
                target_ids.selectExpr("doc_id", "true is_target").distinct(), "target"
            )
            texts = with_shuffle_cleanup(
                with_small_batches(docs.select("doc_id", "text"))
            )
            flagged = texts.join(targets.join_side(16), "doc_id", "left").fillna(
                {"is_target": False}
            )
            vocab = store(_build_vocabulary(flagged.filter("is_target")), "vocabulary")
            keys = _BigramKeyEncoder(vocab.count)
            # Chunks emit zero counts here, so each word's total is its vocabulary id or _UNKNOWN.
            words = store(with_chunk_ids(count_chunks(flagged, _tokenize)), "words")
            count_fn = partial(_count_ngrams, keys)
            word_ids = vocab.rows.mapInArrow(_serialize_word_ids, CHUNK_ROW_SCHEMA)
            counts = finalize_with_totals(
                words, count_fn, CHUNK_ROW_SCHEMA, _WORD_HASH_BITS, extra=word_ids
            )
            counts = materialize_at(with_chunk_ids(counts), counts_path)
        scored = finalize_with_totals(
            counts, partial(_compute_losses, keys), _SCORES_SCHEMA, keys.bits, columns=2
        )
        losses = materialize_at(scored, result_path).rows
    return bind_to_session(losses, spark).withColumn(
        "score", expr("target_loss - background_loss")
    )


class _BigramKeyEncoder(NamedTuple):
    """Maps each pair of word ids to a unique key, evenly distributed below ``2 ** bits``."""

    vocabulary: int

    @property
    def bits(self) -> int:
        return 2 * (self.vocabulary + _FIRST_WORD).bit_length()

    def of(self, context_id: np.ndarray | int, word_id: np.ndarray | int) -> np.ndarray:
        return (
            context_id << self.bits // 2 | word_id
        ) * _HASH_MULTIPLIER & 2**self.bits - 1


class _Bigrams(NamedTuple):
    """Per-token arrays for a chunk: row index, previous token, token and weight in each model.

    Tokens are indices into ``ids``, which holds the chunk's distinct word ids, then ``_START``.
    """

    owners: np.ndarray
    previous: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, tokenized: pa.RecordBatch) -> _Bigrams:
        row_indices = pc.list_parent_indices(tokenized["tokens"]).to_numpy()
        encoded = tokenized["tokens"].values
        tokens = encoded.indices.to_numpy().astype(np.int64)
        previous = np.roll(tokens, 1)
        previous[find_run_starts(row_indices)] = len(encoded.dictionary)
        in_target = tokenized["is_target"].to_numpy(zero_copy_only=False)[row_indices]
        weights = np.column_stack([np.ones_like(in_target), in_target])
        return cls(
            row_indices,
            previous,
            tokens,
            weights,
            np.append(encoded.dictionary, _START),
        )

    def events(self, keys: _BigramKeyEncoder) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (keys, per-token key indices) for total, unigram, context and bigram counts."""
        bigram_keys = keys.of(self.ids[self.previous], self.ids[self.tokens])
        return [
            (keys.of(_ANY, np.array([_ANY])), np.zeros_like(self.tokens)),
            (keys.of(_ANY, self.ids), self.tokens),
            (keys.of(self.ids, _ANY), self.previous),
            np.unique(bigram_keys, return_inverse=True),
        ]

    def counts(self, indices: np.ndarray, size: int) -> np.ndarray:
        """Count the tokens at each of ``size`` key indices, with one column per model."""
        subsets = (indices, indices[self.weights[:, TARGET]])
        return np.column_stack(
            [np.bincount(subset, minlength=size) for subset in subsets]
        )


def _hash_chunk_words(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and the flattened word hashes of a chunk."""
    hashes_per_text = [hash_words(plain_words(text)) for text in get_utf8_texts(chunk)]
    hashes = np.concatenate(hashes_per_text).view(np.int64) & 2**_WORD_HASH_BITS - 1
    return (
        lengths_to_offsets([len(text_hashes) for text_hashes in hashes_per_text]),
        hashes,
    )


def _build_vocabulary(target_docs: DataFrame) -> DataFrame:
    """Return the hash (``key``) and ``id`` of each vocabulary word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in map(_hash_chunk_words, iter_chunks(batches)):
            yield pa.record_batch(
                [*np.unique(hashes, return_counts=True)], ["key", "uses"]
            )

    counts_by_word = target_docs.mapInArrow(
        count_words, "key bigint, uses bigint"
    ).groupBy("key")
    frequent = counts_by_word.agg(F.sum("uses").alias("uses")).filter(
        col("uses") >= MIN_TARGET_COUNT
    )
    indexed = with_running_total(
        store(frequent.select("key"), "known").rows, [], ["key"]
    )
    return indexed.selectExpr("key", f"before + {_FIRST_WORD} AS id")


def _serialize_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield serialize_chunk(
            batch[:0],
            sum_by_key(batch["key"].to_numpy(), batch["id"].to_numpy()[:, None]),
        )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and indices into them, downcast to cut storage and shuffle size."""
    dictionary, indices = np.unique(values, return_inverse=True)
    return dictionary, indices.astype(np.min_scalar_type(len(dictionary)))


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.RecordBatch, Tally]:
    """Return the chunk with words encoded as key indices, and a zero-count tally of those keys."""
    offsets, hashes = _hash_chunk_words(chunk)
    encoded = pa.array(hashes).dictionary_encode()
    keys, indices = _dictionary_encode(encoded.dictionary.to_numpy())
    tokens = pa.ListArray.from_arrays(offsets, indices[encoded.indices.to_numpy()])
    tokenized = chunk.drop_columns("text").append_column("tokens", tokens)
    return tokenized, Tally(keys, np.full((len(keys), 1), _UNKNOWN))


def _count_ngrams(
    keys: _BigramKeyEncoder, tokenized: pa.RecordBatch, word_ids: np.ndarray
) -> pa.Table:
    ids, id_indices = _dictionary_encode(word_ids[:, 0])
    words = tokenized["tokens"]
    encoded = pa.DictionaryArray.from_arrays(id_indices[words.values.to_numpy()], ids)
    tokens = pa.ListArray.from_arrays(words.offsets, encoded)
    tokenized = tokenized.drop_columns("tokens").append_column("tokens", tokens)

    bigrams = _Bigrams.of(tokenized)
    counts = [
        (event_keys, bigrams.counts(indices, len(event_keys)))
        for event_keys, indices in bigrams.events(keys)
    ]
    return pa.table(
        serialize_chunk(tokenized, sum_by_key(*map(np.concatenate, zip(*counts))))
    )


def _compute_losses(
    keys: _BigramKeyEncoder, chunk: pa.RecordBatch, totals: np.ndarray
) -> pa.Table:
    bigrams = _Bigrams.of(chunk)
    row_indices = bigrams.owners
    weights = bigrams.weights
    lengths = np.bincount(row_indices, minlength=len(chunk))
    event_keys, event_indices = zip(*bigrams.events(keys))
    _, key_rows = np.unique(np.concatenate(event_keys), return_inverse=True)
    offsets = lengths_to_offsets([len(key_group) for key_group in event_keys])
    _, unigram_rows, context_rows, bigram_rows = (
        key_rows[offset + idx] for offset, idx in zip(offsets, event_indices)
    )
    total_tokens = totals[key_rows[0]]

    def leave_one_out_counts(rows: np.ndarray) -> np.ndarray:
        in_doc_counts = _count_within_groups(row_indices, rows)[:, None]
        return np.maximum(totals.take(rows, axis=0) - in_doc_counts * weights, 0)

    scale = total_tokens[TARGET] / np.maximum(total_tokens, 1)
    other_tokens = total_tokens - lengths[row_indices, None] * weights
    unigram_prob = (scale * leave_one_out_counts(unigram_rows) + 1) / (
        scale * other_tokens + keys.vocabulary + 1
    )
    bigram_prob = (
        scale * leave_one_out_counts(bigram_rows) + PRIOR_WEIGHT * unigram_prob
    )
    bigram_prob /= scale * leave_one_out_counts(context_rows) + PRIOR_WEIGHT

    def mean_loss(model: int) -> pa.Array:
        total_bits = np.bincount(
            row_indices, -np.log2(bigram_prob[:, model]), len(chunk)
        )
        null_mask = (lengths == 0) | (total_tokens[TARGET] == 0)
        return pa.array(total_bits / np.maximum(lengths, 1), mask=null_mask)

    return pa.table(
        {
            "doc_id": chunk["doc_id"].cast(pa.int64()),
            "is_target": chunk["is_target"],
            "n_tokens": lengths,
            "target_loss": mean_loss(TARGET),
            "background_loss": mean_loss(BACKGROUND),
        }
    )


def _count_within_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs within its group."""
    order = np.sort(values << 32 | np.arange(len(values))) & 2**32 - 1
    run_lengths = np.diff(
        find_run_starts((values << 32 | group_ids)[order]), append=len(values)
    )
    counts = np.empty_like(order)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
