"""Compare cross-entropy differences with two reference models refitted for every document."""

import math
from collections import Counter
from itertools import pairwise

from furrow.llm.cross_entropy import PRIOR_WEIGHT, compute_cross_entropy_difference
from furrow.workspace import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import assert_same_rows, collect_rows


def ids(spark, doc_ids):
    return create_small_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def brute_force(rows, target_ids):
    in_target = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    texts = [words_of(text) for _, text in rows]
    target_counts = Counter(
        word
        for words, is_target in zip(texts, in_target)
        if is_target
        for word in words
    )
    vocab = {word for word, count in target_counts.items() if count >= 2}
    texts = [
        ["<s>", *(word if word in vocab else "<unk>" for word in words)]
        for words in texts
    ]
    doc_bigrams = [Counter(pairwise(tokens)) for tokens in texts]

    def compute_loss(doc_index, train_indices):
        if not doc_bigrams[doc_index] or not target_counts:
            return None
        scale = target_counts.total() / sum(
            doc_bigrams[i].total() for i in train_indices
        )
        bigrams = Counter()
        unigrams = Counter()
        contexts = Counter()
        for i in train_indices - {doc_index}:
            bigrams.update(doc_bigrams[i])
        for (prev_word, word), count in bigrams.items():
            unigrams[word] += count
            contexts[prev_word] += count
        bits, n_tokens = 0.0, unigrams.total()
        for (prev_word, word), count in doc_bigrams[doc_index].items():
            unigram_prob = (scale * unigrams[word] + 1) / (
                scale * n_tokens + len(vocab) + 1
            )
            smoothed_count = (
                scale * bigrams[prev_word, word] + PRIOR_WEIGHT * unigram_prob
            )
            bits -= count * math.log2(
                smoothed_count / (scale * contexts[prev_word] + PRIOR_WEIGHT)
            )
        return bits / doc_bigrams[doc_index].total()

    all_indices = set(range(len(rows)))
    for doc_index, (doc_id, _) in enumerate(rows):
        target_loss = compute_loss(doc_index, {i for i in all_indices if in_target[i]})
        background_loss = compute_loss(doc_index, all_indices)
        yield {
            "doc_id": doc_id,
            "is_target": in_target[doc_index],
            "n_tokens": doc_bigrams[doc_index].total(),
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": None if target_loss is None else target_loss - background_loss,
        }


def test_counts_are_merged_across_chunks_and_key_ranges(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("furrow.llm.batches.CHUNK_BYTES", 2_000)
    monkeypatch.setattr("furrow.llm.counting.KEYS_PER_RANGE", 500)
    # Even-numbered documents use a small vocabulary, and half of them form the target set.
    rows = [
        (n, " ".join(random_words(n, 100, 20 if n % 2 == 0 else 300)))
        for n in range(80)
    ]
    target_ids = range(0, 80, 4)
    scored = collect_rows(
        compute_cross_entropy_difference(documents(spark, rows), ids(spark, target_ids))
    )
    assert_same_rows(scored, list(brute_force(rows, target_ids)))
    in_domain, out_of_domain = (
        [r["score"] for r in scored if r["doc_id"] % 2 == parity] for parity in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain)


def test_edge_case_rows(spark, odd_documents):
    target_ids = [5, 5, 6, None, 99]
    scored_df = compute_cross_entropy_difference(odd_documents, ids(spark, target_ids))
    assert_same_rows(scored_df, list(brute_force(EDGE_CASE_ROWS, target_ids)))


def test_empty_tables(spark, no_documents):
    assert compute_cross_entropy_difference(no_documents, ids(spark, [1])).isEmpty()
    no_target_df = compute_cross_entropy_difference(
        documents(spark, [(1, "a b a")]), ids(spark, [])
    )
    assert_same_rows(no_target_df, list(brute_force([(1, "a b a")], [])))


def test_rare_words_in_large_target_have_lower_loss_than_noise(spark):
    # Synthetic data: each domain-specific word is less than a millionth of the target tokens.
    domain_text, noise_text = (
        " ".join(random_words(seed, 30, 10**9)) for seed in range(2)
    )
    rows = list(
        enumerate(["filler " * 250_000] * 10 + [domain_text] * 3 + [noise_text])
    )
    scored = collect_rows(
        compute_cross_entropy_difference(documents(spark, rows), ids(spark, range(12)))
    )
    losses = {row["doc_id"]: row["target_loss"] for row in scored}
    assert losses[12] < losses[13] - 5
    assert_same_rows(scored, list(brute_force(rows, range(12))))
