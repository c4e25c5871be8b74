"""Compare the Jaccard similarity join with an all-pairs reference, using synthetic texts."""

from itertools import combinations

import numpy as np
import pytest

from furrow.llm import jaccard
from furrow.llm.jaccard import (
    MAX_MATCHES,
    choose_required_matches,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    edited,
    random_words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(rows, width=5, percent=75):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    groups = connected_components(
        len(rows), (p for p in combinations(range(len(rows)), 2) if is_similar(*p))
    )
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            row[0] for row, other_group in zip(rows, groups) if other_group == group
        ]
        yield {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min((n for n in member_ids if n is not None), default=None),
            "group_size": len(member_ids),
        }


def assign_doc_ids(texts):
    return [(1_000 - n, " ".join(words)) for n, words in enumerate(texts)]


def test_large_sparse_cluster_transitive_chains_and_shared_passages(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("furrow.llm.batches.CHUNK_BYTES", 20_000)
    monkeypatch.setattr("furrow.llm.counting.KEYS_PER_RANGE", 5_000)
    texts = [edited(random_words("family", 120), n, n % 6) for n in range(200)]
    texts += [
        random_words("passage", 80) + random_words(n, 10 + n % 20) for n in range(60)
    ]
    texts += [random_words(("alone", n), 50) for n in range(40)] + [
        random_words("chain", 100)
    ]
    for step in range(15):
        texts.append(edited(texts[-1], step, 2))
    rows = assign_doc_ids(texts)
    assert_same_rows(
        find_similarity_groups(documents(spark, rows)), list(brute_force(rows))
    )


def test_near_duplicates_are_grouped_without_verifying_all_pairs(spark, monkeypatch):
    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    candidate_counts = []
    original_verified = jaccard._verified
    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    rows = assign_doc_ids([*random_words("family", 300), f"own{n}"] for n in range(150))
    assert_same_rows(
        find_similarity_groups(documents(spark, rows)), list(brute_force(rows))
    )
    assert sum(candidate_counts) <= 2 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for size in (4, 8, 100, 400):
        # Prefixes with exactly 75% of the shingles, and with one shingle fewer.
        for n_missing in (0, 1):
            words = random_words((size, n_missing), size + 4, 10**9)
            texts += [words, words[: size * 3 // 4 + 4 - n_missing]]
    rows = assign_doc_ids(
        [*texts, ["Short", "TEXT"], ["short\t", "text"], ["short"], ["É"], ["é"]]
    )
    actual = collect_rows(find_similarity_groups(documents(spark, rows)))
    assert_same_rows(actual, list(brute_force(rows)))
    assert sum(row["group_size"] == 2 for row in actual) == 10


@pytest.mark.parametrize("width, percent", [(1, 60), (2, 100)])
def test_small_shingle_sets_with_small_vocabulary(spark, width, percent):
    rows = assign_doc_ids(random_words(n, 1 + n % 12, 14 + n % 30) for n in range(250))
    actual_df = find_similarity_groups(documents(spark, rows), width, percent / 100)
    assert_same_rows(actual_df, list(brute_force(rows, width, percent)))


def test_prefixes_extend_only_while_additional_postings_are_cheap():
    assert choose_required_matches(np.full(400, 5), 300) == MAX_MATCHES
    assert choose_required_matches(np.repeat([5, 10**6], [103, 297]), 300) == 3
    assert choose_required_matches(np.repeat([5, 10**6], [101, 299]), 300) == 1
    assert choose_required_matches(np.full(1, 5), 1) == 1


def test_edge_case_rows(odd_documents):
    assert_same_rows(
        find_similarity_groups(odd_documents), list(brute_force(EDGE_CASE_ROWS))
    )
    deduped_rows = [
        row for n, row in enumerate(collect_rows(odd_documents)) if n not in (5, 6)
    ]
    assert_same_rows(drop_near_duplicates(odd_documents), deduped_rows)


def test_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).isEmpty()
