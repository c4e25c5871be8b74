"""Test top-k search against brute-force scoring of every pair."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm import top_k as search
from furrow.workspace import create_small_df
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


def brute_force(queries, documents, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum((x or 0) * (y or 0) for x, y in zip(query, weights)), vec_id)
            for vec_id, weights in documents
            if vec_id not in (None, query_id) and weights is not None
        ]
        hits += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }
            for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=40
    ),
    st.integers(1, 9),
    st.integers(1, 12),
)
def test_shard_search_is_exact_with_ties(vectors, block_size, k):
    ids = np.arange(len(vectors))
    weights = np.array(vectors)
    rows, scores, _ = search.BlockIndex(ids, weights, block_size).search(
        ids, weights, k
    )
    expected = brute_force(list(enumerate(vectors)), list(enumerate(vectors)), k)
    assert rows[rows >= 0].tolist() == [hit["vec_id"] for hit in expected]
    assert scores[rows >= 0].tolist() == [hit["score"] for hit in expected]


def test_prunes_blocks_of_unrelated_topics():
    rng = np.random.default_rng(1)
    topics = np.repeat(np.eye(50, dtype=int), 64, axis=0)
    weights = topics * rng.integers(50, 100, topics.shape) + rng.integers(
        0, 2, topics.shape
    )
    ids = np.arange(len(weights))
    hits = search.BlockIndex(ids, weights, 32).search(ids[::64], weights[::64], 10)
    assert hits.blocks_scored == 50 * 2


def test_score_threshold_from_other_shards_prunes_unrelated_shard():
    ids = np.arange(640)
    query = np.array([[100, 1, 1, 1]])
    index = search.BlockIndex(
        ids, np.random.default_rng(3).integers(0, 2, (640, 4)), 32
    )
    assert index.search(np.array([-1]), query, 10).blocks_scored == 20
    pruned = index.search(np.array([-1]), query, 10, to_beat=np.array([5_000]))
    assert pruned.blocks_scored == 0 and (pruned.rows == -1).all()


def test_id_range_shards_are_balanced_despite_skewed_ids(spark):
    rows = [(n * n if n % 3 else 500, [n]) for n in range(300)]
    sharded_rows = search.shard_by_id_range(
        create_small_df(spark, rows, VECTOR_SCHEMA), 10
    ).collect()
    shards = [row.shard for row in sorted(sharded_rows)]
    assert (
        shards == sorted(shards)
        and len(shards) == 300
        and np.bincount(shards).max() <= 31
    )


def test_raises_if_scores_could_overflow():
    ids = np.arange(2)
    weights = np.full((2, 4), 2**31)
    with pytest.raises(ValueError, match="too large"):
        search.BlockIndex(ids, weights, 2).search(ids, weights, 1)


def test_ranking_is_exact_across_shards_and_batches(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_WEIGHTS", 700)
    monkeypatch.setattr(search, "BATCH_WEIGHTS", 60)
    weights = np.random.default_rng(2).integers(-9, 9, (600, 6))
    weights[::3] = weights[0]
    rows = list(enumerate(weights.tolist()))
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA)
    actual = search.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 10, block_size=8)
    assert_same_rows(actual, brute_force(rows[::20], rows, 10))


@pytest.mark.parametrize(
    "shard_weights", [4, search.SHARD_WEIGHTS], ids=["sharded", "whole"]
)
def test_edge_case_vectors(spark, monkeypatch, shard_weights):
    monkeypatch.setattr(search, "SHARD_WEIGHTS", shard_weights)
    rows = [
        (0, [1, 2]),
        (1, [3]),
        (1, [3]),
        (2, [None, 5, 9]),
        (3, []),
        (4, None),
        (None, [9, 9]),
    ]
    vectors = create_small_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    actual = search.top_k(vectors.filter("vec_id IN (0, 3, 4)"), vectors)
    assert_same_rows(actual, brute_force([rows[0], rows[4]], rows, 10))
    assert search.top_k(vectors.limit(0), vectors).isEmpty()
    assert search.top_k(vectors, vectors.limit(0)).isEmpty()


def test_quantize_rounds_down_and_drops_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    embeddings = create_small_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    assert collect_rows(search.quantize(embeddings)) == [
        {"vec_id": 0, "weights": [512, -1]},
        {"vec_id": 1, "weights": []},
    ]
