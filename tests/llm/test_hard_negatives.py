"""Compare hard negative mining and tree search with all-pairs scoring, using synthetic vectors."""

from math import inf, nan

import numpy as np
import pytest

from furrow.llm import hard_negatives
from furrow.llm.hard_negatives import mine_hard_negatives, quantize_labelled
from furrow.llm.hyperplane_tree import HyperplaneTree
from furrow.workspace import create_small_df
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    vectors_df = create_small_df(
        spark, rows, "vec_id bigint, label string, weights array<bigint>"
    )
    return vectors_df.selectExpr("*", "1 AS shard", "2 AS score", "3 AS windows")


def brute_force(rows, anchor_ids, positives=5, negatives=10):
    for anchor_id, label, query in (row for row in rows if row[0] in anchor_ids):
        scored = sorted(
            (
                -sum((a or 0) * (b or 0) for a, b in zip(query, weights)),
                vec_id,
                other_label == label,
            )
            for vec_id, other_label, weights in rows
            if vec_id != anchor_id
        )
        same_label, different_label = (
            [(-s, n) for s, n, is_same in scored if is_same == flag] for flag in (1, 0)
        )
        for positive_score, positive_id in same_label[:positives]:
            candidates = [
                n
                for n in different_label
                if 30 * positive_score <= 100 * n[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                candidates[:negatives], 1
            ):
                yield {
                    "anchor_id": anchor_id,
                    "positive_id": positive_id,
                    "rank": rank,
                    "negative_id": negative_id,
                    "positive_score": positive_score,
                    "negative_score": negative_score,
                }


def points(kind):
    rng = np.random.default_rng(1)
    if kind == "clusters":
        centres = rng.integers(-250, 250, (60, 32))
        return centres[rng.integers(0, 60, 6_000)] + rng.integers(-5, 6, (6_000, 32))
    return {
        "ties": rng.integers(-1, 2, (2_000, 3)),
        "copies": np.ones((900, 4), np.int64),
        "equidistant": 7 * np.eye(700, dtype=np.int64),
        "huge": rng.integers(-(2**29), 2**29, (900, 4)),
        "flat": rng.integers(-999, 999, (6_000, 3)),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["clusters", "flat", "ties", "copies", "equidistant", "huge"]
)
def test_tree_search_is_exact_and_prunes_candidates(kind):
    weights = points(kind)
    queries = weights[::97]
    scores = queries @ weights.T
    max_scores = scores.max(axis=1, keepdims=True)
    low = np.hstack([0 * max_scores, max_scores // 3])
    high = np.hstack([max_scores, max_scores // 10 * 9])
    if kind == "clusters":
        low = max_scores // 10 * 9
        high = max_scores // 100 * 99
    tree = HyperplaneTree(weights, leaf_rows=32)
    result = tree.search(
        queries,
        low,
        high,
        7,
        lambda query_ids, row_ids: (query_ids[:, None] + row_ids) % 3 > 0,
    )

    for query, window in np.ndindex(low.shape):
        order = np.argsort(-scores[query], kind="stable")
        sorted_scores = scores[query, order]
        bounds = (low[query, window], high[query, window])
        expected = order[
            (bounds[0] <= sorted_scores)
            & (sorted_scores <= bounds[1])
            & ((query + order) % 3 > 0)
        ][:7]
        assert result.rows[query, window].tolist() == [
            *expected,
            *[-1] * (7 - len(expected)),
        ]
        assert (
            result.scores[query, window, : len(expected)] == scores[query, expected]
        ).all()
    if kind in ("clusters", "flat"):
        assert result.pairs_scored < scores.size / 5


@pytest.mark.parametrize("spread", [2, 200], ids=["tied", "distinct"])
def test_many_shards_and_batches_with_skewed_labels(
    spark, monkeypatch, no_broadcasts, spread
):
    monkeypatch.setattr(hard_negatives, "SHARD_WEIGHTS", 3_000)
    monkeypatch.setattr(hard_negatives, "BATCH_WEIGHTS", 150)
    weights = (
        np.random.default_rng(2).integers(-spread, spread + 1, (1_500, 6)).tolist()
    )
    rows = [
        (n, str(n % 11 * (n % 3 > 0)), weights[n * (n % 4 > 0)]) for n in range(1_500)
    ]
    mined_df = mine_hard_negatives(make_vectors_df(spark, rows), "vec_id % 25 = 0")
    assert_same_rows(mined_df, list(brute_force(rows, range(0, 1_500, 25))))


def test_positive_search_is_limited_to_anchor_label_grid(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_WEIGHTS", 400)
    select_exprs = [
        "id AS vec_id",
        "IF(id % 3 = 0, -1, id % 23) AS label",
        "array(id) AS weights",
    ]
    vectors_df = spark.range(3_000).selectExpr(*select_exprs)
    assigned_dfs = hard_negatives.assign_grids_by_label(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 64
    )
    candidates, anchors = (df.toPandas().groupby("grid") for df in assigned_dfs)
    assert (candidates.size().sum(), anchors.size().sum()) == (3_000, 300)
    assert (candidates.size() * anchors.size()).sum() < 3_000 * 300 / 5
    assert (candidates.size() / candidates.shards.max()).max() <= 200


def test_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_WEIGHTS", 700)
    monkeypatch.setattr(hard_negatives, "BATCH_WEIGHTS", 1_000)
    rows = [(1, "a", [10, 0]), (2, "a", [10]), (3, "a", []), (4, "a", [-5, None, 1])]
    rows += [
        (5, "b", [3, 4]),
        (6, "b", [9] + [0] * 5_000),
        (7, "b", [0]),
        (-(2**63), "", [9, 1]),
    ]
    ignored_rows = [
        rows[0],
        (2, "b", [8]),
        (None, "a", [9]),
        (8, None, [9]),
        (9, "b", None),
    ]
    mined_df = mine_hard_negatives(
        make_vectors_df(spark, rows + ignored_rows), "true", positives=3, negatives=2
    )
    assert_same_rows(mined_df, list(brute_force(rows, [row[0] for row in rows], 3, 2)))


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [nan], [-inf], []]
    rows = [(n, 1, vector) for n, vector in enumerate(vectors)]
    embeddings_df = create_small_df(
        spark, rows, "vec_id bigint, label int, embedding array<float>"
    )
    assert sorted(quantize_labelled(embeddings_df).collect()) == [
        (0, 1, [128, -1]),
        (5, 1, []),
    ]


def test_empty_input_or_no_anchors(spark):
    assert mine_hard_negatives(make_vectors_df(spark, []), "true").isEmpty()
    assert mine_hard_negatives(
        make_vectors_df(spark, [(1, "a", [1])]), "false"
    ).isEmpty()
