"""Test connected components and nearest neighbours against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from furrow.operators.components import connected_components
from furrow.operators.neighbours import nearest_neighbours


def collect_components(spark, edges, **options):
    members = defaultdict(set)
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), **options
    )
    for node, component in labels_df.collect():
        members[component].add(node)
    return sorted(map(sorted, members.values()))


def test_path_and_star_graphs_converge_over_multiple_iterations(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    path_edges = [(node, node + 1) for node in range(-500, 499)]
    star_edges = [(2**62, node) for node in range(1000, 1400)]
    degenerate_edges = [(7000, 7000), (8000, 8001), (8001, 8000), (9000, None)]
    components = collect_components(
        spark, path_edges + star_edges + degenerate_edges, batches_per_merge=1
    )
    assert components == [
        list(range(-500, 500)),
        [*range(1000, 1400), 2**62],
        [8000, 8001],
    ]


def test_graph_with_only_self_loops_has_no_components(spark):
    assert collect_components(spark, [(1, 1)]) == []


def found_and_exact_similarities(spark, vectors, k, **options):
    """Return the actual and exact top-k cosine similarities for each vector, ordered by rank."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    rows = sorted(nearest_neighbours(points_df, k, **options).collect())
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    assert len({(row.id, row.peer) for row in rows}) == len(rows)
    assert all(abs(row.similarity - cosines[row.id, row.peer]) < 1e-6 for row in rows)
    exact = -np.sort(-cosines, axis=1)[:, : min(k, len(vectors) - 1)]
    return np.reshape([row.similarity for row in rows], exact.shape), exact


def test_exhaustive_search_is_exact_with_tiling_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    options = {
        "tolerance": 0,
        "reach": 1,
        "cell_rows": 20,
        "fan_out": 7,
        "tile_rows": 25,
    }
    actual, exact = found_and_exact_similarities(spark, vectors, 4, **options)
    assert actual == pytest.approx(exact, abs=1e-6)


@pytest.mark.parametrize("fan_out", [1_000, 11], ids=["one level", "two levels"])
def test_default_search_has_high_recall_in_high_dimensions(spark, fan_out):
    vectors = np.random.default_rng(2).dirichlet(np.full(22, 0.3), 4000)
    actual, exact = found_and_exact_similarities(
        spark, vectors, 5, cell_rows=40, fan_out=fan_out
    )
    assert (actual >= exact - 0.002).mean() >= 0.95


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_other_vectors_when_k_exceeds_input_size(spark, count):
    actual, exact = found_and_exact_similarities(spark, np.eye(4)[:count] + 0.1, 5)
    assert actual == pytest.approx(exact, abs=1e-6)
