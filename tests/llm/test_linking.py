"""Test connected components against a union-find reference."""

import random
from itertools import combinations

from pyspark.sql.functions import expr

from furrow.llm import linking
from furrow.llm.tables import MaterializedTable
from furrow.workspace import create_small_df
from tests.llm.corpora import connected_components


def canonicalize_labels(labels, n_nodes):
    """Map each node to the smallest node with the same label; unlabelled nodes are singletons."""
    label_by_node = dict(labels.rows.collect())
    min_node_by_label = {}
    assert len(label_by_node) == labels.count
    return [
        min_node_by_label.setdefault(label_by_node.get(node, ("alone", node)), node)
        for node in range(n_nodes)
    ]


def test_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(200, n) for n in range(200, 300)]
        + [(399, 399)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)]
    labels = linking.connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert canonicalize_labels(labels, 600) == connected_components(600, edges)


def test_skewed_buckets_preserve_components_and_skip_intra_cluster_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "CELL_POSTINGS", 16)
    # One bucket holds two large clusters and a chain attached to one of them.
    values = [0] * 600 + [100] * 400 + list(range(101, 106)) + [50]
    rows = [(7, node, -value, value) for node, value in enumerate(values)]
    postings = create_small_df(
        spark, rows, "bucket long, node long, centrality long, value long"
    )
    candidate_counts = []

    def verify(candidates):
        candidate_counts.append(candidates.count())
        matches = candidates.filter("abs(one.value - other.value) <= 1")
        return matches.selectExpr("one.node AS a", "other.node AS b")

    nodes = range(len(values))
    edges = [
        (a, b) for a, b in combinations(nodes, 2) if abs(values[a] - values[b]) <= 1
    ]
    labels = linking.link_groups(MaterializedTable(postings), verify)
    assert canonicalize_labels(labels, len(values)) == connected_components(
        len(values), edges
    )
    assert sum(candidate_counts) - 600 * 400 < 10 * len(values)


def test_links_nodes_in_large_bucket_without_shared_secondary_key(spark):
    postings = spark.range(200).selectExpr(
        "7L AS bucket", "id AS node", "0 AS centrality"
    )

    def verify(candidates):
        matches = candidates.filter("one.node DIV 2 = other.node DIV 2")
        return matches.selectExpr("one.node AS a", "other.node AS b")

    labels = linking.link_groups(
        MaterializedTable(postings), verify, expr("array(posting.node % 2)")
    )
    assert canonicalize_labels(labels, 200) == [node - node % 2 for node in range(200)]


def test_near_duplicates_are_compared_with_a_hub_at_most_twice_across_buckets(spark):
    # Two clusters have twenty buckets each and share one larger bucket.
    buckets = (
        "explode(array_append(sequence(id % 2 * 20, id % 2 * 20 + 19), -1)) AS bucket"
    )
    postings = spark.range(400).selectExpr(buckets, "id AS node", "0 AS centrality")
    candidate_counts = []

    def verify(candidates):
        candidate_counts.append(candidates.count())
        matches = candidates.filter("one.node % 2 = other.node % 2")
        return matches.selectExpr("one.node AS a", "other.node AS b")

    labels = linking.link_groups(MaterializedTable(postings), verify)
    assert canonicalize_labels(labels, 400) == [node % 2 for node in range(400)]
    assert candidate_counts[0] <= 2 * 400
