"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges, each node is mapped to
the lowest-ranked representative (``leader``) proposed by any task, and the resulting self-loops
are dropped. Ranks are rehashed in every iteration, so even a long path shrinks by a constant factor
each time (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from furrow.operators.joins import lookup_join
from furrow.workspace import materialize, make_rolling_materializer

# Number of Arrow batches of edges that a task merges at a time, which bounds its memory use.
BATCHES_PER_MERGE = 200


def connected_components(
    edges: DataFrame, batches_per_merge: int = BATCHES_PER_MERGE
) -> DataFrame:
    """Find the components of an undirected graph whose edges are bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component``, which is the ID of one node in the component. Nodes with
    only self-loops are omitted. A node's edges never need to be collected in a single task.
    """
    mappings = []
    materialize_edges = make_rolling_materializer("links")
    for iteration in count():
        edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize_edges(edges.distinct())
        if edges.isEmpty():
            break
        representatives = materialize(
            _find_representatives(edges, iteration, batches_per_merge), "leaders"
        )
        mappings.append(representatives)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )

    if not mappings:
        return edges.toDF("node", "component")
    # Later mappings are smaller, so composing them in reverse order joins each one only once.
    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.toDF("node", "component")


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup_join(df, representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _find_representatives(
    edges: DataFrame, iteration: int, batches_per_merge: int
) -> DataFrame:
    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_merge)):
            a, b, rank_a, rank_b = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )
            nodes, representatives = _merge(
                np.concatenate([a, b]), np.concatenate([rank_a, rank_b])
            )
            yield pa.record_batch({"node": nodes, "leader": representatives})

    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {iteration})", f"xxhash64(b, {iteration})"
    )
    candidates = ranked.mapInArrow(
        find_local_representatives, "node bigint, leader bigint"
    )
    lowest_ranked = expr(f"min_by(leader, xxhash64(leader, {iteration})) AS leader")
    return candidates.groupBy("node").agg(lowest_ranked)


def _merge(endpoints: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the lowest-ranked node in each one's component (union-find).

    ``endpoints`` holds the first endpoint of every edge, followed by the second endpoints.
    """
    nodes, first_index, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_index], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.split(np.argsort(rank_order)[inverse], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]
