"""Cluster similar items into connected components without all-pairs comparison within a group.

Items are assigned to buckets so that similar items share at least one. A cluster of a million
near-duplicates would produce a trillion pairs, nearly all redundant. To avoid this, each large
bucket first gets a hub and each item is compared with at most two hubs, which merges most of a
cluster. The final pass compares only items that are still in different groups, so no connection
is missed.

The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    max_by,
    struct,
    when,
)

from furrow.llm.tables import (
    MaterializedTable,
    store,
    materialize_at,
    materialize_with_count,
)
from furrow.operators.joins import lookup_join
from furrow.workspace import scratch_path, scratch_scope

# Run hub passes while the final pass would generate more than this many pairs per posting.
PAIRS_PER_POSTING = 4
# The final pass splits a bucket into cells of about this many postings, each with its own join key.
CELL_POSTINGS = 256
# A bucket is large if it has more than this many postings outside its largest group.
LARGE_BUCKET_THRESHOLD = 32


def link_groups(
    postings: MaterializedTable,
    verify: Callable[[DataFrame], DataFrame],
    secondary_keys: Column | None = None,
) -> MaterializedTable:
    """Return ``node`` and ``component`` for every item that is linked to another.

    ``postings`` has the bigint columns ``bucket`` and ``node``, a ``centrality`` score that is high
    for good hubs, and any other columns. ``verify`` receives candidate pairs as the structs ``one``
    and ``other``, and returns the nodes ``a`` and ``b`` of confirmed matches. When ``exhaustive``
    is true, a pair appears once per shared bucket. Hub pairs appear for any one or two of them.

    ``secondary_keys`` is an optional array expression over ``bucket`` and ``posting``. Buckets that
    are still large after the first hub pass get one hub per secondary key, which merges many
    clusters at once. This is only an optimization: members that share no secondary key are still
    compared in the final pass.
    """
    spark = postings.rows.sparkSession
    result_path = scratch_path(spark, "groups")
    with scratch_scope(spark):
        groups = None
        members = postings.rows.select(
            "bucket", struct("*").alias("posting"), col("node").alias("component")
        )
        prev_pair_count = math.inf
        for iteration in count():
            unresolved = store(_find_multi_group_postings(members), "postings")
            pair_count = unresolved.total(
                when(~col("settled"), col("size").cast("double"))
            )
            unresolved_df, within_budget = (
                unresolved.rows,
                pair_count <= PAIRS_PER_POSTING * postings.count,
            )
            large_buckets = unresolved_df.filter(
                f"size - n_settled > {LARGE_BUCKET_THRESHOLD}"
            )
            if (
                iteration == 1
                and secondary_keys is not None
                and not (within_budget or large_buckets.isEmpty())
            ):
                is_final, candidates = False, _generate_hub_pairs(
                    _parts(large_buckets, secondary_keys), iteration
                )
            else:
                is_final = within_budget or pair_count > prev_pair_count / 2
                candidates = (
                    _generate_cross_group_pairs(unresolved_df)
                    if is_final
                    else _generate_hub_pairs(unresolved_df, iteration)
                )

            links = verify(candidates)
            if groups:
                links = _relabel(_relabel(links, "a", groups), "b", groups)
            merged = connected_components(links)
            labels = _compose_labels(groups, merged) if groups else merged.rows
            if is_final:
                return materialize_at(labels, result_path)
            groups = store(labels, "groups") if groups else merged
            members = _relabel(
                unresolved_df.select(*members.columns), "component", merged
            )
            prev_pair_count = pair_count


def connected_components(links: DataFrame) -> MaterializedTable:
    """Return ``node`` and ``component`` (a representative node) for the endpoints ``a`` and ``b``.

    In each pass, every node points to its lowest-hash neighbour under a new seed, and is relabelled
    to that neighbour or the node it points to, whichever has the lower hash. Stars and cliques
    contract in one pass, chains shrink by a constant factor, and no single task has to collect all
    of a node's edges.
    """
    edges = store(_deduplicate_edges(links).hint("rebalance"), "links")
    if not edges.count:
        return MaterializedTable(edges.rows.toDF("node", "component"))
    label_history = []
    while edges.count:
        pass_labels = _compute_component_labels(edges, len(label_history))
        label_history.append(pass_labels)
        relabelled = _relabel(_relabel(edges.rows, "a", pass_labels), "b", pass_labels)
        edges = store(_deduplicate_edges(relabelled).coalesce(edges.tasks), "links")

    labels = label_history.pop()
    for pass_labels in reversed(label_history):
        labels = materialize_with_count(
            _relabel(pass_labels.rows, "component", labels), "labels", pass_labels.count
        )
    return labels


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_component_labels(edges: MaterializedTable, seed: int) -> MaterializedTable:
    adjacency = edges.rows.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour = expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS near")
    pointers = store(
        adjacency.groupBy("node").agg(min_neighbour).coalesce(edges.tasks), "pointers"
    )
    two_hops = pointers.rows.join(pointers.join_side().toDF("near", "far"), "near")
    label_expr = f"IF(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far)"
    labels = two_hops.selectExpr("node", f"{label_expr} AS component")
    return materialize_with_count(labels, "names", pointers.count)


def _relabel(df: DataFrame, column: str, labels: MaterializedTable) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.join_side().toDF(column, "label"), column, "left")
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)


def _compose_labels(groups: MaterializedTable, merged: MaterializedTable) -> DataFrame:
    """Apply the ``merged`` labels to the existing groups and add previously ungrouped nodes."""
    new_nodes = merged.rows.join(groups.join_side(), "node", "left_anti")
    return _relabel(groups.rows, "component", merged).unionByName(new_nodes)


def _find_multi_group_postings(members: DataFrame) -> DataFrame:
    """Return the postings of multi-group buckets, flagging each largest group as ``settled``."""
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max("count").alias("n_settled"),
            max_by("component", "count").alias("largest"),
        )
        .filter("size > n_settled")
    )
    # Ties for the largest group are nondeterministic, so materialize the choice for task retries.
    joined = members.join(store(buckets, "buckets").rows, "bucket")
    return joined.withColumn("settled", expr("component = largest")).drop("largest")


def _parts(large_buckets: DataFrame, secondary_keys: Column) -> DataFrame:
    """Split large buckets by secondary key and return the postings of multi-group sub-buckets."""
    keyed = large_buckets.withColumn("key", explode(secondary_keys))
    sub_buckets = keyed.selectExpr(
        "xxhash64(bucket, key) AS bucket", "posting", "component"
    )
    return store(_find_multi_group_postings(sub_buckets), "postings").rows


def _generate_hub_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Pair each group with the hubs of two eligible buckets: its largest and a pseudo-random one.

    Near-duplicates share most of their buckets, so the others would only yield redundant pairs. A
    bucket's hub is its most central posting in the first iteration, and a posting outside its
    largest group in later iterations.
    """

    def select_bucket_expr(order_by: str) -> str:
        return (
            f"min_by(struct(bucket, posting), struct({order_by}, bucket, {tiebreaker}))"
        )

    tiebreaker = f"xxhash64(posting.node, {iteration})"
    eligible = postings.filter(expr("size - n_settled") > PAIRS_PER_POSTING)
    hub_priority = "settled" if iteration else "-posting.centrality"
    rank = f"struct({hub_priority}, {tiebreaker})"
    hubs = eligible.groupBy("bucket").agg(
        expr(f"min_by(struct(posting, component), {rank}) hub")
    )
    bucket_exprs = ", ".join(
        map(select_bucket_expr, ("n_settled - size", f"xxhash64(bucket, {iteration})"))
    )
    selected = eligible.groupBy("component").agg(
        expr(f"array_distinct(array({bucket_exprs})) AS visits")
    )
    probes = selected.select("component", inline("visits"))
    pairs = lookup_join(probes, hubs, "bucket").filter("component <> hub.component")
    return pairs.selectExpr(
        "posting AS one", "hub.posting AS other", "false AS exhaustive"
    )


def _generate_cross_group_pairs(postings: DataFrame) -> DataFrame:
    """Pair the postings of different groups in each bucket.

    The join is salted by ``cell``. Postings flagged ``settled`` go to negative cells, and only the
    others are replicated across cells, so two postings of a bucket's largest group are never paired.
    """
    num_settled_cells = f"(n_settled DIV {CELL_POSTINGS} + 1)"
    num_unsettled_cells = f"((size - n_settled) DIV {CELL_POSTINGS} + 1)"
    node_hash = "xxhash64(posting.node)"
    salted = postings.selectExpr(
        "bucket",
        f"IF(settled, -1 - pmod({node_hash}, {num_settled_cells}), pmod({node_hash}, {num_unsettled_cells})) AS cell",
        "posting AS other",
        "component AS other_component",
    )
    replicated = postings.filter("NOT settled").selectExpr(
        "bucket",
        f"explode(sequence(-{num_settled_cells}, {num_unsettled_cells} - 1)) AS cell",
        "posting AS one",
        "component",
    )
    joined = replicated.join(salted, ["bucket", "cell"])
    cross_group_pairs = joined.filter("cell < 0 OR component < other_component")
    return cross_group_pairs.selectExpr("one", "other", "true AS exhaustive")
