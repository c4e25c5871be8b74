"""Select the highest-scoring root-to-leaf paths of reply trees, using only DataFrame functions.

Paths are scored by pointer jumping. Every message starts with a pointer to its parent. Each
self-join replaces it with that ancestor's own pointer and accumulates the scores, so a tree of
depth d takes log d joins. Leaves are then ranked, and the selected ones are expanded into full
paths through the same pointers, from the longest jump to the shortest. The joins carry only ids
and scores, never message text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, row_number, struct

from furrow.llm.tables import MaterializedTable, store, materialize_at
from furrow.operators.joins import lookup_join
from furrow.workspace import scratch_path, scratch_scope

MESSAGE_KEY = ["conv_id", "message_id"]


class Threads(NamedTuple):
    """Parent-child reply relationships and message contents, both keyed by ``MESSAGE_KEY``."""

    replies: DataFrame
    messages: DataFrame


def select_best_paths(replies: DataFrame, max_paths: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``max_paths`` paths, or on all paths if None.

    ``replies`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``; other columns are
    ignored. The result has one row per path and message: ``conv_id``, the path's 1-based ``rank``,
    ``leaf_id`` and ``score``, then ``message_id`` and its 0-based ``depth``. A path's score is the
    mean of its message scores. Ties go to the longer path, then to the smaller leaf id.

    A message whose parent is null or missing is a root. Messages in or below a cycle are excluded.
    Null and NaN scores count as 0. Null is a valid id but cannot be referenced as a parent. Rows
    with the same ids are deduplicated, keeping the smallest parent id and the highest score. Empty
    input returns no rows.
    """
    if max_paths is not None and max_paths < 1:
        raise ValueError("Ask for one branch at least.")
    result_path = scratch_path(replies.sparkSession, "paths")
    with scratch_scope(replies.sparkSession):
        messages = replies.groupBy(MESSAGE_KEY).agg(
            F.min("parent_id").alias("ancestor"),
            lit(1).cast("bigint").alias("length"),
            expr("max(nanvl(coalesce(double(score), 0), 0)) AS total"),
        )
        messages = store(messages, "messages").rows
        path_totals, jump_tables = _compute_path_totals(messages)
        parents = messages.selectExpr("conv_id", "ancestor AS message_id")
        parents = parents.filter("message_id IS NOT NULL").distinct()
        path_nodes = _rank_leaves(
            lookup_join(path_totals, parents, MESSAGE_KEY, "left_anti"), max_paths
        )
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            path_nodes = _with_ancestors(path_nodes, jump_table, 2**level)
        return materialize_at(path_nodes, result_path).rows


def turns_to_threads(turns: DataFrame) -> Threads:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply threads.

    Each row replies to the previous one. Null turns sort first, and ties are ordered by role and
    text, so duplicate rows are preserved. Text is shuffled only for tied rows.
    """
    turn_key = ["conv_id", "turn"]
    turn_counts = store(turns.groupBy(turn_key).count(), "turns").rows
    message_id = struct("turn", "tie").alias("message_id")
    ids = turn_counts.withColumn("tie", expr("explode(sequence(1, int(count)))"))
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    replies = ids.select("conv_id", message_id, expr("0 score")).withColumn(
        "parent_id", previous_id
    )

    texts = turns.select(*turn_key, "role", "text")
    duplicate_keys = turn_counts.filter("count > 1")
    numbered = texts.withColumn("tie", lit(1))
    if not duplicate_keys.isEmpty():
        duplicate_keys = store(duplicate_keys, "ties").rows
        tie_index = row_number().over(
            Window.partitionBy(turn_key).orderBy("role", "text")
        )
        tied_turns = lookup_join(
            texts, duplicate_keys, turn_key, "left_semi"
        ).withColumn("tie", tie_index)
        numbered = lookup_join(numbered, duplicate_keys, turn_key, "left_anti").union(
            tied_turns
        )
    return Threads(replies, numbered.select("conv_id", message_id, "role", "text"))


def _compute_path_totals(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path ``length`` and ``total``, and jump tables for 1, 2, 4, ... hops."""
    resolved, pending = _split_by_root_reached(messages)
    jump_tables = []
    while pending.count:
        jump_tables.append(pending.rows.select(*MESSAGE_KEY, "ancestor"))
        ancestors = resolved.union(pending.rows).toDF(
            "conv_id", "ancestor", "next", "steps", "gain"
        )
        advanced = lookup_join(
            pending.rows, ancestors, ["conv_id", "ancestor"], "left"
        ).selectExpr(
            *MESSAGE_KEY,
            "next AS ancestor",
            "length + coalesce(steps, 0) AS length",
            "total + coalesce(gain, 0) AS total",
        )
        newly_resolved, still_pending = _split_by_root_reached(
            store(advanced, "ancestors").rows
        )
        # In a tree, every join resolves at least one message, so no progress means only cycles remain.
        if still_pending.count == pending.count:
            break
        resolved = resolved.union(newly_resolved)
        pending = still_pending
    return resolved, jump_tables


def _split_by_root_reached(messages: DataFrame) -> tuple[DataFrame, MaterializedTable]:
    return messages.filter("ancestor IS NULL"), MaterializedTable(
        messages.filter("ancestor IS NOT NULL")
    )


def _rank_leaves(leaves: DataFrame, max_paths: int | None) -> DataFrame:
    """Rank each conversation's leaves and keep the top ``max_paths``, or all of them if None.

    Spark applies the limit within each partition before the shuffle, so wide trees are cheap.
    """
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("depth"), "leaf_id"
    )
    path_exprs = [
        "message_id AS leaf_id",
        "total / length AS score",
        "message_id",
        "length - 1 depth",
    ]
    paths = leaves.selectExpr("conv_id", *path_exprs)
    rank = row_number().over(rank_window)
    ranked = paths.select("conv_id", rank.alias("rank"), *paths.columns[1:])
    return ranked if max_paths is None else ranked.filter(col("rank") <= max_paths)


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each path node's ancestor ``distance`` levels up, if it has one."""
    offset = expr(
        f"explode(IF(depth >= {distance}, array(0L, {distance}L), array(0L)))"
    )
    expanded = lookup_join(path_nodes, jump_table, MESSAGE_KEY, "left").withColumn(
        "rise", offset
    )
    updates = {
        "message_id": "IF(rise = 0, message_id, ancestor)",
        "depth": "depth - rise",
    }
    return expanded.withColumns(
        {name: expr(sql) for name, sql in updates.items()}
    ).select(path_nodes.columns)
