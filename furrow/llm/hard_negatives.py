"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

A negative that scores nearly as high as the positive is probably mislabelled, and one far below it
provides no training signal. Each anchor-positive pair therefore defines a score window, and the
top-scoring rows within it are selected.

Candidates are hash-partitioned into shards and anchors into batches, both of bounded size
regardless of label skew. Each task searches one shard's :mod:`furrow.llm.hyperplane_tree` for one
batch, and Spark merges the per-shard top-k results. The result is exact. Positives are found the
same way with an unbounded window, but labels are first hashed to separate shard-by-batch grids, so
that an anchor skips the shards of other labels.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from furrow.llm.batches import flatten_list_array, release_memory
from furrow.llm.hyperplane_tree import HyperplaneTree
from furrow.llm.tables import MaterializedTable, store

# Approximate number of weights per task, for candidates and anchors respectively.
SHARD_WEIGHTS = 2**19
BATCH_WEIGHTS = 2**20
# Number of anchors per vectorized tree search within a task.
ANCHOR_BATCH_SIZE = 512
# With more grids than shards, frequent labels rarely collide, while rare labels still share a grid.
GRIDS_PER_SHARD = 4

_ROW_SIZE_EXPR = "size(weights) + 1"
_UNBOUNDED_WINDOW_EXPR = (
    f"array(named_struct('low', {-(2**62)}L, 'high', {2**62}L)) AS windows"
)


def quantize_labelled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` to integer ``weights`` as floor(scale * x), keeping the id and label.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    weights = f"transform(embedding, x -> floor({scale} * double(x))) AS weights"
    return embeddings.filter(is_finite).selectExpr("vec_id", "label", weights)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Find the top ``negatives`` for each anchor and each of its top ``positives``.

    ``vectors`` has an integer ``vec_id``, a ``label`` and an array of integer ``weights``, and
    ``is_anchor`` is a predicate on those columns. Scores are inner products with the anchor.
    Positives are other rows with the same label. Negatives have a different label and a score
    within the inclusive ``percent`` range of the positive's score, so a positive scoring below 0
    has none. Returns ``anchor_id``, ``positive_id``, a one-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Ties go to the smaller id. Rows with a null id, label or array are dropped; null weights are
    treated as 0 and shorter arrays are zero-padded. Rows are deduplicated by id, keeping the first
    ordered by label and weights. Empty input returns no rows, and other columns are ignored.
    Vectors may have any length, but weights that could overflow a 64-bit score are rejected.
    """
    if positives < 1 or negatives < 1 or not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(
            "Counts must be positive, and the percentages must rise within 0 to 100."
        )
    typed = vectors.selectExpr(
        "bigint(vec_id)", "label", "CAST(weights AS array<bigint>)"
    )
    deduplicated = (
        typed.dropna()
        .groupBy("vec_id")
        .agg(expr("min(struct(label, weights)) AS first"))
    )
    candidates = store(deduplicated.select("vec_id", "first.*"), "vectors")
    anchors = MaterializedTable(candidates.rows.filter(is_anchor))
    num_shards = candidates.total(expr(_ROW_SIZE_EXPR)) // SHARD_WEIGHTS + 1
    num_batches = anchors.total(expr(_ROW_SIZE_EXPR)) // BATCH_WEIGHTS + 1

    unbounded_anchors = anchors.rows.selectExpr("*", _UNBOUNDED_WINDOW_EXPR)
    by_label = assign_grids_by_label(
        candidates.rows, unbounded_anchors, GRIDS_PER_SHARD * num_shards
    )
    top_positives = _top_k_per_window(*by_label, positives, same_label=True)
    low, high = (f"CAST(score AS decimal(19)) * {pct} / 100" for pct in percent)
    pairs = top_positives.selectExpr(
        "anchor_id",
        "rank - 1 AS slot",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"bigint(ceil({low})) AS low",
        f"bigint(floor({high})) AS high",
    )
    pairs = store(pairs.filter("positive_score >= 0"), "positives")
    windows = pairs.rows.groupBy(col("anchor_id").alias("vec_id")).agg(
        sort_array(collect_list(struct("slot", "low", "high"))).alias("windows")
    )
    single_grid_cols = {
        "grid": lit(0),
        "shards": lit(num_shards),
        "batches": lit(num_batches),
    }
    bounded_anchors = anchors.rows.join(windows, "vec_id").withColumns(single_grid_cols)
    top_negatives = _top_k_per_window(
        candidates.rows.withColumns(single_grid_cols),
        bounded_anchors,
        negatives,
        same_label=False,
    )
    return top_negatives.join(pairs.join_side(), ["anchor_id", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def assign_grids_by_label(
    candidates: DataFrame, anchors: DataFrame, num_grids: int
) -> list[DataFrame]:
    """Add each label's ``grid`` and that grid's ``shards`` and ``batches`` counts to both tables.

    Each grid is partitioned according to its own size, so a hot label does not cause skew.
    Candidates in a grid without anchors are dropped.
    """
    grid = pmod(xxhash64("label"), lit(num_grids)).cast("int")
    grid_candidates, grid_anchors = (
        df.withColumn("grid", grid) for df in (candidates, anchors)
    )

    def count_partitions(df: DataFrame, target_size: int, alias: str) -> DataFrame:
        return df.groupBy("grid").agg(
            expr(f"int(sum({_ROW_SIZE_EXPR}) DIV {target_size}) + 1 {alias}")
        )

    shard_counts = count_partitions(grid_candidates, SHARD_WEIGHTS, "shards")
    batch_counts = count_partitions(grid_anchors, BATCH_WEIGHTS, "batches")
    grid_sizes = store(shard_counts.join(batch_counts, "grid"), "grids").join_side()
    return [df.join(grid_sizes, "grid") for df in (grid_candidates, grid_anchors)]


def _top_k_per_window(
    candidates: DataFrame, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return ``rank``, ``vec_id`` and ``score`` of the top ``k`` rows per anchor and window slot."""

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        """Hash each row to one ``partition_col`` value and replicate it across ``replica_col``."""
        count_cols = {"shard": "shards", "batch": "batches"}
        return df.selectExpr(
            "* EXCEPT (shards, batches)",
            f"int(pmod(xxhash64(vec_id), {count_cols[partition_col]})) AS {partition_col}",
            f"explode(sequence(0, {count_cols[replica_col]} - 1)) AS {replica_col}",
        )

    anchor_df = partition_and_replicate(anchors, "batch", "shard")
    candidate_df = partition_and_replicate(candidates, "shard", "batch")
    # Both sides derive from the same table, so re-alias the columns to disambiguate the cogroup.
    candidate_df = candidate_df.toDF(*candidate_df.columns)
    hits = (
        anchor_df.groupBy("grid", "shard", "batch")
        .cogroup(candidate_df.groupBy("grid", "shard", "batch"))
        .applyInArrow(
            lambda batch, shard: _search_shard(batch, shard, k, same_label),
            "anchor_id bigint, slot bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
        desc("score"), "vec_id"
    )
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    columns = ["vec_id", "label", "weights"]
    combined = pa.concat_tables(
        [shard.select(columns).sort_by("vec_id"), batch.select(columns)]
    )
    label_codes = (
        combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ids, anchor_ids = np.split(combined["vec_id"].to_numpy(), [len(shard)])
    labels, anchor_labels = np.split(label_codes, [len(shard)])
    matrix = _to_padded_matrix(
        combined["weights"], flatten_list_array(combined["weights"])
    )
    weights, queries = np.split(matrix, [len(shard)])
    bounds = pc.list_flatten(batch["windows"])
    # Anchors with fewer windows are padded with empty ones (low=1, high=0).
    low = _to_padded_matrix(
        batch["windows"], pc.struct_field(bounds, "low").to_numpy(), filler=1
    )
    high = _to_padded_matrix(
        batch["windows"], pc.struct_field(bounds, "high").to_numpy()
    )

    def is_eligible(start: int, active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        anchor_rows = start + active[:, None]
        labels_match = anchor_labels[anchor_rows] == labels[rows]
        return (
            labels_match & (anchor_ids[anchor_rows] != ids[rows])
            if same_label
            else ~labels_match
        )

    tree = HyperplaneTree(weights)
    hits = [np.empty((4, 0), np.int64)]
    for start in range(0, len(batch), ANCHOR_BATCH_SIZE):
        chunk = slice(start, start + ANCHOR_BATCH_SIZE)
        result = tree.search(
            queries[chunk], low[chunk], high[chunk], k, partial(is_eligible, start)
        )
        anchor_idx, slot, _ = hit_idx = np.nonzero(result.rows >= 0)
        hits.append(
            [
                anchor_ids[start + anchor_idx],
                slot,
                ids[result.rows[hit_idx]],
                result.scores[hit_idx],
            ]
        )
    release_memory()
    return pa.table(list(np.hstack(hits)), ["anchor_id", "slot", "vec_id", "score"])


def _to_padded_matrix(
    lists: pa.ChunkedArray, values: np.ndarray, filler: int = 0
) -> np.ndarray:
    """Reshape the flattened ``values`` into one row per list, right-padded with ``filler``."""
    lengths = pc.list_value_length(lists).to_numpy()
    has_value = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.full(has_value.shape, filler, np.int64)
    matrix[has_value] = values
    return matrix
