"""Approximate nearest neighbour search by cosine similarity, without an all-pairs comparison.

Unit vectors are recursively partitioned into Voronoi cells around random pivots until the cells are
small. Each vector first searches its home cell, which gives an upper bound on the distance to its
neighbours. It then traverses the hierarchy again, probing every cell whose boundary lies within its
search radius. Cells are processed in tiles of bounded size, and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from furrow.operators.joins import lookup_join, union_sources
from furrow.workspace import materialize, make_rolling_materializer

CELL_ROWS = 500
# Approximate maximum number of pivots per cell, so assigning a vector takes log(n) steps.
FAN_OUT = 1_000
TILE_ROWS = 20_000

# Maximum number of elements in a single matrix product.
_MAX_PRODUCT_SIZE = 2**21
_ASSIGNMENT_SCHEMA = (
    "id bigint, vector array<float>, radius double, home bigint, cell bigint"
)


def nearest_neighbours(
    points: DataFrame,
    k: int,
    tolerance: float = 0.001,
    reach: float = 0.4,
    cell_rows: int = CELL_ROWS,
    fan_out: int = FAN_OUT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row, given a bigint ``id`` and a unit ``vector``.

    Returns ``id``, ``place`` (the rank), ``peer`` (the neighbour's ID) and their exact cosine
    ``similarity``. Candidates that could improve similarity by at most ``tolerance`` may be
    skipped. A cell is probed if its boundary lies within ``reach`` times the remaining search
    radius. A value of 1 gives full recall, but neighbours rarely lie directly across a boundary,
    so much smaller values still find nearly all of them.
    """
    initial_exprs = [
        "cast(vector AS array<float>) vector",
        "0D AS radius",
        "0L AS home",
        "0L AS cell",
    ]
    assignments = materialize(points.selectExpr("id", *initial_exprs), "points")
    num_points = assignments.count()
    num_cells = max(num_points // cell_rows, 1)
    depth = math.ceil(math.log(num_cells, fan_out))
    pivot_levels = []
    materialize_assignments = make_rolling_materializer("placed")
    for level in range(1, depth + 1):
        pivot_levels.append(
            materialize(
                _sample_pivots(assignments, num_cells ** (level / depth) / num_points),
                "pivots",
            )
        )
        assignments = materialize_assignments(
            _assign_to_child_cells(assignments, pivot_levels[-1], tile_rows)
        )

    # Duplicate vectors are interchangeable as neighbours, so keeping k + 1 loses no accuracy.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = assignments.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= k + 1
    )
    candidates = materialize(candidates.select("id", "vector", "cell"), "peers")
    home_matches = materialize(
        _top_k(_search_cells(assignments, candidates, k, tile_rows), k), "at-home"
    )

    kth_similarity = home_matches.filter(col("place") == k).select("id", "similarity")
    threshold = col("similarity") + tolerance
    radius = coalesce(reach * sqrt(2 - 2 * threshold), lit(math.inf))
    unresolved = assignments.join(kth_similarity, "id", "left").filter(
        threshold.isNull() | (threshold < 1)
    )
    probes = unresolved.withColumns(
        {"radius": radius, "home": col("cell"), "cell": expr("0L")}
    )
    materialize_probes = make_rolling_materializer("visits")
    for pivots in pivot_levels:
        probes = materialize_probes(
            _assign_to_child_cells(probes.drop("similarity"), pivots, tile_rows)
        )
    probe_matches = _search_cells(
        probes.filter("cell <> home"), candidates, k, tile_rows
    )
    return _top_k(union_sources(home_matches.drop("place"), probe_matches), k)


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "peer")
    )
    ranked = candidates.select("id", rank.alias("place"), "peer", "similarity")
    return ranked.filter(col("place") <= k)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )


def _iter_slices(table: pa.Table, num_candidates: int) -> Iterator[pa.Table]:
    batch_size = max(1, _MAX_PRODUCT_SIZE // num_candidates)
    return (
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    )


def _sample_pivots(assignments: DataFrame, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of each cell's vectors, deduplicated and at least one per cell."""
    unit_hash = pmod(xxhash64("id"), lit(2**53)) / 2**53
    fallback_pivots = assignments.groupBy("cell").agg(
        min_by("vector", unit_hash).alias("vector")
    )
    return union_sources(
        fallback_pivots,
        assignments.filter(unit_hash < fraction).select("cell", "vector"),
    ).distinct()


def _assign_to_child_cells(
    assignments: DataFrame, pivots: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign each vector to its nearest child cell and any with a boundary within its radius."""

    def assign_tile(tile: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        cell_pivots = cell_pivots.sort_by("child")
        results = []
        centres = _to_vector_matrix(cell_pivots)
        for batch in _iter_slices(tile, len(centres)):
            # Negative half squared distance to each pivot, up to a per-vector constant.
            scores = _to_vector_matrix(batch) @ centres.T - (centres**2).sum(axis=1) / 2
            nearest = scores.argmax(axis=1)
            margin = scores.max(axis=1, keepdims=True) - scores
            # The boundary lies midway between two pivots, at margin / pivot_dist from the vector.
            pivot_dist = np.sqrt(
                np.maximum(2 - 2 * centres[nearest] @ centres.T, 0) + 1e-6
            )
            in_radius = margin < pivot_dist * batch["radius"].to_numpy()[:, None]
            row_idx, pivot_idx = np.nonzero(
                in_radius | (np.arange(len(centres)) == nearest[:, None])
            )
            selected = batch.select(["id", "vector", "radius", "home"]).take(row_idx)
            results.append(
                selected.append_column("cell", cell_pivots["child"].take(pivot_idx))
            )
        return pa.concat_tables(results)

    child_pivots = pivots.withColumn("child", xxhash64("cell", "vector"))
    return _apply_to_tiles(
        assignments,
        child_pivots,
        assign_tile,
        _ASSIGNMENT_SCHEMA,
        tile_rows,
        cut_offered=False,
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` candidates for each query vector in each tile of its assigned cell."""

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_ids = candidate_block["id"].to_numpy()
        candidate_vectors = _to_vector_matrix(candidate_block)
        tile_k, results = min(k, len(candidate_block)), []
        for batch in _iter_slices(query_block, len(candidate_block)):
            query_ids = batch["id"].to_numpy()
            cosines = _to_vector_matrix(batch) @ candidate_vectors.T
            cosines[query_ids[:, None] == candidate_ids] = -np.inf
            top_idx = np.argpartition(cosines, -tile_k, axis=1)[:, -tile_k:]
            similarities = (
                np.take_along_axis(cosines, top_idx, axis=1).ravel().clip(max=1)
            )
            columns = [
                query_ids.repeat(tile_k),
                candidate_ids[top_idx].ravel(),
                similarities,
            ]
            results.append(pa.table(columns, names=["id", "peer", "similarity"]))
        return pa.concat_tables(results)

    schema = "id bigint, peer bigint, similarity double"
    queries = queries.select("id", "vector", "cell")
    return _apply_to_tiles(queries, candidates, search_tile, schema, tile_rows).filter(
        "id <> peer"
    )


def _apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
    cut_offered: bool = True,
) -> DataFrame:
    """Apply ``func`` to every pair of left and right blocks in each cell present on both sides.

    If ``cut_offered`` is false, ``right`` is kept as a single block per cell.
    """

    def count_blocks(df: DataFrame, block_col: str, split: bool) -> DataFrame:
        num_blocks = ceil(count("*") / tile_rows) if split else expr("1L")
        return df.groupBy("cell").agg(num_blocks.alias(f"{block_col}s"))

    right_block_counts = count_blocks(right, "offer_block", cut_offered)
    block_counts = count_blocks(left, "row_block", split=True).join(
        right_block_counts, "cell"
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated = lookup_join(df, block_counts, "cell").selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64({df.columns[0]}), {block_col}s) AS {block_col}",
            f"explode(sequence(0L, {other_block_col}s - 1)) AS {other_block_col}",
        )
        return replicated.groupBy("cell", "row_block", "offer_block")

    right_groups = group_by_tile(right, "offer_block", "row_block")
    tiles = group_by_tile(left, "row_block", "offer_block").cogroup(right_groups)
    return tiles.applyInArrow(func, schema)
