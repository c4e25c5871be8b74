"""Exact top-k search by integer inner product, with block-max pruning.

Documents are sorted by id and split into blocks. Each block stores the min and max weight per term,
which bound the score of any document in it. Each query visits blocks in descending bound order,
scores a whole block from its forward index, and stops at the first bound below its k-th score
(Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning", 2024).

Documents are sharded by id range and queries are split into batches, both of bounded size, and each
task searches one shard for one batch. Without a global threshold, a shard would compute its local
top k however low the scores are. A first pass therefore scores only the highest-bound block of each
shard, and the k-th best of those scores becomes the initial pruning threshold for all shards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from furrow.llm.batches import flatten_list_array
from furrow.llm.tables import store
from furrow.operators.ranking import with_running_total

# Approximate number of document weights and query weights held by one task.
SHARD_WEIGHTS = 2**19
BATCH_WEIGHTS = 2**20
# Number of queries searched together in one vectorized batch within a task.
QUERY_BATCH_SIZE = 256

_SENTINEL_SCORE = -(2**63) + 1


class Hits(NamedTuple):
    """Index rows and scores for each query, best first. A row of -1 marks an empty slot."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_scored: int


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize ``embedding`` to integer ``weights`` as floor(scale * x), keeping ``vec_id``.

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    weights = f"transform(embedding, x -> floor({scale} * double(x))) AS weights"
    return embeddings.filter(is_finite).selectExpr("vec_id", weights)


def top_k(
    queries: DataFrame, documents: DataFrame, k: int = 10, block_size: int = 32
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``weights``; other columns are
    ignored. A query never matches a document with the same id, and ties go to the smaller id. Rows
    with a null id or null weights are dropped. Vectors may have any length; null elements count as
    0 and shorter vectors are zero-padded. Each copy of a duplicate document gets its own rank,
    while queries with the same id share one ranking. Weights large enough to overflow a 64-bit
    score raise an error. The result is empty if either input is empty.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be positive.")
    queries = _select_valid_vectors(queries)
    documents = _select_valid_vectors(documents)
    num_batches = _parts(queries, BATCH_WEIGHTS)
    num_shards = _parts(documents, SHARD_WEIGHTS)
    grouped_documents = _replicate_across_grid(
        shard_by_id_range(documents, num_shards), "batch", num_batches
    )
    batch_id = pmod(xxhash64("vec_id", "weights"), lit(num_batches)).cast("int")
    batched_queries = queries.distinct().withColumn("batch", batch_id)

    def search_and_rank(query_df: DataFrame, visits: int | None = None) -> DataFrame:
        cogrouped = _replicate_across_grid(query_df, "shard", num_shards).cogroup(
            grouped_documents
        )
        hits = cogrouped.applyInArrow(
            lambda query_batch, shard: _search_shard(
                query_batch, shard, k, block_size, visits
            ),
            "vec_id bigint, copies bigint, query_id bigint, score bigint",
        )
        return _rank_hits(hits, k)

    initial_queries = batched_queries.withColumn("to_beat", lit(_SENTINEL_SCORE))
    if num_shards == 1:
        return search_and_rank(initial_queries)
    kth_hits = search_and_rank(initial_queries, visits=k // block_size + 1).filter(
        col("rank") == k
    )
    thresholds = store(
        kth_hits.selectExpr("query_id AS vec_id", "score - 1 AS to_beat"), "floors"
    )
    return search_and_rank(
        batched_queries.join(thresholds.join_side(), "vec_id", "left")
    )


def shard_by_id_range(documents: DataFrame, shards: int) -> DataFrame:
    """Deduplicate documents, count their ``copies`` and assign evenly sized shards by id range."""
    deduplicated = documents.groupBy("vec_id", "weights").agg(
        count("*").alias("copies")
    )
    if shards == 1:
        return deduplicated.withColumn("shard", lit(0))
    numbered = with_running_total(deduplicated, [], ["vec_id", "weights"])
    return numbered.selectExpr(
        *deduplicated.columns, f"int(before DIV (total DIV {shards} + 1)) shard"
    )


class BlockIndex:
    """Block-max index for one shard, with a forward index and per-term min and max per block."""

    def __init__(self, sorted_ids: np.ndarray, weights: np.ndarray, block_size: int):
        self.size = len(sorted_ids)
        self.rows = np.arange(self.size + -self.size % block_size).reshape(
            -1, block_size
        )
        # Pad the last block by repeating its last document, which does not change its min or max.
        self.ids = sorted_ids.take(self.rows, mode="clip")
        self.forward = weights.take(self.rows, axis=0, mode="clip")
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.magnitudes = np.abs(weights, dtype=float).max(axis=0, initial=0)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        to_beat: np.ndarray | int = _SENTINEL_SCORE,
        visits: int | None = None,
    ) -> Hits:
        """Return each query's top hits above ``to_beat``, in at most ``visits`` blocks if set."""
        if (np.abs(queries, dtype=float) @ self.magnitudes >= 2.0**62).any():
            raise ValueError("The weights are too large for exact 64-bit scores.")
        rows = np.full((len(queries), k), -1)
        scores = np.full((k, len(queries)), to_beat).T
        blocks_scored = 0
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + QUERY_BATCH_SIZE)
            query_batch = query_ids[batch_slice], queries[batch_slice]
            blocks_scored += self._visit(
                *query_batch, rows[batch_slice], scores[batch_slice], visits
            )
        return Hits(rows, scores, blocks_scored)

    def _visit(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        best_rows: np.ndarray,
        best_scores: np.ndarray,
        visits: int | None,
    ) -> int:
        """Update ``best_rows`` and ``best_scores`` in place; return the number of blocks scored."""
        # For a negative query weight, the upper bound comes from the term's minimum weight.
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        active, blocks_scored = np.arange(len(queries)), 0
        for next_blocks in np.argsort(-bounds, axis=1).T[:visits]:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            blocks_scored += len(blocks)
            scores = np.einsum("qdt,qt->qd", self.forward[blocks], queries[active])
            rows = self.rows[blocks]
            scores[
                (rows >= self.size) | (self.ids[blocks] == query_ids[active, None])
            ] = _SENTINEL_SCORE

            has_candidate = scores.max(axis=1) >= best_scores[active, -1]
            to_update = active[has_candidate]
            rows = np.hstack([best_rows[to_update], rows[has_candidate]])
            scores = np.hstack([best_scores[to_update], scores[has_candidate]])
            order = np.lexsort((rows, -scores))[:, : best_scores.shape[1]]
            best_rows[to_update] = np.take_along_axis(rows, order, axis=1)
            best_scores[to_update] = np.take_along_axis(scores, order, axis=1)
        return blocks_scored


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id)", "CAST(weights AS array<bigint>)"
    ).dropna()


def _parts(vectors: DataFrame, weights_per_partition: int) -> int:
    row_count, max_length = vectors.agg(count("*"), F.max(size("weights"))).first()
    return row_count * (max_length or 1) // weights_per_partition + 1


def _replicate_across_grid(
    df: DataFrame, axis_column: str, num_partitions: int
) -> GroupedData:
    """Replicate rows to every partition of ``axis_column``, then group by shard and batch."""
    partition_ids = explode(sequence(lit(0), lit(num_partitions - 1)))
    return df.withColumn(axis_column, partition_ids).groupBy("shard", "batch")


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, block_size: int, visits: int | None
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    doc_ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    weights = _to_matrix(
        pa.chunked_array([*shard["weights"].chunks, *queries["weights"].chunks])
    )
    index = BlockIndex(doc_ids, weights[: len(doc_ids)], block_size)
    thresholds = queries["to_beat"].fill_null(_SENTINEL_SCORE).to_numpy()
    rows, scores, _ = index.search(
        query_ids, weights[len(doc_ids) :], k, thresholds, visits
    )
    query_idx, rank_idx = np.nonzero(rows >= 0)
    hits = shard.select(["vec_id", "copies"]).take(rows[query_idx, rank_idx])
    return hits.append_column("query_id", [query_ids[query_idx]]).append_column(
        "score", [scores[query_idx, rank_idx]]
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hits.withColumn("copy", expr(f"explode(sequence(1, least(copies, {k})))"))
        .select("query_id", row_number().over(window).alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = flatten_list_array(lists)
    return matrix
