"""Pairwise-complete Pearson correlations: each column pair uses the rows where both are finite.

One SQL aggregate per pair would update thousands of aggregation buffers per row. Instead, each
task reduces its rows to one set of moments per pair with matrix products, and Spark merges those.
Moments are mean-centred (Chan, Golub and LeVeque, 1983), so large offsets do not lose precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from furrow.functions.values import quoted

_MOMENTS_SCHEMA = "a int, b int, n bigint, products double, " + ", ".join(
    f"{moment}_{side} double"
    for side in "ab"
    for moment in ("mean", "squares", "low", "high")
)


class _PairMoments:
    """Moment matrices whose entry (i, j) summarizes column i over rows where i and j are finite."""

    def __init__(self, num_columns: int):
        self.n, self.mean, self.squares, self.products = np.zeros(
            (4, num_columns, num_columns)
        )
        self.low = np.full((num_columns, num_columns), np.inf)
        self.high = -self.low

    def add(self, values: np.ndarray) -> None:
        """Update the moments with a batch of rows, grouped by which of their columns are finite."""
        finite_mask = np.isfinite(values)
        packed_mask = np.packbits(finite_mask, axis=1)
        order = np.lexsort(packed_mask.T)
        group_starts = (
            np.flatnonzero(np.diff(packed_mask[order], axis=0).any(axis=1)) + 1
        )
        for row_indices in np.split(order, group_starts):
            column_mask = finite_mask[row_indices[0]]
            self._add_alike(
                np.where(column_mask, values[row_indices], 0),
                np.outer(column_mask, column_mask),
            )

    def _add_alike(self, values: np.ndarray, pair_mask: np.ndarray) -> None:
        mean = values.mean(axis=0)
        centred = values - mean
        products = centred.T @ centred
        batch_counts = pair_mask * len(values)
        weight = batch_counts / np.maximum(self.n + batch_counts, 1)
        delta = mean[:, None] - self.mean
        self.products += products + delta * delta.T * self.n * weight
        self.squares += (
            pair_mask * products.diagonal()[:, None] + delta**2 * self.n * weight
        )
        self.mean += delta * weight
        self.n += batch_counts
        np.minimum(self.low, values.min(axis=0)[:, None], out=self.low, where=pair_mask)
        np.maximum(
            self.high, values.max(axis=0)[:, None], out=self.high, where=pair_mask
        )

    def by_pair(self) -> pa.RecordBatch:
        a, b = (index.astype("int32") for index in np.triu_indices(len(self.n), 1))
        columns = {"a": a, "b": b, "n": self.n[a, b].astype("int64")}
        columns["products"] = self.products[a, b]
        for side, indices in (("a", (a, b)), ("b", (b, a))):
            for moment in ("mean", "squares", "low", "high"):
                columns[f"{moment}_{side}"] = getattr(self, moment)[indices]
        return pa.record_batch(columns)


def pairwise_correlations(df: DataFrame) -> DataFrame:
    """Return one row per column pair: ``column_a``, ``column_b``, ``pair_rows``, ``correlation``.

    The correlation is null if either column is constant over the rows where both are finite.
    """
    names = sorted(df.columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _PairMoments(len(names))
        for batch in filter(len, batches):
            moments.add(batch.to_tensor(null_to_nan=True).to_numpy())
        yield moments.by_pair()

    doubles = df.selectExpr(*(f"double({quoted(name)})" for name in names))
    # An all-null row does not affect the moments, but ensures that a task runs on empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(names)
    )
    partial_moments = doubles.union(null_row).mapInArrow(
        compute_partition_moments, _MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(expr(f"n * mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    merged = (
        partial_moments.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("pair_rows"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
            expr("sum(products + n * shift_a * shift_b) AS products"),
            expr("sqrt(sum(squares_a + n * shift_a * shift_a)) AS spread_a"),
            expr("sqrt(sum(squares_b + n * shift_b * shift_b)) AS spread_b"),
        )
    )
    return merged.select(
        *(lit(names)[col(side)].alias(f"column_{side}") for side in "ab"),
        "pair_rows",
        expr(
            "if(both_vary, try_divide(products, spread_a * spread_b), NULL) AS correlation"
        ),
    )
