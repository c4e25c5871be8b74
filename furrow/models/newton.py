"""Newton steps for models with high-dimensional, sparse features.

Each task pre-aggregates the non-zero gradient and Hessian entries, Spark sums the partial results,
and the conjugate gradient method solves the sparse system. The step is exact, so a few passes are
enough to converge whether a category has ten levels or a hundred thousand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
# A pass raises an error rather than truncating if its models have more non-zero entries than this.
MAX_ENTRIES = 30_000_000

# Sentinel index: this column holds the gradient, and the entry at this row and column is the loss.
MARGIN_INDEX = -1

_ENTRY_KEY = ["model", "row", "column"]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class Weights(NamedTuple):
    """Sparse coefficient vector indexed by sorted term IDs. Missing terms default to 0."""

    terms: np.ndarray = np.empty(0, np.int64)
    values: np.ndarray = np.empty(0)

    def of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(np.shape(terms))
        indices = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, self.values[indices], 0)


class NewtonSystem(NamedTuple):
    """The aggregated loss, gradient and Hessian of one model.

    The Hessian is stored as its diagonal plus one entry per symmetric off-diagonal pair.
    """

    terms: np.ndarray
    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def step(self, weights: np.ndarray, penalty: np.ndarray | float) -> np.ndarray:
        """Solve for the Newton step from ``weights`` under a ridge ``penalty``."""
        diagonal = self.diagonal + penalty
        size = len(self.terms)
        step = np.zeros(size)
        residual = -(self.gradient + penalty * weights)
        direction = residual / diagonal
        sq_norm = initial_sq_norm = residual @ direction
        while sq_norm > 1e-26 * initial_sq_norm:
            hessian_product = diagonal * direction
            hessian_product += np.bincount(
                self.rows, self.values * direction[self.columns], size
            )
            hessian_product += np.bincount(
                self.columns, self.values * direction[self.rows], size
            )
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            prev_sq_norm = sq_norm
            sq_norm = residual @ (residual / diagonal)
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        return step


def build_sparse_entries(model_id: int, rows, columns, values) -> pa.Table:
    """Build a table of non-zero entries from broadcastable arrays.

    Pass each pair of terms in one order only.
    """
    rows, columns, values = np.broadcast_arrays(*np.atleast_1d(rows, columns, values))
    is_nonzero = values != 0
    model_ids = np.full(np.count_nonzero(is_nonzero), model_id)
    return pa.table(
        [model_ids, rows[is_nonzero], columns[is_nonzero], values[is_nonzero]],
        [*_ENTRY_KEY, "value"],
    )


def sum_systems(
    df: DataFrame, entries_of: Callable[[pa.RecordBatch], Iterable[pa.Table]]
) -> dict[int, NewtonSystem]:
    """Sum the sparse entries of all batches of ``df`` into one Newton system per model.

    ``entries_of`` maps a batch to tables built with :func:`build_sparse_entries`.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = build_sparse_entries(0, MARGIN_INDEX, MARGIN_INDEX, 0.0)
        for batch in filter(len, batches):
            combined = pa.concat_tables([total, *entries_of(batch)])
            grouped = combined.group_by(_ENTRY_KEY, use_threads=False)
            total = grouped.aggregate([("value", "sum")]).rename_columns(
                total.column_names
            )
        yield from total.to_batches()

    partial_sums = df.mapInArrow(
        aggregate_partition, "model bigint, row bigint, column bigint, value double"
    )
    totals = (
        partial_sums.groupBy(_ENTRY_KEY)
        .agg(F.sum("value"))
        .limit(MAX_ENTRIES + 1)
        .toArrow()
    )
    if len(totals) > MAX_ENTRIES:
        raise ValueError(
            f"Over {MAX_ENTRIES:,} pairs of terms occur together in the models."
        )
    model_ids, *columns = (
        column.to_numpy() for column in totals.sort_by("model").columns
    )
    unique_ids, offsets = np.unique(model_ids, return_index=True)
    model_entries = zip(*(np.split(column, offsets[1:]) for column in columns))
    return {
        model_id: _build_system(*entries)
        for model_id, entries in zip(unique_ids.tolist(), model_entries)
    }


def _build_system(
    row_terms: np.ndarray, column_terms: np.ndarray, values: np.ndarray
) -> NewtonSystem:
    is_loss = row_terms == MARGIN_INDEX
    is_gradient = column_terms == MARGIN_INDEX
    terms = np.union1d(row_terms[~is_loss], column_terms[~is_gradient])
    rows = np.searchsorted(terms, row_terms)
    columns = np.searchsorted(terms, column_terms)
    on_diagonal = row_terms == column_terms
    gradient, diagonal = (
        np.bincount(rows[mask & ~is_loss], values[mask & ~is_loss], len(terms))
        for mask in (is_gradient, on_diagonal)
    )
    off_diagonal = ~(is_gradient | on_diagonal)
    loss = values[is_loss].sum()
    return NewtonSystem(
        terms,
        loss,
        gradient,
        diagonal,
        rows[off_diagonal],
        columns[off_diagonal],
        values[off_diagonal],
    )
