"""Exact running totals, ranks and medians for groups too large for one task.

A window function sorts each group in a single task. These operators instead split the sort order
into range buckets and offset each bucket by the total of the preceding ones, so only one bucket has
to fit in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
)

from furrow.operators.joins import lookup_join
from furrow.workspace import materialize

Order = Sequence[str | Column]


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    weight: str | None = None,
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add ``before`` (the exclusive running total within a group) and ``total`` (the group total).

    Each row has weight 1 unless ``weight`` names a column. ``order`` must have no ties within a
    group. To avoid a range shuffle, pass ``bucket_expr``: an evenly distributed bucket number that
    is non-decreasing in ``order``.
    """
    if bucket_expr is None:
        # Range bounds are sampled, so materialize to give both branches the same buckets.
        partitioned = df.repartitionByRange(*by, *order).withColumn(
            "_slice", spark_partition_id()
        )
        bucketed = materialize(partitioned, "slices")
    else:
        bucketed = df.withColumn("_slice", bucket_expr)

    row_weight = lit(1) if weight is None else col(weight)
    preceding_rows = (Window.unboundedPreceding, -1)
    # This window has one row per bucket, so it stays small even when ``by`` is empty.
    bucket_window = Window.partitionBy(*by).orderBy("_slice")
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, "_slice")
        .agg(F.sum(row_weight).alias("_weight"))
        .select(
            *by,
            "_slice",
            F.sum("_weight")
            .over(bucket_window.rowsBetween(*preceding_rows))
            .alias("_offset"),
            F.sum("_weight").over(total_window).alias("total"),
        )
    )
    row_window = (
        Window.partitionBy(*by, "_slice").orderBy(*order).rowsBetween(*preceding_rows)
    )
    zero = lit(0)
    running_total = coalesce("_offset", zero) + coalesce(
        F.sum(row_weight).over(row_window), zero
    )
    with_offsets = lookup_join(bucketed, offsets, [*by, "_slice"], "left")
    return with_offsets.withColumn("before", running_total).drop("_slice", "_offset")


def exact_median(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``median`` and its ``value_count``, ignoring nulls."""
    counts = (
        df.filter(isnotnull(column)).groupBy(*by, column).agg(count("*").alias("_rows"))
    )
    cumulative_counts = with_running_total(counts, by, [column], "_rows")
    # Keep the one or two values that cover the middle positions.
    middle_values = cumulative_counts.filter(
        "before <= total DIV 2 AND before + _rows > (total - 1) DIV 2"
    )
    return middle_values.groupBy(*by).agg(
        avg(column).alias("median"), F.max("total").alias("value_count")
    )
