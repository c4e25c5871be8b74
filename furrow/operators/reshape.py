"""Operators that change a table's grain: deduplicate, pivot, unpivot and repeat rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_contains_key,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    when,
)

from furrow.functions.values import index_in_list, quoted
from furrow.operators.columns import require_columns
from furrow.operators.identity import NULL_TOKEN
from furrow.workspace import collect_bounded

MAX_PIVOT_COLUMNS = 10_000
_MASK_BITS = 64
_REPEATS_PER_BLOCK = 10_000


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row by ``order_by``, including its nulls.

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    require_columns(df, [*keys, *order_by])
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*map(quoted, order_by)))
    return (
        df.groupBy(*map(quoted, keys))
        .agg(first_row.alias("_first"))
        .selectExpr(
            *(("" if name in keys else "_first.") + quoted(name) for name in df.columns)
        )
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    categories: Sequence[Any] | None = None,
    fill: float = 0,
) -> DataFrame:
    """Pivot a long table to one row per key and one column per category, summing the values.

    Cells with no input rows get ``fill``. Cells with any null input are null, since their sum is
    unknown. Rows in unlisted categories are not summed, but their keys still appear in the output.
    If ``categories`` is omitted, they are collected from the data. The null category is named
    ``NA``. For more than ``MAX_PIVOT_COLUMNS`` categories, use :func:`pivot_sum_sparse`.
    """
    require_columns(df, [*keys, names_from, values_from])
    if categories is None:
        categories = _collect_categories(df, names_from)
    key_columns = [quoted(key) for key in keys]
    indexed_df = df.select(
        *key_columns,
        index_in_list(names_from, list(categories)).alias("_slot"),
        col(quoted(values_from)).cast("double").alias("_value"),
    )
    if not categories:
        return indexed_df.select(*key_columns).distinct()

    # A single shuffle computes the per-category sums and a bitmask of categories with nulls.
    aggregates, output_exprs = [], []
    for index, category in enumerate(categories):
        word, bit = divmod(index, _MASK_BITS)
        if bit == 0:
            null_condition = f"_value IS NULL AND _slot DIV {_MASK_BITS} = {word}"
            bit_mask = f"shiftleft(1L, _slot % {_MASK_BITS})"
            aggregates.append(
                f"bit_or(if({null_condition}, {bit_mask}, 0L)) AS _nulls{word}"
            )
        aggregates.append(f"sum(_value) FILTER (WHERE _slot = {index}) AS _sum{index}")
        name = quoted(NULL_TOKEN if category is None else str(category))
        total = f"coalesce(_sum{index}, {float(fill)!r}D)"
        output_exprs.append(
            f"if(getbit(_nulls{word}, {bit}) = 0, {total}, NULL) AS {name}"
        )
    aggregated_df = indexed_df.groupBy(*key_columns).agg(*map(expr, aggregates))
    return aggregated_df.selectExpr(*key_columns, *output_exprs)


def pivot_sum_sparse(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    output_col: str = "cells",
) -> DataFrame:
    """Like :func:`pivot_sum`, but return one map per key to support any number of categories.

    Map keys are the categories as strings in code point order, with ``NA`` for null. Categories
    with no input rows have no entry, and those with any null input map to null. Nothing is
    collected to the driver. Rows are pre-aggregated, so each key holds one entry per category
    regardless of its row count.
    """
    require_columns(df, [*keys, names_from, values_from])
    key_columns = [quoted(key) for key in keys]
    value = f"double({quoted(values_from)})"
    category = coalesce(col(quoted(names_from)).cast("string"), lit(NULL_TOKEN)).alias(
        "_name"
    )
    total = expr(f"if(count({value}) = count(*), sum({value}), NULL) AS _sum")
    entries = sort_array(collect_list(struct("_name", "_sum")))
    category_sums = df.groupBy(*key_columns, category).agg(total)
    return category_sums.groupBy(*key_columns).agg(
        map_from_entries(entries).alias(output_col)
    )


def expand_sparse_pivot(
    sparse_df: DataFrame, names: Sequence[str], fill: float = 0, map_col: str = "cells"
) -> DataFrame:
    """Replace a sparse pivot's map column with one wide column per category in ``names``."""
    entries = col(quoted(map_col))
    columns = (
        when(map_contains_key(entries, name), entries[name])
        .otherwise(float(fill))
        .alias(name)
        for name in names
    )
    return sparse_df.select(
        *(quoted(name) for name in sparse_df.columns if name != map_col), *columns
    )


def _collect_categories(df: DataFrame, column: str) -> list[Any]:
    rows = collect_bounded(
        df.select(quoted(column)).distinct(), MAX_PIVOT_COLUMNS, "categories"
    )
    return sorted((row[0] for row in rows), key=lambda value: (value is None, value))


def unpivot(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Unpivot same-typed ``columns`` into ``column_name`` and ``value_col``, keeping nulls."""
    key_columns = [quoted(key) for key in keys]
    if not columns:
        null_exprs = [
            "string(NULL) AS column_name",
            f"double(NULL) AS {quoted(value_col)}",
        ]
        return df.selectExpr(*key_columns, *null_exprs).filter(lit(False))
    return df.unpivot(
        key_columns, [quoted(name) for name in columns], "column_name", value_col
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, distributing large counts across tasks."""
    total = quoted(count_col)
    blocks = df.filter(f"{total} > 0").selectExpr(
        "*", f"explode(sequence(0L, {total} - 1, {_REPEATS_PER_BLOCK}L)) AS _start"
    )
    block_size = f"int(least({total} - _start, {_REPEATS_PER_BLOCK}))"
    return (
        blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("*", f"explode(array_repeat(true, {block_size})) AS _copy")
        .drop(count_col, "_start", "_copy")
    )
