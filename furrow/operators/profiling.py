"""Column profiling: cardinality and constant column detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from furrow.functions.values import quoted
from furrow.operators.columns import require_columns, select_columns

# HyperLogLog sketches use 2**14 registers, giving a standard error of 0.8 percent.
SKETCH_PRECISION = 14

_PROBE_ROWS = 2_000


def positions_to_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position``, an index into ``columns``, with ``column_name``."""
    name_col = lit(list(columns))[col("position")].alias("column_name")
    return df.select(
        *(name_col if column == "position" else quoted(column) for column in df.columns)
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, with one row per group and column.

    Each keyword argument is a SQL aggregate template with ``{0}`` as the column placeholder.
    """
    require_columns(df, [*by, *columns])
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    structs = ", ".join(f"struct({fields.format(quoted(name))})" for name in columns)
    group_columns = [quoted(name) for name in by]
    summary_df = (
        df.groupBy(*group_columns)
        .agg(expr(f"array({structs}) AS _summaries"))
        .selectExpr(*group_columns, "posexplode(_summaries) AS (position, _summary)")
        .selectExpr(*group_columns, "position", "_summary.*")
    )
    return positions_to_column_names(summary_df, columns)


# True if a column has at least two distinct values, including null. Avoids a distinct count.
_VARIES_SQL = "(NOT min({0}) <=> max({0}) OR count({0}) NOT IN (0, count(*)))"


def column_variation(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``varies`` flag and the group's ``row_count`` for each group and column."""
    return summarize_columns(df, columns, by, row_count="count(*)", varies=_VARIES_SQL)


def constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that are constant in a materialized table.

    Columns that vary in the first rows are ruled out early; only the rest need a full scan.
    """
    for scan_df in (df.limit(_PROBE_ROWS), df):
        variation = column_variation(scan_df, columns).collect() if columns else []
        columns = [row.column_name for row in variation if not row.varies]
    return columns


def drop_constant_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns with fewer than two distinct values, except those in ``keep``.

    The output schema depends on the data, so this eagerly scans ``df`` once.
    """
    require_columns(df, keep)
    candidates = [name for name in df.columns if name not in keep]
    if not candidates:
        return df
    variation = column_variation(df, candidates).collect()
    constant_names = {row.column_name for row in variation if not row.varies}
    return select_columns(
        df, (name for name in df.columns if name not in constant_names)
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact ``distinct_values`` per column. Null and NaN each count as one value.

    Columns are unpivoted into one field per data type. This preserves types and lets a single
    aggregation, partitioned evenly by value, cover all columns.
    """
    names, array_exprs, value_exprs = [], [], []
    for type_idx, type_name in enumerate(
        dict.fromkeys(dtype for _, dtype in df.dtypes)
    ):
        columns_of_type = [name for name, dtype in df.dtypes if dtype == type_name]
        array_exprs.append(
            f"array({', '.join(map(quoted, columns_of_type))}) AS values{type_idx}"
        )
        value_exprs.append(f"get(values{type_idx}, position - {len(names)})")
        names += columns_of_type
    distinct_df = (
        df.selectExpr(*array_exprs)
        .selectExpr("*", f"explode(sequence(0, {len(names) - 1})) AS position")
        .selectExpr("position", *value_exprs)
        .distinct()
    )
    all_positions = df.sparkSession.range(len(names), numPartitions=1)
    distinct_counts = (
        distinct_df.selectExpr("position", "1 AS found")
        .union(all_positions.selectExpr("int(id)", "0"))
        .groupBy("position")
        .agg(F.sum("found").alias("distinct_values"))
    )
    return positions_to_column_names(distinct_counts, names)


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Estimate ``distinct_values`` per column in one pass that shuffles only HLL sketches.

    ``null_count`` and ``is_constant`` are exact. Values are hashed first because the sketch
    would otherwise skip nulls and empty strings.
    """
    return summarize_columns(
        df,
        df.columns,
        null_count="count(*) - count({0})",
        distinct_values=f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{0}}), {SKETCH_PRECISION}))",
        is_constant=f"NOT {_VARIES_SQL}",
    )
