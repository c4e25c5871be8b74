"""Impute missing values with the exact group median or mode, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    shiftright,
    signum,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from furrow.functions.values import is_finite, is_present, quoted
from furrow.operators.columns import require_columns
from furrow.operators.joins import lookup_join, union_sources
from furrow.operators.ranking import with_running_total
from furrow.workspace import materialize

# Number of log-scale bins per factor of e. The full double range needs fewer than 100,000 bins.
_NUM_BINS = 64


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the fill values for ``columns``, one row per group that has any valid value.

    Numeric columns use the lower median of their finite values, computed as doubles. Other columns
    use the mode of their non-null values, with ties broken by ascending string order. A column with
    no valid values gets null. Numeric and non-numeric columns take one pass each, with value counts
    partially aggregated before the shuffle.
    """
    require_columns(df, [*by, *columns])
    keys = list(map(quoted, by))
    dtypes = {name: df.schema[name].dataType for name in columns}

    def count_values(sql_type: str) -> DataFrame:
        names = [
            n
            for n in columns
            if isinstance(dtypes[n], NumericType) == (sql_type == "double")
        ]
        values = expr(
            f"array({', '.join(f'{sql_type}({quoted(name)})' for name in names)})"
        )
        unpivoted = df.select(
            *keys, posexplode(values.cast(f"array<{sql_type}>")).alias("_at", "value")
        )
        is_valid = is_finite("value") if sql_type == "double" else isnotnull("value")
        # Group by column index, which is cheaper to hash than the column name.
        counts = unpivoted.filter(is_valid).groupBy(*keys, "_at", "value").count()
        name = lit(names).cast("array<string>")[col("_at")].alias("column_name")
        return counts.select(*keys, name, "value", "count")

    group_columns = [*by, "column_name"]
    median_bin = _filter_to_median_bin(
        materialize(count_values("double"), "tallies"), group_columns
    )
    ranked = with_running_total(median_bin, group_columns, ["value"], "count")
    medians = ranked.filter("_place BETWEEN before + 1 AND before + count")
    mode_groups = count_values("string").groupBy(*keys, "column_name")
    fill_values = union_sources(
        medians.selectExpr(*keys, "column_name", "value AS number"),
        mode_groups.agg(expr("min_by(value, struct(-count, value)) AS text")),
        fill_absent=True,
    )
    entries = collect_list(struct("column_name", struct("number", "text")))
    fill_maps = fill_values.groupBy(*keys).agg(
        map_from_entries(entries).alias("_typical")
    )
    fill_columns = (
        col("_typical")[name][
            "number" if isinstance(dtype, NumericType) else "text"
        ].cast(dtype)
        for name, dtype in dtypes.items()
    )
    return fill_maps.select(*keys, *fill_columns).toDF(*by, *dtypes)


def _filter_to_median_bin(value_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the value counts in each group's median bin; ``_place`` is the median's rank within it.

    Only this bin needs to be sorted; the other bins contribute only their sizes.
    """
    keys = list(map(quoted, by))
    bin_index = floor(signum("value") * log1p(F.abs("value")) * _NUM_BINS)
    binned = value_counts.withColumn("_band", bin_index)
    group_window = Window.partitionBy(*keys)
    bin_sizes = binned.groupBy(*keys, "_band").agg(F.sum("count").alias("_size"))
    count_below = F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
    rank_in_bin = shiftright(F.sum("_size").over(group_window) + 1, 1) - count_below
    median_bins = (
        bin_sizes.withColumn("_place", rank_in_bin)
        .filter("_place BETWEEN 1 AND _size")
        .drop("_size")
    )
    return lookup_join(binned, materialize(median_bins, "bands"), [*by, "_band"])


def apply_fill_values(
    df: DataFrame,
    fill_values: DataFrame,
    by: Sequence[str],
    audit_column: str = "filled_columns",
) -> DataFrame:
    """Replace null and NaN with the group's value from ``fill_values``, if there is one.

    ``audit_column`` lists each row's imputed columns in code point order. Infinities and empty
    strings are not treated as missing. To avoid data leakage into a test set, compute
    ``fill_values`` from the training rows only.
    """
    names = sorted(name for name in fill_values.columns if name not in by)
    require_columns(df, names)
    fill_structs = fill_values.select(
        *map(quoted, by), struct(*map(quoted, names)).alias("_typical")
    )
    imputed_columns, fill_markers = {}, []
    for name in names:
        replacement = col("_typical")[name]
        should_fill = ~is_present(df.schema[name]) & replacement.isNotNull()
        imputed_columns[name] = when(should_fill, replacement).otherwise(
            col(quoted(name))
        )
        fill_markers.append(when(should_fill, name).otherwise(""))
    joined = lookup_join(df, fill_structs, by, "left")
    # Avoid array_compact: Spark would interpret every column's condition instead of using codegen.
    filled_names = array_remove(array(*fill_markers).cast("array<string>"), "")
    return joined.withColumns(imputed_columns | {audit_column: filled_names}).drop(
        "_typical"
    )


def impute(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Impute ``columns`` using :func:`compute_fill_values` on ``df``, which is read three times."""
    fill_values = compute_fill_values(
        df, [name for name in columns if name not in by], by
    )
    return apply_fill_values(df, materialize(fill_values, "typical"), by)
