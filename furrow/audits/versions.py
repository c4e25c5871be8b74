"""Change detection between two versions of a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from furrow.functions.values import quoted
from furrow.layout import CROP_COLUMNS, PANEL_COLUMNS
from furrow.operators.joins import lookup_join, union_sources
from furrow.operators.key_filters import build_key_filter
from furrow.operators.profiling import positions_to_column_names
from furrow.workspace import materialize

_VALUE_COLUMNS = [name for name in PANEL_COLUMNS if name != "ID"]
_ROW_COUNT_EXPRS = [f"sum({side}) AS {side}" for side in ("old_rows", "new_rows")]


def compare_panels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``status``, both row counts and ``changed_columns`` for each ``ID`` in either panel.

    The status is ``added``, ``removed``, ``same`` if every row occurs equally often in both, or
    otherwise ``changed``. For a changed farm-year, ``changed_columns`` lists the columns whose sets
    of values differ. Null equals null, NaN equals NaN and 0 equals -0. Crop shares are compared in
    single precision because they derive from floating-point sums, whose last digits depend on
    summation order.

    Changes are detected by summing 128-bit row hashes per farm-year, so only the rows of changed
    farm-years are shuffled. Both panels are scanned twice and should already be materialised.
    """
    value_exprs = [
        f"float({name}) AS {name}" if name in CROP_COLUMNS else name
        for name in _VALUE_COLUMNS
    ]
    combined_df = union_sources(
        old_df.selectExpr("ID", *value_exprs, "1L AS old_rows", "0L AS new_rows"),
        new_df.selectExpr("ID", *value_exprs, "0L AS old_rows", "1L AS new_rows"),
    )
    # xxhash64 skips nulls, so include a null mask to capture their positions.
    hash_inputs = [
        array(*(isnull(quoted(name)) for name in _VALUE_COLUMNS)),
        *map(quoted, _VALUE_COLUMNS),
    ]
    sign = expr("tinyint(new_rows - old_rows)")
    signed_hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20)") * sign for seed in (1, 2)
    )
    checksum_diffs = array(*map(F.sum, signed_hashes)).alias("balances")
    status_expr = """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
        WHEN old_rows = new_rows AND balances[0] = 0 AND balances[1] = 0 THEN 'same'
        ELSE 'changed' END AS status"""
    checksums_df = combined_df.groupBy("ID").agg(
        checksum_diffs, *map(expr, _ROW_COUNT_EXPRS)
    )
    status_df = checksums_df.selectExpr("ID", status_expr, "old_rows", "new_rows")
    farm_years = materialize(
        status_df.withColumn("number", monotonically_increasing_id()), "status"
    )

    # Unpivot only the rows of changed farm-years, using a compact surrogate key in place of ID.
    changed_ids = farm_years.filter("status = 'changed'").select("ID", "number")
    prefiltered_df = combined_df.filter(
        build_key_filter(changed_ids.select("ID"))(col("ID"))
    )
    string_casts = ", ".join(f"string({quoted(name)})" for name in _VALUE_COLUMNS)
    unmatched_values = (
        lookup_join(prefiltered_df, changed_ids, "ID")
        .groupBy("number", *_VALUE_COLUMNS)
        .agg(*map(expr, _ROW_COUNT_EXPRS))
        .selectExpr("*", f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("number", "position", "value")
        .agg(*map(expr, _ROW_COUNT_EXPRS))
        .filter("old_rows = 0 OR new_rows = 0")
    )
    column_diffs = positions_to_column_names(unmatched_values, _VALUE_COLUMNS)
    changed_names_df = column_diffs.groupBy("number").agg(
        collect_set("column_name").alias("names")
    )
    changed_columns = sort_array(coalesce("names", array())).alias("changed_columns")
    return farm_years.join(changed_names_df, "number", "left").select(
        *status_df.columns, changed_columns
    )
