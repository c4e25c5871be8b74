"""Column profiles of the panel, for review before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, try_divide

from furrow.functions.values import finite, is_present
from furrow.layout import CROP_COLUMNS, MEASURE_COLUMNS
from furrow.operators import profiling
from furrow.operators.columns import drop_incomplete_rows, filter_equals, select_columns
from furrow.operators.joins import union_sources
from furrow.plans.panel import PanelParts
from furrow.workspace import materialize


def compute_panel_cardinality(parts: PanelParts) -> DataFrame:
    """Compute the exact distinct count of every panel column.

    Joining the parts would only duplicate their rows, so each is counted separately. Crop shares
    are compared in single precision because they derive from floating-point sums, whose last
    digits depend on summation order.
    """
    float_casts = {name: expr(f"float({name})") for name in CROP_COLUMNS}
    attributes = parts.attributes.drop("ID").withColumns(float_casts)
    return union_sources(
        *map(profiling.column_cardinality, [parts.inspections, attributes])
    )


def find_informative_columns(
    panel: DataFrame, theme: str
) -> tuple[DataFrame, DataFrame]:
    """Find the non-constant columns of each theme after dropping incomplete rows.

    Returns a ``kept`` flag per theme and column, and the complete rows of the given ``theme``
    restricted to its non-constant columns.
    """
    complete_df = materialize(drop_incomplete_rows(panel), "complete")
    variation = profiling.column_variation(complete_df, panel.columns, ["theme"])
    column_flags = materialize(
        variation.toDF("theme", "column_name", "complete_rows", "kept"), "kept"
    )
    theme_flags = filter_equals(column_flags, "theme", theme).collect()
    informative_cols = {row.column_name for row in theme_flags if row.kept}
    theme_df = filter_equals(complete_df, "theme", theme)
    return column_flags, select_columns(
        theme_df, (name for name in panel.columns if name in informative_cols)
    )


def compute_complete_case_loss(
    panel: DataFrame, candidate_cols: Sequence[str]
) -> DataFrame:
    """Count missing values per theme and candidate column, and rows recovered by excluding it."""
    missing_flags = panel.filter(isnotnull("theme")).select(
        "theme",
        *((~is_present(panel.schema[name])).alias(name) for name in candidate_cols),
    )
    missing_count = expr(" + ".join(f"int({name})" for name in candidate_cols))
    return profiling.summarize_columns(
        missing_flags.withColumn("gap_count", missing_count),
        candidate_cols,
        by=["theme"],
        theme_rows="count(*)",
        complete_rows="count_if(gap_count = 0)",
        missing_rows="count_if({0})",
        regained_rows="count_if({0} AND gap_count = 1)",
    )


def profile_measures(
    parts: PanelParts, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Count null, NaN and infinite values per year and measure, and summarise the finite values.

    Each attribute row is weighted by its inspection count instead of being duplicated.
    """
    weights = parts.inspections.groupBy("ID").agg(
        F.max("year").alias("year"), count("*").alias("weight")
    )
    unpivoted_df = parts.attributes.join(weights, "ID").selectExpr(
        "year",
        "weight",
        f"posexplode(array({', '.join(columns)})) AS (position, value)",
    )
    conditions = {
        "null_count": "value IS NULL",
        "nan_count": "isnan(value)",
        "infinite_count": "abs(value) = double('inf')",
        "finite_count": "finite IS NOT NULL",
    }
    profile = (
        unpivoted_df.withColumn("finite", finite("value"))
        .groupBy("year", "position")
        .agg(
            *(
                expr(f"sum(if({condition}, weight, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.min("finite").alias("minimum"),
            F.max("finite").alias("maximum"),
            expr("sum(finite * weight) AS total"),
        )
        .withColumn("mean", try_divide("total", "finite_count"))
    )
    return profiling.positions_to_column_names(profile.drop("total"), columns)
