"""Year-over-year distribution drift in a panel's categorical columns.

Models break silently when a data provider renames a level or stops populating a column. The panel
store maintains its level counts, so drift can be checked after every update without a table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from furrow.operators.joins import lookup_join


def compute_category_drift(counts: DataFrame) -> DataFrame:
    """Compare each ``column_name`` and ``year`` with the latest ``earlier_year`` that has rows.

    ``counts`` is the output of :meth:`furrow.sources.panel_store.PanelStore.yearly_level_counts`.
    The result has the year's ``row_count``, counts of ``levels``, ``new_levels`` and
    ``lost_levels``, and ``moved_share``: the total variation distance, i.e. the fraction of rows
    that would have to change level to match the earlier distribution. Null counts as a level.
    The first year has no baseline and is omitted.
    """
    group_cols = ["column_name", "year"]
    counts = counts.filter("column_name <> 'year'")
    column_window = Window.partitionBy("column_name").orderBy("year")
    totals = counts.groupBy(group_cols).agg(
        expr("sum(row_count) total"), expr("count(*) levels")
    )
    totals = totals.withColumns(
        {
            f"earlier_{name}": lag(name).over(column_window)
            for name in ("year", "total", "levels")
        }
    )
    # Each window partition has at most one row per year, regardless of column cardinality.
    level_window = Window.partitionBy("column_name", "level").orderBy("year")
    lagged_counts = counts.withColumn(
        "last_use", lag(struct("year", "row_count")).over(level_window)
    )
    in_earlier_year = "last_use.year = earlier_year"
    overlap_expr = "least(row_count / total, last_use.row_count / earlier_total)"
    return (
        lookup_join(lagged_counts, totals.dropna(subset="earlier_year"), group_cols)
        .groupBy(totals.columns)
        .agg(
            expr(f"count_if({in_earlier_year}) AS stayed"),
            expr(f"sum(IF({in_earlier_year}, {overlap_expr}, 0)) AS overlap"),
        )
        .selectExpr(
            *group_cols,
            "earlier_year",
            "total AS row_count",
            "levels",
            "levels - stayed AS new_levels",
            "earlier_levels - stayed AS lost_levels",
            "greatest(1 - overlap, 0) AS moved_share",
        )
    )
