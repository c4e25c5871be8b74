"""Export a stored panel as standalone Parquet partitions with embedded categorical levels.

Levels come from the full panel, so category codes are consistent across partitions. They are stored
as field metadata, which ``spark.read.parquet`` restores and which survives filters and projections.
Read them with :func:`furrow.operators.categories.get_level_metadata`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    left,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
)

from furrow.files import glob_paths
from furrow.functions.values import quoted
from furrow.operators.categories import (
    get_level_metadata,
    count_levels,
    collect_levels,
    with_level_metadata,
)
from furrow.operators.columns import require_columns
from furrow.operators.joins import left_enrich_default
from furrow.sources.panel_store import PanelStore
from furrow.workspace import materialize, create_small_df

# Levels are written to every Parquet footer, so limit their size per column.
MAX_EXPORTED_LEVEL_BYTES = 2**20

_LEVEL_USAGE_SCHEMA = "column_name string, levels array<string>, level_counts array<bigint>, null_count bigint"


def export_partitions(store: PanelStore, output: str, by: str = "canton") -> None:
    """Write one partition with all columns for each distinct value of ``by``, including null.

    Partitions are written to ``<output>/exports/export=<name>``, overwriting all previous exports.
    Neither the extracts nor the secret are required. Raises ``ValueError`` if a column's levels
    exceed ``MAX_EXPORTED_LEVEL_BYTES``.
    """
    panel_df = store.rows()
    require_columns(panel_df, [by])
    levels_by_column = collect_levels(
        store.levels(), store.categories, MAX_EXPORTED_LEVEL_BYTES
    )
    if oversized_columns := [
        name for name, levels in levels_by_column.items() if levels is None
    ]:
        raise ValueError(
            f"{oversized_columns} have too many levels to carry them along."
        )
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    export_df = (
        with_level_metadata(panel_df, levels_by_column)
        .select("*", export_name(by))
        .hint("rebalance", "export")
    )
    writer = export_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(f"{output}/exports", mode="overwrite", partitionBy="export")


def export_name(column: str) -> Column:
    """Build a short, path-safe partition name that is unique even on case-insensitive systems."""
    text = col(quoted(column)).cast("string")
    prefix = regexp_replace(left(text, lit(24)), "[^A-Za-z0-9]", "_")
    name = concat(prefix, lit("_"), left(sha2(text, 256), lit(24)))
    return coalesce(name, lit("unknown")).alias("export")


def exported_level_usage(
    spark: SparkSession, output: str, by: str = "canton"
) -> DataFrame:
    """Return each export's levels and row counts per level, reading only the exported files."""
    if not glob_paths(spark, f"{output}/exports", "export=*"):
        return create_small_df(spark, [], f"{quoted(by)} string, {_LEVEL_USAGE_SCHEMA}")
    exports_df = spark.read.parquet(f"{output}/exports")
    levels_by_column = get_level_metadata(exports_df)
    labelled_df = exports_df.withColumn("export", col(quoted(by)))
    observed_counts = materialize(
        count_levels(labelled_df, list(levels_by_column), by=["export"]), "usage"
    )

    # Position 0 represents null, so a column with no levels still gets a row.
    level_rows = [
        (name, *entry)
        for name, levels in levels_by_column.items()
        for entry in enumerate([None, *levels])
    ]
    levels_df = create_small_df(
        spark, level_rows, "column_name string, place int, level string"
    )
    combinations = (
        observed_counts.select("export", "column_name")
        .distinct()
        .join(levels_df, "column_name")
    )
    level_counts = left_enrich_default(
        combinations, observed_counts, ["export", "column_name", "level"], unique=True
    )
    sorted_levels = sort_array(
        collect_list(struct("place", "level", "row_count"))
    ).alias("slots")
    return (
        level_counts.groupBy("export", "column_name")
        .agg(sorted_levels)
        .selectExpr(
            f"export AS {quoted(by)}",
            "column_name",
            "slice(slots.level, 2, size(slots)) AS levels",
            "slice(slots.row_count, 2, size(slots)) AS level_counts",
            "slots[0].row_count AS null_count",
        )
    )
