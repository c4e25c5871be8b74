"""Audits of values that cleaning converts to null or that are inconsistent across records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    when,
)

from furrow import layout
from furrow.functions.values import finite, read_date, read_number, translate
from furrow.operators.cleaning import parse_finite
from furrow.operators.joins import left_enrich_default, lookup_join, union_sources
from furrow.operators.profiling import summarize_columns
from furrow.operators.reshape import unpivot
from furrow.plans.records import (
    dated_inspections,
    first_register_rows,
    crops_with_names,
    result_label,
)
from furrow.sources.extracts import Extracts
from furrow.workspace import save_table

# Crop groups that are not part of a farm's registered agricultural area.
EXCLUDED_AREA_CROPS = ("nonAgArea", "alps")


def _build_cleaning_exprs(extracts: Extracts) -> dict[str, dict[str, Column]]:
    """Return the cleaning expression for each converted raw column, keyed by extract and column."""

    def parse_numbers(*names: str) -> dict[str, Column]:
        return {name: read_number(name) for name in names}

    def validate_outcome(name: str) -> Column:
        return when(ceil(finite(name)).isin(*layout.OUTCOME_LABELS), True)

    return {
        "inspections": {
            "inspection_date": read_date("inspection_date"),
            "current_fail": validate_outcome("current_fail"),
            "previous_fail": validate_outcome("previous_fail"),
        },
        "farm_structure": parse_numbers(
            *layout.REGISTER_MEASURES, *layout.REGISTER_YEARS
        ),
        "milk_records": parse_numbers("milk_kg"),
        "crop_areas": {
            **parse_numbers("ha"),
            "crop_label": translate("crop_label", extracts.crop_names),
        },
        **dict.fromkeys(layout.HERD_EXTRACTS, parse_numbers(*layout.ANIMAL_COLUMNS)),
    }


def lost_values(extracts: Extracts, output: str) -> DataFrame:
    """Write every raw value that cleaning converts to null, and return counts per column."""
    lost_dfs, stats_dfs = [], []
    for table, cleaning_exprs in _build_cleaning_exprs(extracts).items():
        extract, columns = extracts[table], list(cleaning_exprs)
        table_name = lit(table).alias("table_name")
        masked_df = extract.withColumns(
            {
                name: when(isnull(cleaning_exprs[name]), expr(f"string({name})"))
                for name in columns
            }
        )
        unpivoted_df = unpivot(masked_df, ["farm_no"], columns, "raw_value")
        lost_dfs.append(
            unpivoted_df.filter("raw_value IS NOT NULL").select(table_name, "*")
        )
        stats_df = summarize_columns(
            extract, columns, row_count="count(*)", null_count="count(*) - count({0})"
        )
        stats_dfs.append(stats_df.select(table_name, "*"))

    join_keys = ["table_name", "column_name"]
    lost_df = save_table(union_sources(*lost_dfs), output, "lost_values")
    lost_counts = lost_df.groupBy(*join_keys).agg(
        count("*").alias("lost_count"),
        count_distinct("raw_value").alias("lost_distinct"),
    )
    return left_enrich_default(
        union_sources(*stats_dfs), lost_counts, join_keys, 0, unique=True
    )


def previous_outcomes(
    extracts: Extracts, first_year: int = layout.FIRST_YEAR
) -> DataFrame:
    """Compare each inspection's reported previous outcome with the preceding inspection's result."""
    inspections = dated_inspections(extracts["inspections"], None).filter(
        "farm_no IS NOT NULL AND theme IS NOT NULL"
    )
    daily_keys = ["farm_no", "theme", "date"]
    # Aggregating to one row per day bounds the window partition size, even for a collective farm.
    history_window = Window.partitionBy("farm_no", "theme").orderBy("date")
    previous_df = (
        inspections.groupBy(*daily_keys)
        .agg(
            F.max("line_no").alias("last"),
            max_by("is_failure", "line_no").alias("failed"),
        )
        .select(
            *daily_keys,
            lag("last").over(history_window).alias("earlier_line_no"),
            result_label(lag("failed").over(history_window)).alias("earlier_result"),
        )
    )
    is_match = col("previous") == col("earlier_result")
    status = (
        when(isnull("earlier_line_no"), "no_history")
        .when(is_match.isNull(), "unknown")
        .when(is_match, "agrees")
        .otherwise("differs")
    )
    recent_df = inspections.filter(col("year") >= first_year)
    return lookup_join(recent_df, previous_df, daily_keys, "left").select(
        "line_no",
        "earlier_line_no",
        "previous",
        "earlier_result",
        status.alias("status"),
    )


def reconcile_crop_area(extracts: Extracts) -> DataFrame:
    """Compare each farm-year's crop hectares with its registered area to detect unit errors."""
    registered_df = parse_finite(first_register_rows(extracts, ["ln_ha"]), ["ln_ha"])
    is_included = col("crop_name").isNotNull() & ~col("crop_name").isin(
        *EXCLUDED_AREA_CROPS
    )
    reported_df = (
        crops_with_names(extracts)
        .filter("farm_no IS NOT NULL AND survey_year IS NOT NULL")
        .groupBy("farm_no", "survey_year")
        .agg(
            count_if(is_included).alias("crop_rows"),
            count_if(is_included & isnull("ha")).alias("bad_rows"),
            F.sum(when(is_included, col("ha"))).alias("crop_ha"),
        )
    )
    registered_df = registered_df.toDF("farm_no", "survey_year", "registered_ha")
    return reported_df.join(
        registered_df, ["farm_no", "survey_year"], "full"
    ).selectExpr(
        "farm_no",
        "survey_year",
        "nvl(crop_rows, 0) AS crop_rows",
        "nvl(bad_rows, 0) AS bad_rows",
        "registered_ha",
        "crop_ha",
        "if(registered_ha > 0, crop_ha / registered_ha * 100, NULL) AS covered_percent",
    )
