"""Reports that relate each inspection to the farm's earlier and later records.

Window functions run on data aggregated by farm and day, so partition size is bounded by the date
range rather than the farm's inspection count. The results are then joined back to the inspections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    min_by,
    unix_date,
    when,
)

from furrow.layout import FIRST_YEAR
from furrow.operators.cleaning import parse_numeric
from furrow.operators.joins import as_of_join, lookup_join
from furrow.plans.records import (
    FARM_YEAR,
    dated_inspections,
    first_register_rows,
    inspections_with_result,
    outcome_counts,
    result_label,
)
from furrow.sources.extracts import Extracts

RECENT_DAYS = 3 * 365
INSPECTION_INTERVAL_YEARS = 4


def inspection_history(extracts: Extracts, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return each inspection since ``first_year`` with its farm's statistics before that day."""
    inspections = (
        dated_inspections(extracts["inspections"], None)
        .filter(isnotnull("farm_no"))
        .withColumn("day", unix_date("date"))
    )
    farm_window = Window.partitionBy("farm_no").orderBy("day")
    prior_days = farm_window.rowsBetween(Window.unboundedPreceding, -1)
    day = col("day")
    daily_history = outcome_counts(inspections, ["farm_no", "day"]).select(
        "farm_no",
        "day",
        F.sum("inspection_count").over(prior_days).alias("earlier_count"),
        F.sum("failed").over(prior_days).alias("earlier_failed"),
        F.sum("failed")
        .over(farm_window.rangeBetween(-RECENT_DAYS, -1))
        .alias("recent_failed"),
        (day - lag(day).over(farm_window)).alias("days_since_last"),
        (day - F.max(when(col("failed") > 0, day)).over(prior_days)).alias(
            "days_since_failure"
        ),
    )
    recent = inspections.filter(col("year") >= first_year).select(
        "line_no", "farm_no", "day"
    )
    return (
        lookup_join(recent, daily_history, ["farm_no", "day"], "left")
        .drop("farm_no", "day")
        .fillna(0, ["earlier_count", "earlier_failed", "recent_failed"])
    )


def follow_up_after_failure(extracts: Extracts) -> DataFrame:
    """Return each recent failure with its theme's next inspection and the days until a pass."""
    inspections = inspections_with_result(extracts["inspections"]).filter(
        "farm_no IS NOT NULL AND theme IS NOT NULL"
    )
    day_keys = ["farm_no", "theme", "date"]
    # In descending date order, the next pass date is a running minimum.
    desc_window = Window.partitionBy("farm_no", "theme").orderBy(desc("date"))
    later_days = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_pass_date = F.min(when(~col("all_failed"), col("date"))).over(later_days)
    follow_ups = (
        inspections.groupBy(*day_keys)
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by("is_failure", "line_no").alias("first_failed"),
            F.min("is_failure").alias("all_failed"),
        )
        .select(
            *day_keys,
            lag("first_line_no").over(desc_window).alias("next_line_no"),
            result_label(lag("first_failed").over(desc_window)).alias("next_result"),
            datediff(lag("date").over(desc_window), "date").alias("days_to_next"),
            datediff(next_pass_date, "date").alias("days_to_pass"),
        )
    )
    failures = inspections.filter("is_failure").select("line_no", *day_keys)
    return lookup_join(failures, follow_ups, day_keys, "left").drop(*day_keys)


def find_overdue_farms(
    extracts: Extracts, year: int, interval_years: int = INSPECTION_INTERVAL_YEARS
) -> DataFrame:
    """Return farms registered in ``year`` with no inspection in the interval ending that year."""
    current_line_no = when(col("survey_year") == year, col("line_no"))
    registered_farms = (
        extracts["farm_structure"]
        .filter(isnotnull("farm_no") & (col("survey_year") <= year))
        .groupBy("farm_no")
        .agg(
            min_by("canton", current_line_no).alias("canton"),
            F.min("survey_year").alias("registered_since"),
            F.max("survey_year").alias("registered_until"),
        )
        .filter(col("registered_until") == year)
        .drop("registered_until")
    )
    last_inspections = (
        dated_inspections(extracts["inspections"], None)
        .filter(col("year") <= year)
        .groupBy("farm_no")
        .agg(F.max("date").alias("last_date"))
    )
    is_overdue = isnull("last_date") | (F.year("last_date") <= year - interval_years)
    return registered_farms.join(last_inspections, "farm_no", "left").filter(is_overdue)


def latest_structure(extracts: Extracts) -> DataFrame:
    """Join each recent inspection to its farm's latest register row as of the inspection year."""
    register = first_register_rows(
        extracts, ["line_no", "canton", "ln_ha", "gve"]
    ).selectExpr(
        *FARM_YEAR,
        "line_no AS structure_line_no",
        "year AS structure_year",
        "canton",
        "ln_ha AS LN",
        "gve AS GVE",
    )
    inspections = dated_inspections(extracts["inspections"]).select(
        "line_no", *FARM_YEAR
    )
    enriched = as_of_join(
        inspections, parse_numeric(register, ["LN", "GVE"]), "farm_no", "year"
    )
    return enriched.drop("farm_no")
