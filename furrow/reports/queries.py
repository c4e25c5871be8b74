"""Entry points for running the reports on a directory of extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer, clear_text
from furrow.layout import CURRENT_YEAR
from furrow.plans.panel import build_panel
from furrow.reports import history, outcomes, register
from furrow.sources.extracts import Extracts


def farm_year_outcomes(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return one row per inspected farm-year, showing whether any inspection failed."""
    return outcomes.farm_year_outcomes(Extracts.from_tables(spark, tables), key)


def failure_rate_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute failure rates by year, canton and theme, with all subtotals."""
    return outcomes.failure_rate_cube(Extracts.from_tables(spark, tables))


def outcome_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative risk of failing after a failure versus after a pass."""
    return outcomes.outcome_transitions(Extracts.from_tables(spark, tables))


def category_risk_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the failure odds ratio for each level of the register's categorical columns."""
    return outcomes.category_risk_odds(Extracts.from_tables(spark, tables))


def failure_by_size_decile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly failure rates by farm size decile."""
    return outcomes.failure_by_size_decile(Extracts.from_tables(spark, tables))


def measure_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlations of the panel's measures with failure and with each other."""
    panel = build_panel(Extracts.from_tables(spark, tables), clear_text)
    return outcomes.measure_correlations(panel)


def theme_co_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the co-failure lift for each pair of themes inspected in the same farm-year."""
    return outcomes.theme_co_failure(Extracts.from_tables(spark, tables))


def inspection_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each inspection with its farm's inspection statistics before that day."""
    return history.inspection_history(Extracts.from_tables(spark, tables))


def follow_up_after_failure(spark: SparkSession, tables: str) -> DataFrame:
    """Return each failure with its theme's next inspection and the days until a pass."""
    return history.follow_up_after_failure(Extracts.from_tables(spark, tables))


def overdue_farms(
    spark: SparkSession, tables: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return registered farms with no inspection in the four years ending with ``year``."""
    return history.find_overdue_farms(Extracts.from_tables(spark, tables), year)


def enrich_latest_structure(spark: SparkSession, tables: str) -> DataFrame:
    """Join each inspection to its farm's latest register row as of the inspection year."""
    return history.latest_structure(Extracts.from_tables(spark, tables))


def structure_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods in which a farm's type, legal form and organic status are unchanged."""
    return register.structure_spells(Extracts.from_tables(spark, tables))


def top_nitrogen_importers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten farms per canton and year by imported nitrogen per hectare."""
    return register.top_nitrogen_importers(Extracts.from_tables(spark, tables))


def stocking_density_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return farm-years with far more livestock per hectare than their peer group."""
    return register.stocking_density_outliers(Extracts.from_tables(spark, tables))


def regional_crop_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute crop areas by canton and year, with the previous year's areas for comparison."""
    return register.regional_crop_trends(Extracts.from_tables(spark, tables))


def link_farm_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Group farm numbers linked by shared cantonal IDs, to track renumbered farms."""
    return register.link_farm_identities(Extracts.from_tables(spark, tables))
