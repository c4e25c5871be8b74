"""Entry points that run the audits on a directory of extract tables.

Profiles whose output contains no keys use the clear-text panel to avoid the cost of hashing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.audits import keys, profiles, sketches, values
from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer, clear_text
from furrow.operators import profiling
from furrow.plans.panel import build_panel, build_panel_parts
from furrow.sources.extracts import Extracts
from furrow.workspace import save_table, scratch_path

# One or two columns from each source that can have missing values.
LOSS_CANDIDATES = (
    "farm",
    "result",
    "previous",
    "canton",
    "LN",
    "GVE",
    "farmerBirthYear",
    "foundingYear",
    "hofNtot",
    "grassArea",
    "breadCereals",
    "cattle",
)


def audit_lost_values(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count the raw values that cleaning converts to null, and write each with its farm number."""
    output = output or scratch_path(spark, "lost-values")
    return values.lost_values(Extracts.from_tables(spark, tables), output)


def audit_repeated_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate keys in sources expected to have one row per farm-year."""
    return keys.repeated_keys(Extracts.from_tables(spark, tables))


def audit_join_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Find farm-years whose inspections fan out in the panel joins, and the sources responsible."""
    return keys.find_join_fanout(Extracts.from_tables(spark, tables))


def audit_source_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the inspected farms that each source covers, per year."""
    return keys.compute_source_coverage(Extracts.from_tables(spark, tables))


def audit_bridge_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find nutrient records whose cantonal ID matches no farm or multiple farms."""
    return keys.find_bridge_key_issues(Extracts.from_tables(spark, tables))


def heavy_farm_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find collective or placeholder farm numbers that cause data skew in an extract."""
    return keys.find_skewed_farm_keys(Extracts.from_tables(spark, tables))


def audit_previous_outcome(spark: SparkSession, tables: str) -> DataFrame:
    """Check each inspection's reported previous outcome against the farm's actual history."""
    return values.previous_outcomes(Extracts.from_tables(spark, tables))


def reconcile_crop_area(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each farm-year's crop hectares with its registered agricultural area."""
    return values.reconcile_crop_area(Extracts.from_tables(spark, tables))


def column_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact distinct count of each panel column."""
    return profiles.compute_panel_cardinality(
        build_panel_parts(Extracts.from_tables(spark, tables))
    )


def drop_constant_columns(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
    theme: str = "biodiversity",
) -> DataFrame:
    """Flag the non-constant columns in each theme's complete rows, and write those of ``theme``.

    Nothing is written if ``theme`` has no non-constant columns.
    """
    panel = build_panel(Extracts.from_tables(spark, tables), key)
    column_flags, informative_df = profiles.find_informative_columns(panel, theme)
    if informative_df.columns:
        save_table(
            informative_df, output or scratch_path(spark, "output"), "informative_rows"
        )
    return column_flags


def complete_case_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows lost to each predictor's missing values in complete-case analysis, per theme."""
    panel = build_panel(Extracts.from_tables(spark, tables), clear_text)
    return profiles.compute_complete_case_loss(panel, LOSS_CANDIDATES)


def panel_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every measure by year: missing values, divisions by zero, range and mean."""
    return profiles.profile_measures(
        build_panel_parts(Extracts.from_tables(spark, tables))
    )


def approx_column_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a cheap approximate distinct count of each raw register column."""
    register_df = Extracts.from_tables(spark, tables)["farm_structure"]
    return profiling.approx_column_cardinality(register_df.drop("line_no"))


def approx_distinct_farms(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save an HLL sketch of farms per crop and year, and estimate all distinct counts from them."""
    sketches_df = sketches.grower_sketches(Extracts.from_tables(spark, tables))
    saved_df = save_table(
        sketches_df, output or scratch_path(spark, "output"), "grower_sketches"
    )
    return sketches.estimate_grower_counts(saved_df)


def approx_crop_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of the reported areas per crop and year, for use as plausibility limits."""
    return sketches.estimate_crop_quantiles(Extracts.from_tables(spark, tables))
