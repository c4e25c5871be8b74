"""Entry points for running the models on a directory of extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer, clear_text
from furrow.layout import CURRENT_YEAR
from furrow.models import crop_mix, effects, planning, weighting
from furrow.operators.identity import pseudonymize_columns
from furrow.plans.panel import build_panel
from furrow.plans.prepare import prepare_inspections
from furrow.sources.extracts import Extracts
from furrow.workspace import scratch_path

THEME_PREDICTORS = ("previous", "type", "canton", "organic", "LN", "GVE", "milk")
VALIDATION_PREDICTORS = (*THEME_PREDICTORS, "SAK", "farmerBirthYear", "hofNtot")


def _aggregate_farm_results(
    extracts: Extracts, pseudonymizer: Pseudonymizer
) -> DataFrame:
    """Return the distinct (farm, result) pairs needed for sampling.

    Deduplicating before pseudonymizing avoids hashing a farm ID once per inspection.
    """
    results = prepare_inspections(extracts["inspections"], clear_text).select(
        "farm", "result"
    )
    return pseudonymize_columns(results.distinct(), ["farm"], pseudonymizer)


def risk_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how history, size, livestock and organic status each affect the odds of failure."""
    return effects.risk_coefficients(Extracts.from_tables(spark, tables_dir))


def farm_risk_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate per-farm effects on failure risk, with shrinkage for farms with few inspections."""
    return effects.farm_effects(Extracts.from_tables(spark, tables_dir))


def rank_farms_for_inspection(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Score all registered farms using prior years and write each canton's top 10% by risk."""
    output_path = output_path or scratch_path(spark, "selected")
    return planning.rank_farms_for_inspection(
        Extracts.from_tables(spark, tables_dir), year, output_path
    )


def similar_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each farm's five nearest neighbors by crop mix."""
    return crop_mix.similar_farms(Extracts.from_tables(spark, tables_dir))


def cluster_farm_profiles(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit and save eight farming-type clusters, and assign each farm-year to one."""
    output_path = output_path or scratch_path(spark, "farming-types")
    return crop_mix.cluster_farm_profiles(
        Extracts.from_tables(spark, tables_dir), output_path
    )


def bootstrap_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each theme's failure rate and its uncertainty with a farm-level bootstrap."""
    return weighting.bootstrap_failure_rates(Extracts.from_tables(spark, tables_dir))


def rake_inspection_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weights that make each year's inspected farms representative of the register."""
    return weighting.rake_inspection_weights(Extracts.from_tables(spark, tables_dir))
