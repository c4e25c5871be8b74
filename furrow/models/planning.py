"""Select farms for a year's risk-based inspections using only data available beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, last, lit, zeroifnull

from furrow.layout import REGISTER_MEASURES
from furrow.models.logistic import FeatureEncoding, fit_logistic
from furrow.operators.cleaning import parse_numeric, sentinel_to_null
from furrow.operators.ranking import with_running_total
from furrow.plans.records import (
    FARM_YEAR,
    first_register_rows,
    inspections_with_result,
    outcome_counts,
)
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize, save_table

_CATEGORIES = (
    "canton",
    "farm_zone",
    "farm_type",
    "legal_form",
    "organic",
    "dz",
    "proof_met",
)
_MEASURES = (*REGISTER_MEASURES, "farmer_birth_year")


def _build_farm_year_features(extracts: Extracts, year: int) -> DataFrame:
    """Return registered farm-years up to ``year`` with their outcomes and inspection history."""
    past_inspections = inspections_with_result(extracts["inspections"], None).filter(
        isnotnull("farm_no") & (col("year") < year)
    )
    register = (
        first_register_rows(extracts, [*_CATEGORIES, *_MEASURES])
        .filter(col("year") <= year)
        .transform(parse_numeric, _MEASURES)
        .transform(sentinel_to_null, ["farmer_birth_year"], 0)
        .withColumn("registered", lit(True))
    )
    farm_window = Window.partitionBy("farm_no").orderBy("year")
    history_window = farm_window.rowsBetween(Window.unboundedPreceding, -1)
    failure_count = zeroifnull(F.sum("failed").over(history_window))
    inspection_count = zeroifnull(F.sum("inspection_count").over(history_window))
    last_failure_rate = last(expr("failed / inspection_count"), ignorenulls=True).over(
        history_window
    )
    history_features = {
        "failures": failure_count,
        "passes": inspection_count - failure_count,
        "last_failed_share": last_failure_rate,
    }
    # Use a full outer join so the history includes years when the farm is not in the register.
    joined = register.join(
        outcome_counts(past_inspections, FARM_YEAR), FARM_YEAR, "full"
    )
    return joined.withColumns(history_features).filter("registered")


def rank_farms_for_inspection(
    extracts: Extracts, year: int, output_path: str, farms_per_inspection: int = 10
) -> DataFrame:
    """Score the farms registered in ``year`` and select the highest-risk farms in each canton.

    ``risk`` is the probability of failing at least once if inspected. The model is trained on
    earlier farm-years, with features as of the start of each year. The selected farms are
    written to ``output_path``, ordered by canton and rank (``place``).
    """
    farm_years = materialize(_build_farm_year_features(extracts, year), "farm-years")
    training_df = farm_years.filter(isnotnull("failed"))
    measures = [*_MEASURES, "failures", "passes", "last_failed_share"]
    models = fit_logistic(
        training_df, col("failed") > 0, FeatureEncoding((), measures, _CATEGORIES)
    )

    candidates = farm_years.filter((col("year") == year) & isnotnull("canton"))
    scored = candidates.select("farm_no", "canton", models.probability().alias("risk"))
    ranked = with_running_total(
        scored, ["canton"], [desc("risk"), "farm_no"]
    ).selectExpr(
        *scored.columns,
        "int(before + 1) AS place",
        f"before * {farms_per_inspection} < total AS selected",
    )
    selected = ranked.filter("selected").drop("selected")
    save_table(selected.orderBy("canton", "place"), output_path, "selected_farms")
    return ranked
