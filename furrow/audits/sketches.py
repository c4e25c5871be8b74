"""Approximate aggregates over the largest extract, computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from furrow.operators.joins import union_sources
from furrow.operators.profiling import SKETCH_PRECISION
from furrow.plans.records import known_crops
from furrow.sources.extracts import Extracts

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_CROP_YEAR_KEY = ["crop_name", "survey_year"]


def grower_sketches(extracts: Extracts) -> DataFrame:
    """Compute the exact ``row_count`` and a mergeable HLL ``sketch`` of farms per crop and year."""
    crops = known_crops(extracts).filter(
        "farm_no IS NOT NULL AND survey_year IS NOT NULL"
    )
    return crops.groupBy(*_CROP_YEAR_KEY).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("farm_no", SKETCH_PRECISION).alias("sketch"),
    )


def estimate_grower_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``farms`` per crop and year, with subtotals and a total."""
    agg_exprs = (
        expr("nvl(sum(row_count), 0) AS row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("farms"),
    )
    grouped = sketches.groupingSets(
        [_CROP_YEAR_KEY, ["crop_name"], ["survey_year"]], *_CROP_YEAR_KEY
    )
    return union_sources(
        grouped.agg(*agg_exprs), sketches.agg(*agg_exprs), fill_absent=True
    )


def estimate_crop_quantiles(
    extracts: Extracts, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the reported areas per crop and year."""
    areas = known_crops(extracts).filter("survey_year IS NOT NULL")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        areas.groupBy(*_CROP_YEAR_KEY)
        .agg(
            count("ha").alias("value_count"),
            percentile_approx("ha", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", posexplode("quantiles").alias("position", "hectares"))
        .withColumn("percent", lit(list(percentiles))[col("position")])
        .select(*_CROP_YEAR_KEY, "percent", "value_count", "hectares")
    )
