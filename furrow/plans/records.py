"""Cleaned views of individual extracts that keep the raw farm number, for internal analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from furrow.layout import FAIL, FIRST_YEAR, PASS
from furrow.operators.cleaning import parse_finite, recode_values
from furrow.operators.columns import filter_min_year, select_columns
from furrow.operators.reshape import dedupe_keep_first
from furrow.plans.prepare import parse_inspections
from furrow.sources.extracts import Extracts

FARM_YEAR = ["farm_no", "year"]


def dated_inspections(
    raw_df: DataFrame, first_year: int | None = FIRST_YEAR
) -> DataFrame:
    """Return inspections with a valid date from ``first_year`` on, or from all years if None.

    Adds the outcome columns and ``is_failure``, which is null where the result is missing.
    """
    inspections = parse_inspections(raw_df).withColumn(
        "is_failure", col("result") == FAIL
    )
    return filter_min_year(inspections, "year", 1 if first_year is None else first_year)


def inspections_with_result(
    raw_df: DataFrame, first_year: int | None = FIRST_YEAR
) -> DataFrame:
    """Filter :func:`dated_inspections` to rows with a non-null result."""
    return dated_inspections(raw_df, first_year).filter(isnotnull("result"))


def result_label(is_failure: Column) -> Column:
    """Convert ``is_failure`` back to Pass, Fail or null."""
    return when(is_failure, FAIL).when(~is_failure, PASS)


def outcome_counts(inspections: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count total inspections (``inspection_count``) and failures (``failed``) per group."""
    return inspections.groupBy(*by).agg(
        count("*").alias("inspection_count"), count_if("is_failure").alias("failed")
    )


def outcome_sum_aggregates() -> list[Column]:
    """Return the sum expressions that roll up the output of :func:`outcome_counts`."""
    return [F.sum(name).alias(name) for name in ("inspection_count", "failed")]


def with_failure_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("failure_rate", expr("failed / inspection_count"))


def first_register_rows(extracts: Extracts, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of the first register row for each non-null farm-year."""
    register_df = extracts["farm_structure"].withColumnRenamed("survey_year", "year")
    valid_df = register_df.filter("farm_no IS NOT NULL AND year IS NOT NULL")
    projected_df = select_columns(valid_df, [*FARM_YEAR, *columns, "line_no"])
    return dedupe_keep_first(projected_df, FARM_YEAR, ["line_no"]).select(
        *FARM_YEAR, *columns
    )


def crops_with_names(extracts: Extracts) -> DataFrame:
    """Return crop rows with ``crop_name`` (null for unknown labels) and ``ha`` (finite or null)."""
    recoded_df = recode_values(
        extracts["crop_areas"], "crop_label", extracts.crop_names
    )
    return parse_finite(recoded_df.withColumnRenamed("crop_label", "crop_name"), ["ha"])


def known_crops(extracts: Extracts) -> DataFrame:
    """Filter :func:`crops_with_names` to rows whose label is in the crop name mapping."""
    return crops_with_names(extracts).filter(isnotnull("crop_name"))


def cultivated_crops(extracts: Extracts) -> DataFrame:
    """Filter :func:`known_crops` to rows with a farm number and a positive area."""
    return known_crops(extracts).filter("farm_no IS NOT NULL AND ha > 0")
