"""Models that are fitted for their coefficients rather than for their predictions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, log1p

from furrow.layout import FAIL, YES
from furrow.models.logistic import SINGLE_MODEL, FeatureEncoding, fit_logistic
from furrow.models.newton import (
    MARGIN_INDEX,
    MAX_PASSES,
    Weights,
    build_sparse_entries,
    sigmoid,
    sum_systems,
)
from furrow.operators.cleaning import parse_finite
from furrow.operators.joins import lookup_join, union_sources
from furrow.plans.records import (
    FARM_YEAR,
    first_register_rows,
    inspections_with_result,
    outcome_counts,
    outcome_sum_aggregates,
)
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize, create_small_df

# Farms with at most this many themes are packed into a single row.
THEMES_PER_ROW = 64


def risk_coefficients(extracts: Extracts) -> DataFrame:
    """Fit a logistic regression of inspection failure and return the odds ratio of each term.

    The features are previous failure, organic status, unannounced inspection, area and livestock.
    The result is empty unless the data contains both passes and failures.
    """
    farms = (
        first_register_rows(extracts, ["organic", "ln_ha", "gve"])
        .transform(parse_finite, ["ln_ha", "gve"])
        .filter("ln_ha >= 0 AND gve >= 0")
    )
    inspections = inspections_with_result(extracts["inspections"]).filter(
        isnotnull("previous")
    )
    features = {
        "previous_fail": col("previous") == FAIL,
        "organic": col("organic").eqNullSafe(YES),
        "unannounced": col("inspection_type").eqNullSafe("unannounced"),
        "log_area": log1p("ln_ha"),
        "log_livestock": log1p("gve"),
    }
    training_df = lookup_join(inspections, farms, FARM_YEAR).withColumns(features)
    training_df = materialize(training_df.select("is_failure", *features), "terms")

    row_count, failure_count = training_df.agg(
        count("*"), count_if("is_failure")
    ).first()
    result_rows = []
    if 0 < failure_count < row_count:
        encoding = FeatureEncoding(plain=list(features))
        model = fit_logistic(
            training_df,
            col("is_failure"),
            encoding,
            penalty=1,
            intercept_penalty=0,
            tolerance=1e-6,
        )
        odds_ratios = np.exp(
            model.coefficients[SINGLE_MODEL].of(encoding.dense_terms())
        ).tolist()
        result_rows = [
            (term, row_count, ratio)
            for term, ratio in zip(["intercept", *features], odds_ratios)
        ]
    schema = "term string, row_count bigint, odds_ratio double"
    return create_small_df(training_df.sparkSession, result_rows, schema)


def farm_effects(extracts: Extracts, themes_per_row: int = THEMES_PER_ROW) -> DataFrame:
    """Estimate each farm's multiplier on the odds of failure, controlling for theme strictness.

    The log odds are the sum of a farm effect and a theme effect, all with a unit ridge penalty.
    Given the theme effects, each farm effect is an independent problem solved within its task, so
    the global Newton system only needs the themes. A farm with more than ``themes_per_row`` themes
    stays split across tasks, and its effect becomes an additional term in that system.
    """
    inspections = inspections_with_result(extracts["inspections"]).filter(
        "farm_no IS NOT NULL AND theme IS NOT NULL"
    )
    farm_theme_counts = materialize(
        outcome_counts(inspections, ["farm_no", "theme"]), "cells"
    )
    farms = materialize(_pack_farm_records(farm_theme_counts, themes_per_row), "farms")
    shared_effects = _fit_shared_effects(farms)

    def add_odds_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            odds_factor = pa.array(
                np.exp(_fit_farm_effects(batch, shared_effects).farm_effects)
            )
            yield batch.drop_columns(["record", "farm_term"]).append_column(
                "odds_factor", odds_factor
            )

    schema = (
        "farm_no bigint, inspection_count bigint, failed bigint, odds_factor double"
    )
    packed_df, split_df = (
        farms.filter(f"farm_term IS {null_check}").mapInArrow(add_odds_factor, schema)
        for null_check in ("NULL", "NOT NULL")
    )
    return union_sources(
        packed_df,
        split_df.groupBy("farm_no", "odds_factor").agg(*outcome_sum_aggregates()),
    )


def _pack_farm_records(counts: DataFrame, themes_per_row: int) -> DataFrame:
    """Pack each farm's themes into a ``record`` array.

    Farms with more than ``themes_per_row`` themes keep one row per theme and get a ``farm_term``.
    """
    theme_struct = "struct(xxhash64('theme', theme) AS term, inspection_count, failed)"
    large_farms = (
        counts.groupBy("farm_no").count().filter(col("count") > themes_per_row)
    )
    large_farms = materialize(large_farms.select("farm_no"), "large-farms")
    small_farm_groups = lookup_join(
        counts, large_farms, "farm_no", "left_anti"
    ).groupBy("farm_no")
    split_df = lookup_join(counts, large_farms, "farm_no", "left_semi").selectExpr(
        "*",
        f"array({theme_struct}) AS record",
        "xxhash64('farm', farm_no) AS farm_term",
    )
    packed_df = small_farm_groups.agg(
        *outcome_sum_aggregates(), expr(f"collect_list({theme_struct}) AS record")
    )
    return union_sources(packed_df, split_df.drop("theme"), fill_absent=True)


class _FarmFit(NamedTuple):
    """Each row's farm effect, with the first and second derivatives of the loss per theme."""

    farm_effects: np.ndarray
    row: np.ndarray
    theme_terms: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


def _damp_step(step: np.ndarray) -> np.ndarray:
    """Damp large Newton steps, since the curvature of the logistic loss changes along them."""
    return np.sign(step) * np.log1p(np.abs(step))


def _get_farm_terms(farms: pa.RecordBatch) -> np.ndarray:
    return farms["farm_term"].fill_null(MARGIN_INDEX).to_numpy()


def _fit_farm_effects(farms: pa.RecordBatch, shared: Weights) -> _FarmFit:
    row_idx = pc.list_parent_indices(farms["record"]).to_numpy()
    theme_terms, counts, failures = (
        field.to_numpy() for field in farms["record"].flatten().flatten()
    )
    theme_effects = shared.of(theme_terms)
    effects = shared.of(_get_farm_terms(farms))
    is_packed = _get_farm_terms(farms) == MARGIN_INDEX
    for _ in range(MAX_PASSES):
        prob = sigmoid(effects[row_idx] + theme_effects)
        gradient = counts * prob - failures
        hessian = counts * prob * (1 - prob)
        step = (
            -(np.bincount(row_idx, gradient) + effects)
            / (np.bincount(row_idx, hessian) + 1)
            * is_packed
        )
        if np.abs(step).max() < 1e-13:
            break
        effects += _damp_step(step)
    return _FarmFit(effects, row_idx, theme_terms, gradient, hessian)


def _compute_system_entries(
    farms: pa.RecordBatch, shared: Weights
) -> Iterator[pa.Table]:
    _, row_idx, theme_terms, gradient, hessian = _fit_farm_effects(farms, shared)
    yield build_sparse_entries(0, theme_terms, MARGIN_INDEX, gradient)
    yield build_sparse_entries(0, theme_terms, theme_terms, hessian)

    farm_terms = _get_farm_terms(farms)[row_idx]
    is_split = farm_terms != MARGIN_INDEX
    for columns, values in (
        (MARGIN_INDEX, gradient),
        (farm_terms, hessian),
        (theme_terms, hessian),
    ):
        yield build_sparse_entries(0, farm_terms, columns, values * is_split)

    # Schur complement: eliminating a packed farm's effect adds a term for each pair of its themes.
    coupling = ~is_split * hessian / np.sqrt(np.bincount(row_idx, hessian) + 1)[row_idx]
    for offset in range(np.bincount(row_idx).max()):
        left_idx = np.flatnonzero(row_idx[offset:] == row_idx[: len(row_idx) - offset])
        theme_pairs = np.sort(
            [theme_terms[left_idx], theme_terms[left_idx + offset]], axis=0
        )
        yield build_sparse_entries(
            0, *theme_pairs, -coupling[left_idx] * coupling[left_idx + offset]
        )


def _fit_shared_effects(farms: DataFrame) -> Weights:
    """Minimize the loss over the shared terms, keeping each packed farm's effect at its optimum."""
    records = farms.select("record", "farm_term")
    effects = Weights()
    for _ in range(MAX_PASSES):
        systems = sum_systems(records, partial(_compute_system_entries, shared=effects))
        if not systems:
            return effects
        current_effects = effects.of(systems[0].terms)
        step = systems[0].step(current_effects, penalty=1.0)
        effects = Weights(systems[0].terms, current_effects + _damp_step(step))
        # Convergence is quadratic, so the remaining error is about the square of this step.
        if np.abs(step).max() < 1e-5:
            return effects
    raise ArithmeticError(f"The theme effects did not converge in {MAX_PASSES} passes.")
