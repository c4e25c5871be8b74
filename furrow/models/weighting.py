"""Population estimates from inspected farms: bootstrap intervals and raking for sample bias.

Both methods treat farms with the same counts or categories as interchangeable. Spark aggregates
the farms to one row per distinct combination, and the iterations run on that frequency table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit

from furrow.layout import FIRST_YEAR
from furrow.operators.columns import drop_incomplete_rows, filter_min_year
from furrow.operators.joins import lookup_join
from furrow.operators.sampling import DEFAULT_SEED
from furrow.plans.records import (
    FARM_YEAR,
    dated_inspections,
    first_register_rows,
    inspections_with_result,
    outcome_counts,
)
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize, make_rolling_materializer

# Maximum number of category combinations per year that can be raked within a single task.
MAX_CELLS_PER_TASK = 1_000_000


def bootstrap_failure_rates(
    extracts: Extracts, num_resamples: int = 2_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each theme's failure rate with a standard error and 95% confidence interval.

    Uses a cluster bootstrap by farm, since a farm's inspections are not independent. Sampling
    farms with replacement is equivalent to one multinomial draw over their distinct
    (inspection count, failure count) pairs.
    """
    inspections = inspections_with_result(extracts["inspections"]).where(
        "farm_no IS NOT NULL AND theme IS NOT NULL"
    )
    count_columns = ["inspection_count", "failed"]
    frequencies = (
        outcome_counts(inspections, ["theme", "farm_no"])
        .groupBy("theme", *count_columns)
        .agg(count("*").alias("farms"))
    )

    def bootstrap_theme(pdf: pd.DataFrame) -> pd.DataFrame:
        theme = pdf.theme.iloc[0]
        farms, inspection_counts, failed = (
            pdf.sort_values(count_columns)[["farms", *count_columns]].to_numpy().T
        )
        rng = np.random.default_rng([seed, *theme.encode()])
        samples = (
            rng.multinomial(farms.sum(), farms / farms.sum())
            for _ in range(num_resamples)
        )
        rates = np.array(
            [(sample @ failed) / (sample @ inspection_counts) for sample in samples]
        )
        observed = [
            theme,
            farms.sum(),
            farms @ inspection_counts,
            (farms @ failed) / (farms @ inspection_counts),
        ]
        return pd.DataFrame(
            [[*observed, rates.std(ddof=1), *np.percentile(rates, [2.5, 97.5])]]
        )

    return frequencies.groupBy("theme").applyInPandas(
        bootstrap_theme,
        "theme string, farms bigint, inspection_count bigint, failure_rate double, "
        "standard_error double, rate_low double, rate_high double",
    )


def rake_inspection_weights(
    extracts: Extracts,
    margins: Sequence[str] = ("canton", "farm_zone", "farm_type"),
    sweeps: int = 20,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Weight each year's inspected farms so that their ``margins`` match the full register.

    Runs iterative proportional fitting (raking) for ``sweeps`` iterations over all margins.
    """
    register = filter_min_year(
        first_register_rows(extracts, margins), "year", FIRST_YEAR
    )
    inspection_counts = outcome_counts(
        dated_inspections(extracts["inspections"]), FARM_YEAR
    )
    population = materialize(
        drop_incomplete_rows(register)
        .join(inspection_counts, FARM_YEAR, "left")
        .select(*FARM_YEAR, *margins, isnotnull("inspection_count").alias("inspected")),
        "population",
    )
    cell_keys = ["year", *margins]
    cells = population.groupBy(*cell_keys).agg(
        count("*").alias("farms"), count_if("inspected").alias("sampled")
    )
    fits_in_task = (
        cells.groupBy("year").count().where(col("count") > max_cells_per_task).isEmpty()
    )
    rake = _rake_in_tasks if fits_in_task else _rake_by_joins
    weights = rake(cells.withColumn("weight", lit(1.0)), margins, sweeps)
    return lookup_join(population.where("inspected"), weights, cell_keys).select(
        *FARM_YEAR, "weight"
    )


def _rake_in_tasks(cells: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    def rake_year(pdf: pd.DataFrame) -> pd.DataFrame:
        margin_codes = [pd.factorize(pdf[margin])[0] for margin in margins]
        farms, sampled, weight = (
            pdf[name].to_numpy() for name in ("farms", "sampled", "weight")
        )
        for codes in margin_codes * sweeps:
            target = np.bincount(codes, farms)
            current = np.bincount(codes, sampled * weight)
            weight = weight * (target / np.where(current > 0, current, target))[codes]
        return pdf.assign(weight=weight)

    return cells.groupBy("year").applyInPandas(rake_year, cells.schema)


def _rake_by_joins(cells: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    """Rake using distributed joins.

    Each weight is a product of one factor per margin, so only the factor tables are rewritten.
    """
    cells = materialize(cells, "cells")
    materializers = {margin: make_rolling_materializer("factors") for margin in margins}
    factors: dict[str, DataFrame] = {}

    def apply_factors(margin_names: Iterable[str]) -> DataFrame:
        df = cells
        for margin in margin_names:
            joined = lookup_join(df, factors[margin], ["year", margin])
            df = joined.withColumn("weight", expr("weight * factor")).drop("factor")
        return df

    factor_expr = expr(
        "nvl(try_divide(sum(farms), sum(sampled * weight)), 1) AS factor"
    )
    for margin in list(margins) * sweeps:
        partially_weighted = apply_factors(
            other for other in factors if other != margin
        )
        factors[margin] = materializers[margin](
            partially_weighted.groupBy("year", margin).agg(factor_expr)
        )
    return apply_factors(factors)
