"""Differentially private histograms of all panel columns, with one farm as the privacy unit.

Neighboring datasets differ by adding or removing one farm. All noise is Gaussian, so the
measurements compose exactly: each gets a share of the squared signal-to-noise ratio allowed by
epsilon and half of delta (Balle and Wang, "Improving the Gaussian mechanism for differential
privacy", 2018). Levels of string columns are not public. They are selected once by thresholding
noisy, weighted farm counts (votes), and the other half of delta bounds the risk of revealing a
level unique to one farm (Gopi and others, "Differentially private set union", 2020). After
selection, every bin is public and is measured for both outcomes, so thresholding cannot bias a
failure rate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from furrow import layout
from furrow.functions.values import translate
from furrow.operators.joins import lookup_join
from furrow.operators.profiling import positions_to_column_names
from furrow.operators.reshape import unpivot
from furrow.session import with_small_tasks
from furrow.workspace import (
    collect_bounded,
    materialize,
    run_concurrently,
    scratch_scope,
    create_small_df,
)

# Maps each bin label (None for null) to its noisy row count.
Histogram = dict[str | None, float]

MAX_PUBLISHED_LEVELS = 200_000
# Number of rows whose unpivoted values one task can aggregate in memory.
ROWS_PER_TASK = 50_000
# Catch-all label for levels that occur in too few farms to be published.
OTHER_LEVEL = "(other)"
# These measure values get their own bins. Others are binned on a log scale within these powers of ten.
EXACT_VALUES = ("0.0", "100.0", "NaN", "Infinity", "-Infinity")
DECADES = range(-2, 8)
# Percentages cluster just below 100, so values above 90 are binned by distance to 100, with this prefix.
_GAP_BIN = "100-"
REGISTER_YEARS = range(1800, 2040)
YEARS_PER_BIN = 5

_TEXT_COLUMNS = ("type", "theme", *layout.REGISTER_CATEGORIES.values())
_YEAR_COLUMNS = tuple(layout.REGISTER_YEARS.values())
_FIXED_BINS = {
    **dict.fromkeys(layout.OUTCOME_COLUMNS, (layout.PASS, layout.FAIL)),
    "structures": ("true", "false"),
}
COLUMNS = (
    *layout.MEASURE_COLUMNS,
    *_YEAR_COLUMNS,
    *_FIXED_BINS,
    "date",
    *_TEXT_COLUMNS,
)

# Privacy budget allocation, weighted toward the columns that analysts group failure rates by.
_VOTE_SHARE = 0.015
_MAIN_SHARES = {
    "theme": 0.15,
    "type": 0.15,
    "previous": 0.06,
    "canton": 0.1,
    "result": 0.04,
}
_OTHER_SHARE = (1 - sum(_MAIN_SHARES.values()) - _VOTE_SHARE * len(_TEXT_COLUMNS)) / (
    len(COLUMNS) - len(_MAIN_SHARES)
)
# A farm's rows span many themes and types, so a lower clipping bound is rarely reached there.
_LIMIT_FACTORS = {"theme": 0.4, "type": 0.6}


@dataclass(frozen=True)
class PrivacyBudget:
    """The total (epsilon, delta) privacy budget across all measurements.

    In each histogram, a farm's counts are clipped to an L2 norm of ``max_farm_weight``.
    Inspection years are clamped between ``first_year`` and ``last_year``. These are public
    parameters, because deriving them from the data would consume privacy budget.
    """

    epsilon: float = 4.0
    delta: float = 1e-6
    max_farm_weight: float = 20.0
    first_year: int = layout.FIRST_YEAR
    last_year: int = layout.CURRENT_YEAR

    def __post_init__(self):
        if not all(
            [self.epsilon > 0, 0 < self.delta < 1, self.max_farm_weight > 0, self.years]
        ):
            raise ValueError(f"Not a usable privacy budget: {self}.")

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def noise(self) -> float:
        """The noise standard deviation for a query with L2 sensitivity 1 that uses the whole budget."""

        def compute_delta(sigma: float) -> float:
            shift, center = 0.5 / sigma, self.epsilon * sigma
            near_tail, far_tail = (
                math.erfc((center + sign * shift) / math.sqrt(2)) / 2
                for sign in (-1, 1)
            )
            return near_tail - math.exp(self.epsilon) * far_tail

        low, high = 1e-9, 1e9
        for _ in range(80):
            mid = math.sqrt(low * high)
            if compute_delta(mid) > self.delta / 2:
                low = mid
            else:
                high = mid
        return high

    def limit(self, column: str) -> float:
        return self.max_farm_weight * _LIMIT_FACTORS.get(column, 1)

    def noise_in(self, column: str) -> float:
        """Return the standard deviation, in rows, of the noise added to each bin of a column."""
        return (
            self.limit(column)
            * self.noise
            / math.sqrt(_MAIN_SHARES.get(column, _OTHER_SHARE))
        )

    @property
    def vote_noise(self) -> float:
        return self.noise / math.sqrt(_VOTE_SHARE)

    @property
    def vote_threshold(self) -> float:
        """The noisy vote count needed to publish a level, allowing for 2**40 levels unique to a farm."""
        tail_probability = self.delta / 2 / (1 + math.exp(self.epsilon)) / 2**40
        return 1 - self.vote_noise * NormalDist().inv_cdf(tail_probability)


class Measurements(NamedTuple):
    """Bins per power of ten, the ``result`` histogram, and the other histograms by failure status."""

    resolution: int
    results: Histogram
    by_failure: dict[bool, dict[str, Histogram]]


def describe_privacy_limits(budget: PrivacyBudget) -> dict[str, Any]:
    """Return the value bounds, per-farm contribution bounds and noise scales of the measurements."""
    return {
        "farm_weight_limits": {name: budget.limit(name) for name in COLUMNS},
        "noise_in_rows": {name: budget.noise_in(name) for name in COLUMNS},
        "exact_measure_values": EXACT_VALUES,
        "other_measure_sizes_clamped_to": [10.0**DECADES.start, 10.0**DECADES.stop],
        "register_years_clamped_to": [REGISTER_YEARS[0], REGISTER_YEARS[-1]],
        "inspection_years_clamped_to": [budget.first_year, budget.last_year],
        "votes_needed_to_name_a_level": budget.vote_threshold,
        "name_of_all_other_levels": OTHER_LEVEL,
        "numbers_and_dates": "random within their bins; bins that are lost in the noise stay empty",
    }


def measure_histograms(panel: DataFrame, budget: PrivacyBudget) -> Measurements:
    """Compute the noisy histograms of all columns. Each call consumes the full budget again."""
    with scratch_scope(panel.sparkSession):
        df = panel.selectExpr("farm", f"result <=> '{layout.FAIL}' AS failed", *COLUMNS)
        df = materialize(with_small_tasks(df), "private-input")
        results_df = df.selectExpr(
            "farm", "false AS failed", "'result' column_name", "result bin"
        )
        levels, result_sums = run_concurrently(
            lambda: _select_publishable_levels(df, budget),
            lambda: _clipped_bin_counts(results_df, budget),
        )
        labels = [None, *_FIXED_BINS["result"]]
        result_counts = _noisy(result_sums, "result", labels, budget)[0].clip(0)
        # Use the finest bin resolution that the noisy row count supports.
        resolution = int(
            np.clip(result_counts.sum() / budget.noise_in("milk") / 25, 1, 16)
        )
        sums = Counter()
        for subset_df in _split_by_farm(df):
            for binned_df in _binned_cells(subset_df, levels, resolution, budget.years):
                sums.update(_clipped_bin_counts(binned_df, budget))

    by_failure = {False: {}, True: {}}
    totals = np.array([result_counts[:-1].sum(), result_counts[-1]])
    for name in (name for name in COLUMNS if name != "result"):
        point_bins, range_bins = _get_public_bins(
            name, levels, resolution, budget.years
        )
        noisy_counts = _noisy(sums, name, [*point_bins, *range_bins], budget)
        denoised_counts = _denoise_histogram(
            noisy_counts, len(point_bins), totals, budget.noise_in(name)
        )
        for failed, weights in zip(by_failure, denoised_counts):
            by_failure[failed][name] = dict(
                zip([*point_bins, *range_bins], weights.tolist())
            )
    return Measurements(
        resolution, dict(zip(labels, result_counts.tolist())), by_failure
    )


def _select_publishable_levels(
    df: DataFrame, budget: PrivacyBudget
) -> list[tuple[str, str]]:
    """Return the publishable (column, level) pairs. A farm's votes have L2 norm 1 per column."""
    strings_df = df.selectExpr(
        "farm", *(f"string({name}) AS {name}" for name in _TEXT_COLUMNS)
    )
    farm_levels_df = (
        unpivot(strings_df, ["farm"], _TEXT_COLUMNS, "bin")
        .filter("bin IS NOT NULL")
        .distinct()
    )
    group_keys = ["farm", "column_name"]
    with_counts_df = lookup_join(
        farm_levels_df, farm_levels_df.groupBy(group_keys).count(), group_keys
    )
    sigma = budget.vote_noise

    @arrow_udf("double")
    def add_noise(votes: pa.Array) -> pa.Array:
        return pa.array(np.random.default_rng().normal(votes.to_numpy(), sigma))

    selected_df = (
        with_counts_df.groupBy("column_name", "bin")
        .agg(F.expr("sum(1 / sqrt(count)) AS votes"))
        .withColumn("votes", add_noise.asNondeterministic()("votes"))
        .filter(col("votes") > budget.vote_threshold)
    )
    return sorted(
        collect_bounded(selected_df.drop("votes"), MAX_PUBLISHED_LEVELS, "levels")
    )


def _get_public_bins(
    name: str, levels: list[tuple[str, str]], resolution: int, years: range
) -> tuple[list, list[str]]:
    """Return a column's public bin labels as (single-value bins, numeric range bins)."""
    if name in layout.MEASURE_COLUMNS:
        num_steps = len(DECADES) * resolution
        magnitude_bins = [
            str(step) for step in range(-num_steps, num_steps + 1) if step
        ]
        gap_bins = [
            f"{_GAP_BIN}{step + 1}" for step in range((1 - DECADES.start) * resolution)
        ]
        return [None, *EXACT_VALUES], magnitude_bins + gap_bins
    if name in _YEAR_COLUMNS:
        return [None], [
            str(year // YEARS_PER_BIN) for year in REGISTER_YEARS[::YEARS_PER_BIN]
        ]
    if name == "date":
        return list(map(str, years)), []
    published_levels = [
        level for column, level in levels if column == name and level != OTHER_LEVEL
    ]
    return [None, *_FIXED_BINS.get(name, [OTHER_LEVEL, *published_levels])], []


def parse_bin_range(label: str, resolution: int) -> tuple[float, float]:
    """Return the two edges of a measure's bin, given its label."""
    if label in EXACT_VALUES:
        return float(label), float(label)
    step = int(label.removeprefix(_GAP_BIN))
    low, high = (
        10 ** (DECADES.start + (abs(step) - offset) / resolution) for offset in (1, 0)
    )
    if label.startswith(_GAP_BIN):
        return 100 - low, 100 - high
    return math.copysign(low, step), math.copysign(90 if high == 100 else high, step)


def _split_by_farm(df: DataFrame) -> list[DataFrame]:
    """Split the rows into DataFrames with disjoint sets of farms.

    Regular farms are repartitioned by farm, so the much larger unpivoted data needs no shuffle.
    Skewed farms that are too large for one task stay distributed and rely on partial aggregation.
    """
    large_farms_df = df.groupBy("farm").count().filter(col("count") > ROWS_PER_TASK)
    large_farms_df = materialize(large_farms_df, "large-farms")
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK
    )
    if large_farms_df.isEmpty():
        return [df.repartition(num_partitions, "farm")]
    regular_df, skewed_df = (
        lookup_join(df, large_farms_df, "farm", how)
        for how in ("left_anti", "left_semi")
    )
    return [regular_df.repartition(num_partitions, "farm"), skewed_df]


def _unpivot_preserving_partitioning(
    df: DataFrame, columns: Sequence[str], value_column: str
) -> DataFrame:
    """Unpivot ``columns`` with ``posexplode`` so that Spark keeps track of the partitioning by farm."""
    exploded_col = posexplode(array(*columns)).alias("position", value_column)
    return positions_to_column_names(df.select("farm", "failed", exploded_col), columns)


def _binned_cells(
    df: DataFrame, levels: list[tuple[str, str]], resolution: int, years: range
) -> tuple[DataFrame, DataFrame]:
    """Unpivot and bin the measure columns and, separately, all other columns except ``result``.

    Both DataFrames have the columns ``farm``, ``failed``, ``column_name`` and ``bin``.
    """

    def clamp_sql(expr: str, bounds: range) -> str:
        return f"if({expr} IS NULL, NULL, least(greatest({expr}, {bounds[0]}), {bounds[-1]}))"

    def log_bin_sql(magnitude: str) -> str:
        index_sql = f"floor((log10({magnitude}) - {DECADES.start}) * {resolution}) + 1"
        return f"least(greatest({index_sql}, 1), {len(DECADES) * resolution})"

    measure_bin_sql = f"""CASE
        WHEN value IN (0, 100) OR abs(value) >= double('inf') THEN string(value + 0D)
        WHEN value > 90 AND value < 100 THEN concat('{_GAP_BIN}', {log_bin_sql("100 - value")})
        ELSE string(int(sign(value)) * {log_bin_sql("abs(value)")}) END"""
    id_columns = ["farm", "failed"]
    measures_df = _unpivot_preserving_partitioning(df, layout.MEASURE_COLUMNS, "value")

    bin_exprs = {
        **{name: name for name in ("previous", "structures", *_TEXT_COLUMNS)},
        **{
            name: f"{clamp_sql(name, REGISTER_YEARS)} DIV {YEARS_PER_BIN}"
            for name in _YEAR_COLUMNS
        },
        "date": clamp_sql("year(date)", years),
    }
    strings_df = df.selectExpr(
        *id_columns, *(f"string({sql}) AS {name}" for name, sql in bin_exprs.items())
    )
    published_df = create_small_df(
        df.sparkSession, levels, "column_name string, bin string"
    )
    # Safe to broadcast: there are at most MAX_PUBLISHED_LEVELS rows.
    published_df = broadcast(published_df.withColumn("is_named", lit(True)))
    binned_df = _unpivot_preserving_partitioning(strings_df, list(bin_exprs), "bin")
    binned_df = lookup_join(binned_df, published_df, ["column_name", "bin"], "left")
    is_unpublished = F.expr("bin IS NOT NULL AND is_named IS NULL")
    is_suppressed = col("column_name").isin(*_TEXT_COLUMNS) & is_unpublished
    binned_df = binned_df.withColumn(
        "bin", when(is_suppressed, OTHER_LEVEL).otherwise(col("bin"))
    )
    return measures_df.withColumn("bin", F.expr(measure_bin_sql)).drop(
        "value"
    ), binned_df.drop("is_named")


def _clipped_bin_counts(
    binned_df: DataFrame, budget: PrivacyBudget
) -> dict[tuple, float]:
    """Count rows per bin, clipping each farm's contribution. Public bins bound the collected size."""
    bin_keys = ["column_name", "failed", "bin"]
    l2_norm = sqrt(
        F.sum(F.pow("count", 2)).over(Window.partitionBy("farm", "column_name"))
    )
    clip_bound = translate(
        "column_name", {name: budget.limit(name) for name in _LIMIT_FACTORS}
    )
    scale = least(lit(1.0), coalesce(clip_bound, lit(budget.max_farm_weight)) / l2_norm)
    weighted_df = (
        binned_df.groupBy("farm", *bin_keys)
        .count()
        .withColumn("weight", col("count") * scale)
    )
    return {
        tuple(row[:-1]): row[-1]
        for row in weighted_df.groupBy(bin_keys).sum("weight").collect()
    }


def _noisy(
    sums: dict[tuple, float], name: str, labels: list, budget: PrivacyBudget
) -> np.ndarray:
    """Add Gaussian noise to a column's bin counts. Index 0 holds non-failed rows, index 1 failed rows."""
    exact_counts = [
        [sums.get((name, failed, label), 0.0) for label in labels]
        for failed in (False, True)
    ]
    return np.random.default_rng().normal(exact_counts, budget.noise_in(name))


def _denoise_histogram(
    noisy_counts: np.ndarray, num_point_bins: int, totals: np.ndarray, sigma: float
) -> np.ndarray:
    """Zero out negative counts and bins whose total over both outcomes is below the noise threshold.

    The range bins, which follow the first ``num_point_bins`` bins, are then rescaled to sum to the
    remaining rows, so zeroing some of them does not inflate the share of nulls or zeros.
    """
    z_scores = noisy_counts.sum(axis=0) / (sigma * math.sqrt(2))
    is_range = np.arange(len(z_scores)) >= num_point_bins
    weights = noisy_counts.clip(0) * (z_scores > np.where(is_range, 3, 1.5))
    range_totals = weights[:, num_point_bins:].sum(axis=1, keepdims=True)
    remaining = (totals - weights[:, :num_point_bins].sum(axis=1)).clip(0)
    weights[:, num_point_bins:] *= remaining[:, None] / np.where(
        range_totals > 0, range_totals, 1
    )
    return weights
