"""Generate a differentially private synthetic panel, with one farm as the privacy unit.

Adding enough noise to real 76-column rows to protect a farm would make them useless for
analysis, so no real row is released. Instead, rows are sampled from noisy per-column histograms,
computed separately for failed and non-failed inspections. Up to the noise, which is documented
with the release, this preserves each column's marginal distribution and its association with
failure. Correlations among the other columns are not preserved.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from furrow import layout
from furrow.files import write_json
from furrow.privacy.histograms import (
    COLUMNS,
    YEARS_PER_BIN,
    PrivacyBudget,
    Histogram,
    Measurements,
    describe_privacy_limits,
    measure_histograms,
    parse_bin_range,
)
from furrow.workspace import save_table

_ROWS_PER_TASK = 1_000_000

_TYPES = {
    **dict.fromkeys(COLUMNS, pa.string()),
    **dict.fromkeys(layout.MEASURE_COLUMNS, pa.float64()),
    **dict.fromkeys(layout.REGISTER_YEARS.values(), pa.int32()),
    "date": pa.date32(),
    "structures": pa.bool_(),
}


def private_panel_release(
    panel_df: DataFrame, output_path: str, budget: PrivacyBudget = PrivacyBudget()
) -> DataFrame:
    """Write a synthetic ``rows`` table to ``output_path``, with its guarantee and limits in ``budget.json``."""
    spark = panel_df.sparkSession
    synthetic_df = save_table(
        synthesize(spark, measure_histograms(panel_df, budget)), output_path, "rows"
    )
    guarantee = {
        "privacy_unit": "farm; rows without one count as one farm",
        **asdict(budget),
    }
    write_json(
        spark, f"{output_path}/budget.json", guarantee | describe_privacy_limits(budget)
    )
    return synthetic_df


def synthesize(spark: SparkSession, measurements: Measurements) -> DataFrame:
    """Sample panel rows using only the private measurements. Each row gets a unique synthetic farm ID."""
    resolution, result_histogram, by_failure = measurements

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_indices = _sample_indices(result_histogram, len(batch))
            for index, result in enumerate(result_histogram):
                rows = batch.filter(result_indices == index)
                histograms = {
                    "result": {result: 1.0},
                    **by_failure[result == layout.FAIL],
                }
                for name in _TYPES:
                    rows = rows.append_column(
                        name,
                        _sample_column(name, histograms[name], len(rows), resolution),
                    )
                yield rows

    row_count = round(sum(result_histogram.values()))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    return (
        spark.range(row_count, numPartitions=num_partitions)
        .toDF("row_no")
        .mapInArrow(
            sample_batches,
            from_arrow_schema(pa.schema({"row_no": pa.int64()} | _TYPES)),
        )
        .selectExpr(
            "*",
            "concat('synthetic-', row_no) AS farm",
            "farm AS ID",
            "year(date) AS year",
        )
        .selectExpr(*layout.PANEL_COLUMNS)
    )


def _sample_indices(weights: Mapping, num_samples: int) -> np.ndarray:
    """Draw indices in proportion to ``weights`` by systematic sampling, in random order."""
    rng = np.random.default_rng()
    cumulative_weights = np.cumsum(list(weights.values()))
    sample_points = (
        (rng.permutation(num_samples) + rng.random())
        / max(num_samples, 1)
        * cumulative_weights[-1]
    )
    return np.searchsorted(cumulative_weights, sample_points)


def _sample_column(
    name: str, histogram: Histogram, num_samples: int, resolution: int
) -> pa.Array:
    """Sample bins from a histogram, then sample a value within each bin."""
    bin_indices = _sample_indices(histogram, num_samples)
    bins = pa.array(list(histogram), pa.string()).take(bin_indices)
    if _TYPES[name] in (pa.string(), pa.bool_()):
        return bins.cast(_TYPES[name])
    is_null = bins.is_null().to_numpy(False)
    fractions = np.random.default_rng().random(num_samples)
    if name in layout.MEASURE_COLUMNS:
        bin_edges = np.array(
            [parse_bin_range(label or "NaN", resolution) for label in histogram]
        )
        values, end_values = bin_edges[bin_indices].T
        is_range = np.isfinite(values) & (values != end_values)
        values[is_range] *= (end_values[is_range] / values[is_range]) ** fractions[
            is_range
        ]
        return pa.array(values, mask=is_null)
    bin_numbers = bins.cast(pa.int64()).fill_null(layout.FIRST_YEAR).to_numpy()
    if name == "date":
        year_starts = np.datetime64("0000") + bin_numbers
        return pa.array(
            year_starts + (fractions * 365).astype("timedelta64[D]"), mask=is_null
        )
    return pa.array(
        ((bin_numbers + fractions) * YEARS_PER_BIN).astype("int32"), mask=is_null
    )
