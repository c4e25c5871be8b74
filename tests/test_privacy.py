"""Test disclosure risk and the three data releases."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, lit

from furrow import layout
from furrow.functions.pseudonyms import clear_text
from furrow.plans.panel import build_panel, pack_blocks
from furrow.plans.sql import PANEL
from furrow.privacy import histograms, queries, sql
from furrow.privacy.synthetic import PrivacyBudget, private_panel_release
from furrow.sources.extracts import Extracts
from tests.support import run_reference_sql, collect_stage_metrics


def test_synthetic_panel_matches_real_schema(spark, tables):
    real_df = build_panel(Extracts.from_tables(spark, tables), clear_text)
    release_df = queries.private_panel_release(spark, tables)
    assert release_df.dtypes == pack_blocks(real_df).dtypes
    assert release_df.where(
        "NOT (farm LIKE 'synthetic-%' AND year <=> year(date))"
    ).isEmpty()


@pytest.mark.parametrize("size", ["sample", "large"])
def test_synthetic_panel_approximates_real_distributions(
    spark, request, tmp_path, size
):
    tables = request.getfixturevalue(f"{size}_tables")
    queries.private_panel_release(spark, tables, str(tmp_path))
    release_pdf = pd.read_parquet(tmp_path / "rows")
    real_pdf = pd.DataFrame(
        run_reference_sql(tables, f"SELECT * FROM ({PANEL}) WHERE farm IS NOT NULL")
    )

    def failure_rate(results):
        return (results.dropna() == "Fail").mean()

    for column in ("theme", "type", "previous", "canton"):
        farm_counts = real_pdf.groupby(column).farm.nunique()
        assert release_pdf[column].notna().mean() > 0.5
        for level, num_farms in farm_counts[farm_counts >= 500].items():
            real_mask = real_pdf[column] == level
            release_mask = release_pdf[column] == level
            assert release_mask.mean() == pytest.approx(real_mask.mean(), abs=0.07)
            error = failure_rate(release_pdf.result[release_mask]) - failure_rate(
                real_pdf.result[real_mask]
            )
            assert abs(error) <= 0.02 + 2.5 / num_farms**0.5, (column, level)
    budget_metadata = json.loads((tmp_path / "budget.json").read_text())
    assert budget_metadata["epsilon"] == 4 and budget_metadata[
        "register_years_clamped_to"
    ] == [1800, 2039]

    if size == "large":
        assert len(release_pdf) == pytest.approx(len(real_pdf), rel=0.2)
        assert (release_pdf.isna().mean() - real_pdf.isna().mean()).abs().max() < 0.05
        for column in (
            "year",
            *layout.MEASURE_COLUMNS,
            *layout.REGISTER_YEARS.values(),
        ):
            real_values, release_values = (
                pdf[column][np.isfinite(pdf[column])] for pdf in (real_pdf, release_pdf)
            )
            assert (
                real_values.quantile(0.35)
                <= release_values.median()
                <= real_values.quantile(0.65)
            ), column


def test_noise_scale_matches_exact_gaussian_bound():
    budget = PrivacyBudget()
    histogram_cost = sum(
        (budget.limit(name) / budget.noise_in(name)) ** 2 for name in histograms.COLUMNS
    )
    assert histogram_cost + 11 / budget.vote_noise**2 == pytest.approx(
        1 / budget.noise**2
    )
    # Integrate the privacy loss numerically over the outputs for two inputs at distance 1.
    outputs, step = np.linspace(-20, 20, 400_001, retstep=True)
    density, neighbor_density = (
        np.exp(-((outputs - mean) ** 2) / 2 / budget.noise**2) for mean in (0, 1)
    )
    excess_mass = (density - np.exp(budget.epsilon) * neighbor_density).clip(
        0
    ).sum() * step
    assert excess_mass / (budget.noise * np.sqrt(2 * np.pi)) == pytest.approx(
        budget.delta / 2, rel=1e-3
    )


def test_synthetic_panel_preserves_patterns_and_suppresses_outlier_farm(
    spark, tmp_path
):
    input_df = spark.range(30_000).selectExpr(
        "if(id < 10000, 'huge', string(id)) AS farm",
        "if(id % 4 = 0, 'Fail', 'Pass') AS result",
        "DATE '2021-06-01' AS date",
        "if(farm = 'huge', 'only here', 'common') AS canton",
        "CASE WHEN farm = 'huge' THEN 9000D WHEN result = 'Fail' THEN 40D ELSE -5D END AS LN",
        "if(id % 2 = 0, double('inf'), double('nan')) AS alps",
        "-0.0D AS milk",
        "1975 AS farmerBirthYear",
    )
    missing_columns = [
        name for name in layout.PANEL_COLUMNS if name not in input_df.columns
    ]
    panel_df = input_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("int"))
    )
    release_pdf = private_panel_release(
        panel_df, str(tmp_path), PrivacyBudget(max_farm_weight=1)
    ).toPandas()

    failed = release_pdf.result == "Fail"
    assert len(release_pdf) == pytest.approx(
        20_000, abs=200
    ) and "only here" not in set(release_pdf.canton)
    assert failed.mean() == pytest.approx(0.25, abs=0.03)
    assert (
        np.isinf(release_pdf.alps[failed]).mean()
        > 0.9
        > np.isinf(release_pdf.alps[~failed]).mean()
    )
    for matches_pattern in (
        release_pdf.LN[failed].between(32, 64),
        release_pdf.LN[~failed].between(-8, -4),
        release_pdf.farmerBirthYear.between(1970, 1979),
        (release_pdf.milk == 0)
        & (release_pdf.year == 2021)
        & (release_pdf.canton == "common"),
    ):
        assert matches_pattern.mean() > 0.9


def test_smaller_epsilon_increases_noise():
    assert PrivacyBudget(epsilon=1).noise > PrivacyBudget(epsilon=4).noise
    with pytest.raises(ValueError):
        PrivacyBudget(epsilon=0)


def test_synthetic_panel_covers_budget_year_range(spark, sample_tables, tmp_path):
    real_df = build_panel(Extracts.from_tables(spark, sample_tables), clear_text)
    shifted_df = real_df.withColumn("date", add_months("date", 120))
    budget = PrivacyBudget(epsilon=50, first_year=2030, last_year=2035)
    release_df = private_panel_release(shifted_df, str(tmp_path), budget)
    assert {row.year for row in release_df.select("year").collect()} == set(
        range(2030, 2036)
    )


def make_panel_df(spark, num_rows, farm):
    column_exprs = {
        **dict.fromkeys(histograms.COLUMNS, "string(NULL)"),
        **dict.fromkeys(layout.MEASURE_COLUMNS, "double(id % 7)"),
        **dict.fromkeys(layout.REGISTER_YEARS.values(), "1990"),
        **{"farm": farm, "date": "DATE '2021-05-01'", "result": f"'{layout.PASS}'"},
    }
    return spark.range(num_rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_histograms_shuffle_rows_instead_of_exploded_values(spark):
    panel_df = make_panel_df(spark, 5_000, farm="string(id)")
    stages = collect_stage_metrics(
        spark, lambda: histograms.measure_histograms(panel_df, PrivacyBudget())
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10 * 5_000


def test_contribution_limit_applies_to_farm_exceeding_task_size(spark, monkeypatch):
    monkeypatch.setattr(histograms, "ROWS_PER_TASK", 100)
    original_noisy = histograms._noisy
    captured_counts = {}
    monkeypatch.setattr(
        histograms,
        "_noisy",
        lambda *args: captured_counts.update(args[0]) or original_noisy(*args),
    )
    histograms.measure_histograms(
        make_panel_df(spark, 770, "IF(id < 700, NULL, string(id))"), PrivacyBudget()
    )
    # The large farm has 100 zeros, and 600 values in the bin from 1 to 10.
    assert captured_counts["milk", False, "0.0"] == pytest.approx(
        10 + PrivacyBudget().max_farm_weight / 37**0.5
    )
