"""Test the models for optimality where a reference exists, and for holdout accuracy otherwise."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from furrow.functions.pseudonyms import clear_text
from furrow.functions.sql import (
    FIRST_REGISTER_ROWS,
    INSPECTIONS_WITH_RESULT,
    KNOWN_CROPS,
    RECENT_INSPECTIONS,
)
from furrow.models import effects, planning, queries, weighting
from furrow.plans.panel import build_panel
from furrow.plans.sql import PANEL
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize
from tests.support import (
    area_under_curve,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)

IDENTIFIED_INSPECTIONS_SQL = f"""
SELECT farm_no, theme, result = 'Fail' AS failed FROM {INSPECTIONS_WITH_RESULT}
WHERE farm_no IS NOT NULL AND theme IS NOT NULL"""


def query_to_pandas(tables, query, columns=None) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql(tables, query), columns=columns)


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ features + penalty * weights
        )
    return weights


def assert_min_auc(
    scores: pd.DataFrame, sample_size: int, min_auc_by_size: dict
) -> None:
    for min_size, min_auc in min_auc_by_size.items():
        if sample_size >= min_size:
            assert (
                area_under_curve(scores.result == "Fail", scores.probability) >= min_auc
            )


def test_risk_coefficients_match_dense_fit(spark, tables):
    pdf = query_to_pandas(
        tables,
        f"""SELECT result = 'Fail' AS failed, 1 AS intercept, previous = 'Fail' AS previous_fail,
            coalesce(organic = 'Ja', false) AS organic,
            coalesce(inspection_type = 'unannounced', false) AS unannounced,
            ln(1 + area) AS log_area, ln(1 + livestock) AS log_livestock
        FROM {INSPECTIONS_WITH_RESULT} JOIN {FIRST_REGISTER_ROWS} USING (farm_no, year)
        WHERE previous IS NOT NULL AND area >= 0 AND livestock >= 0""",
    ).astype(float)
    expected = []
    if len(pdf):
        labels = pdf.pop("failed").to_numpy()
        odds = np.exp(fit_ridge_logistic(pdf.to_numpy(), labels, np.r_[0, np.ones(5)]))
        expected = [
            {"term": t, "row_count": len(pdf), "odds_ratio": o}
            for t, o in zip(pdf, odds)
        ]
    assert_same_rows(queries.risk_coefficients(spark, tables), expected)


def dense_farm_effects(tables):
    pdf = query_to_pandas(
        tables, IDENTIFIED_INSPECTIONS_SQL, ["farm_no", "theme", "failed"]
    )
    features = np.hstack(
        [pd.get_dummies(pdf.farm_no), pd.get_dummies(pdf.theme)]
    ).astype(float)
    odds = np.exp(
        fit_ridge_logistic(
            features, pdf.failed.to_numpy(float), np.ones(features.shape[1])
        )
    )
    farms = (
        pdf.groupby("farm_no")
        .failed.agg(inspection_count="size", failed="sum")
        .reset_index()
    )
    return farms.assign(odds_factor=odds[: len(farms)]).to_dict("records")


def test_farm_effects_match_dense_joint_fit(spark, tables):
    assert_same_rows(
        queries.farm_risk_effects(spark, tables), dense_farm_effects(tables)
    )


def test_farm_effects_match_dense_fit_when_farms_span_tasks(spark, awkward_tables):
    effects_df = effects.farm_effects(
        Extracts.from_tables(spark, awkward_tables), themes_per_row=5
    )
    assert_same_rows(effects_df, dense_farm_effects(awkward_tables))


def test_pass_count_does_not_scale_with_theme_count(spark, sample_tables, monkeypatch):
    pass_counts = Counter()
    original_sum_systems = effects.sum_systems
    for num_themes in (12, 600):
        synthetic_df = spark.range(30_000).selectExpr(
            "id DIV 12 AS farm_no",
            "'2020-01-01' AS inspection_date",
            "'base' AS inspection_type",
            f"string(pmod(hash(id), {num_themes})) AS theme",
            "double(pmod(hash(id, 1), 4) = 0) AS current_fail",
            "0D AS previous_fail",
        )
        monkeypatch.setattr(
            effects,
            "sum_systems",
            lambda *args, n=num_themes: pass_counts.update([n])
            or original_sum_systems(*args),
        )
        extracts = Extracts.from_tables(spark, sample_tables)
        effects.farm_effects(extracts.replace(inspections=synthetic_df))
    assert pass_counts[600] <= pass_counts[12] + 1 <= 8


@pytest.fixture(scope="module")
def panel(spark, awkward_tables):
    extracts = Extracts.from_tables(spark, awkward_tables)
    return materialize(build_panel(extracts, clear_text), "panel")


def test_selects_top_risk_decile_per_canton(spark, tables, tmp_path):
    ranked = queries.rank_farms_for_inspection(spark, tables, str(tmp_path))
    registered_farms_sql = f"""SELECT farm_no, canton FROM {FIRST_REGISTER_ROWS}
        WHERE year = 2025 AND canton IS NOT NULL"""
    assert_same_rows(
        ranked.select("farm_no", "canton"),
        run_reference_sql(tables, registered_farms_sql),
    )
    ranked = ranked.toPandas().sort_values(["risk", "farm_no"], ascending=[False, True])
    assert ranked.risk.between(0, 1).all()
    for _, canton_pdf in ranked.groupby("canton"):
        assert list(canton_pdf.place) == list(range(1, len(canton_pdf) + 1))
        assert (
            canton_pdf.selected == (canton_pdf.place <= np.ceil(len(canton_pdf) / 10))
        ).all()
    assert (
        spark.read.parquet(f"{tmp_path}/selected_farms").count()
        == ranked.selected.sum()
    )

    outcomes_sql = f"SELECT farm_no, min(result) result FROM {INSPECTIONS_WITH_RESULT} WHERE year = 2025"
    labeled_pdf = ranked.merge(
        query_to_pandas(
            tables, f"{outcomes_sql} GROUP BY 1", ["farm_no", "result"]
        ).dropna()
    )
    labeled_pdf["probability"] = labeled_pdf.risk
    assert_min_auc(labeled_pdf, len(labeled_pdf), {250: 0.5, 2000: 0.6})


def test_ranking_ignores_target_year_inspections(spark, awkward_tables, tmp_path):
    extracts = Extracts.from_tables(spark, awkward_tables)
    past_extracts = extracts.replace(
        inspections=extracts["inspections"].where("inspection_date < '2025'")
    )
    full_ranking_df = planning.rank_farms_for_inspection(extracts, 2025, str(tmp_path))
    past_ranking_df = planning.rank_farms_for_inspection(
        past_extracts, 2025, str(tmp_path)
    )
    assert_same_rows(full_ranking_df, collect_rows(past_ranking_df))


def crop_profiles(tables, keys) -> pd.DataFrame:
    crops_sql = (
        f"SELECT * FROM {KNOWN_CROPS} WHERE ha > 0 AND {' + '.join(keys)} IS NOT NULL"
    )
    crops = query_to_pandas(tables, crops_sql, [*keys, "crop_name", "ha"])
    return crops.pivot_table("ha", keys, "crop_name", "sum", fill_value=0).astype(float)


def test_similar_farms_approximate_exact_nearest_neighbors(spark, tables):
    profiles = crop_profiles(tables, ["farm_no"])
    peers = queries.similar_farms(spark, tables).orderBy("farm_no", "place").toPandas()
    assert list(peers.farm_no) == list(profiles.index.repeat(5))
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    peer_cosines = cosines[
        tuple(map(profiles.index.get_indexer, (peers.farm_no, peers.peer_farm_no)))
    ]
    assert np.allclose(peers.similarity, peer_cosines, rtol=0, atol=1e-6)
    top_cosines = -np.sort(-cosines, axis=1)[:, :5].ravel()
    assert (peer_cosines >= top_cosines - 0.002).sum() >= 0.95 * len(top_cosines)


def test_farm_clusters_converge_with_low_inertia(spark, tables, tmp_path):
    keys = ["farm_no", "survey_year"]
    hectares = crop_profiles(tables, keys)
    shares = hectares.div(hectares.sum(axis=1), axis=0)
    clusters = (
        queries.cluster_farm_profiles(spark, tables, str(tmp_path))
        .orderBy(keys)
        .toPandas()
    )
    assert list(zip(clusters.farm_no, clusters.survey_year)) == list(shares.index)
    if len(clusters):
        centroids = shares.groupby(clusters.cluster.to_numpy()).mean()
        distances = np.linalg.norm(
            shares.to_numpy() - centroids.loc[clusters.cluster].to_numpy(), axis=1
        )
        min_distances = np.linalg.norm(
            shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).min(axis=1)
        assert np.allclose(clusters.distance, distances, rtol=0, atol=1e-6)
        assert (distances <= min_distances + 1e-12).mean() >= 0.95 and set(
            centroids.index
        ) <= set(range(8))
        assert len(distances) < 5000 or distances @ distances <= 0.35 * shares.var(
            ddof=0
        ).sum() * len(distances)
        stored_df = spark.read.parquet(f"{tmp_path}/farming_types").select(
            "cluster", "farm_years"
        )
        assert dict(stored_df.collect()) == clusters.cluster.value_counts().to_dict()


def test_bootstrap_matches_cluster_robust_standard_error(spark, tables):
    pdf = query_to_pandas(
        tables, IDENTIFIED_INSPECTIONS_SQL, ["farm_no", "theme", "failed"]
    )
    estimates = queries.bootstrap_failure_rates(spark, tables).collect()
    assert sorted(row.theme for row in estimates) == sorted(set(pdf.theme))
    for row in estimates:
        farms = (
            pdf[pdf.theme == row.theme].groupby("farm_no").failed.agg(["size", "sum"])
        )
        count = farms["size"].sum()
        rate = farms["sum"].sum() / farms["size"].sum()
        assert row[1:4] == (len(farms), count, rate)
        assert 0 <= row.rate_low <= row.rate_high <= 1
        if len(farms) >= 200:
            std_error = np.linalg.norm(farms["sum"] - rate * farms["size"]) / count
            assert row.standard_error == pytest.approx(std_error, rel=0.25)
            expected_interval = [rate - 1.96 * std_error, rate + 1.96 * std_error]
            assert [row.rate_low, row.rate_high] == pytest.approx(
                expected_interval, abs=std_error
            )


def reference_raking_weights(tables, num_iterations):
    margins = ["canton", "farm_zone", "farm_type"]
    population = query_to_pandas(
        tables,
        f"""SELECT *, (farm_no, year) IN (
            SELECT (farm_no, year) FROM {RECENT_INSPECTIONS} WHERE farm_no NOTNULL) AS inspected
        FROM {FIRST_REGISTER_ROWS} WHERE year >= 2019""",
        ["farm_no", "year", *margins, "inspected"],
    ).dropna()
    population["weight"] = population.inspected.astype(float).replace(0, np.nan)
    for margin in margins * num_iterations:
        weights = population.groupby(["year", margin]).weight
        population["weight"] *= weights.transform("size") / weights.transform("sum")
    return population[["farm_no", "year", "weight"]].dropna().to_dict("records")


def test_cell_level_raking_matches_farm_level_reference(spark, tables):
    assert_same_rows(
        queries.rake_inspection_weights(spark, tables),
        reference_raking_weights(tables, 20),
    )


def test_join_based_raking_matches_reference(spark, awkward_tables):
    extracts = Extracts.from_tables(spark, awkward_tables)
    weights_df = weighting.rake_inspection_weights(
        extracts, sweeps=2, max_cells_per_task=0
    )
    assert_same_rows(weights_df, reference_raking_weights(awkward_tables, 2))
