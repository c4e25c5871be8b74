"""Test the reports against reference SQL and brute-force computations."""

from itertools import combinations

import numpy as np
import pytest

from furrow.layout import MEASURE_COLUMNS
from furrow.plans.sql import PANEL
from furrow.reports import outcomes, queries, sql
from furrow.sources.extracts import Extracts
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    pseudonymize_rows,
    job_name,
)

REFERENCE_SQL = {
    queries.farm_year_outcomes: sql.FARM_YEAR_OUTCOMES,
    queries.failure_rate_cube: sql.FAILURE_RATE_CUBE,
    queries.outcome_transitions: sql.OUTCOME_TRANSITIONS,
    queries.category_risk_odds: sql.CATEGORY_ODDS,
    queries.failure_by_size_decile: sql.SIZE_DECILES,
    queries.theme_co_failure: sql.THEME_CO_FAILURE,
    queries.inspection_history: sql.INSPECTION_HISTORY,
    queries.follow_up_after_failure: sql.FOLLOW_UPS,
    queries.overdue_farms: sql.OVERDUE_FARMS,
    queries.enrich_latest_structure: sql.LATEST_STRUCTURE,
    queries.structure_spells: sql.STRUCTURE_SPELLS,
    queries.top_nitrogen_importers: sql.TOP_NITROGEN_IMPORTERS,
    queries.stocking_density_outliers: sql.DENSITY_OUTLIERS,
    queries.regional_crop_trends: sql.REGIONAL_CROP_TRENDS,
    queries.link_farm_identities: sql.LINKED_FARMS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_report_matches_reference_sql(spark, tables, job):
    assert_same_rows(
        job(spark, tables),
        pseudonymize_rows(run_reference_sql(tables, REFERENCE_SQL[job])),
    )


def test_blockwise_theme_pairing_matches_reference_sql(spark, awkward_tables):
    pairs_df = outcomes.theme_co_failure(Extracts.from_tables(spark, awkward_tables), 3)
    assert_same_rows(pairs_df, run_reference_sql(awkward_tables, sql.THEME_CO_FAILURE))


def test_correlations_match_pairwise_reference(spark, tables):
    panel_rows = run_reference_sql(
        tables, f"SELECT *, (result = 'Fail')::double AS failed FROM ({PANEL})"
    )
    column_names = sorted([*MEASURE_COLUMNS, "failed"])
    columns = {
        name: np.array([row[name] for row in panel_rows], float)
        for name in column_names
    }

    def compute_correlation(a, b):
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        has_variance = len(x) and np.ptp(x) and np.ptp(y)
        correlation = float(np.corrcoef(x, y)[0, 1]) if has_variance else None
        return {
            "column_a": a,
            "column_b": b,
            "pair_rows": len(x),
            "correlation": correlation,
        }

    expected = [compute_correlation(a, b) for a, b in combinations(column_names, 2)]
    assert_same_rows(queries.measure_correlations(spark, tables), expected)
