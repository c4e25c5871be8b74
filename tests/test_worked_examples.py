"""Tests for audits and reports on three synthetic farms, checked against hand-computed results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrow.audits import queries as audits
from furrow.reports import queries as reports
from tests.awkward_tables import write_empty_tables
from tests.support import assert_same_rows, pseudonymize_rows, job_name

TABLES = {
    "inspections": [
        "line_no farm_no inspection_date theme current_fail previous_fail",
        (1, 1, "2018-06-01", "soil", 1.0, None),
        (2, 1, "2020-01-01", "soil", 0.5, 1.0),
        (3, 1, "2020-01-01", "water", 1.0, 0.0),
        (4, 1, "2020-01-11", "soil", 0.0, 0.0),
        (5, 2, "2020-03-01", "soil", 0.0, None),
        (6, 2, "2022-03-01", "soil", 25.0, 0.0),
        (7, 3, "soon", "soil", 1.0, None),
    ],
    "farm_structure": [
        "line_no farm_no cantonal_id survey_year canton organic farm_zone ln_ha gve",
        (1, 1, "A", 2020, "BE", "Ja", "hill", "10", "10"),
        (2, 1, "A", 2020, "ZH", "Ja", "hill", "99", "10"),
        (3, 2, "B", 2020, "BE", "Nein", "hill", "20", "40"),
        (4, 2, "B", 2021, "BE", "Ja", "hill", "junk", None),
        (5, 1, "A", 2025, "BE", "Ja", "hill", "10", None),
        (6, 3, "B", 2020, None, None, "hill", "1", "100"),
    ],
    "nutrient_flows": [
        "cantonal_id survey_year hof_ntot",
        *[("A", 2020, 100.0), ("A", 2020, 100.0), ("B", 2020, 100.0), ("X", 2020, 5.0)],
    ],
    "crop_areas": [
        "farm_no survey_year crop_label ha",
        *[(1, 2020, "Silomais", "4"), (1, 2020, "Kartoffeln", "x")],
        *[(2, 2020, "Kartoffeln", "12"), (2, 2021, "Kartoffeln", "6")],
    ],
}

ODDS_CI_FACTOR = math.exp(1.96 * math.sqrt(1 / 2.5 + 1 / 1.5 + 1 / 0.5 + 1 / 1.5))

# For jobs with large outputs, compare only the rows that match these predicates.
RESULT_FILTERS = {
    audits.audit_lost_values: "lost_count > 0",
    audits.audit_source_coverage: "matched_farms > 0",
    audits.heavy_farm_keys: "farm_no = 1",
    audits.column_cardinality: "column_name IN ('ID', 'result', 'LN')",
    audits.complete_case_loss: "theme = 'soil' AND column_name = 'LN'",
    audits.panel_profile: "column_name = 'LN'",
    reports.failure_rate_cube: "grouped_by IN ('total', 'canton+theme')",
    reports.category_risk_odds: "level = 'Ja'",
}
EXPECTED_RESULTS = {
    audits.audit_lost_values: [
        ("inspections", "inspection_date", 7, 0, 1, 1),
        ("inspections", "current_fail", 7, 0, 1, 1),
        ("farm_structure", "ln_ha", 6, 0, 1, 1),
        ("crop_areas", "ha", 4, 0, 1, 1),
    ],
    audits.audit_repeated_keys: [
        ("farm_structure", "1_2020", 2, 2),
        ("nutrient_flows", "A_2020", 2, 1),
    ],
    audits.audit_join_fanout: [(1, 2020, 3, 2, 4, 0, 0, 12)],
    audits.audit_source_coverage: [
        (2020, "farm_structure", 2, 2, 1, 1.0),
        (2020, "nutrient_flows", 2, 2, 1, 1.0),
        (2020, "crop_areas", 2, 2, 0, 1.0),
    ],
    audits.audit_bridge_keys: [
        ("B_2020", "shared", 1, 2, 2),
        ("X_2020", "orphan", 1, 0, 0),
    ],
    audits.audit_previous_outcome: [
        (2, 1, "Fail", "Fail", "agrees"),
        (3, None, "Pass", None, "no_history"),
        (4, 2, "Pass", "Fail", "differs"),
        (5, None, None, None, "no_history"),
        (6, 5, "Pass", "Pass", "agrees"),
    ],
    audits.reconcile_crop_area: [
        (1, 2020, 2, 1, 10.0, 4.0, 40.0),
        (2, 2020, 1, 0, 20.0, 12.0, 60.0),
        (2, 2021, 1, 0, None, 6.0, None),
        (1, 2025, 0, 0, 10.0, None, None),
        (3, 2020, 0, 0, 1.0, None, None),
    ],
    audits.heavy_farm_keys: [("inspections", 1, 7, 4), ("crop_areas", 1, 4, 2)],
    audits.column_cardinality: [("ID", 3), ("result", 3), ("LN", 4)],
    audits.complete_case_loss: [("soil", "LN", 10, 0, 1, 0)],
    audits.panel_profile: [
        (2020, "LN", 0, 0, 0, 13, 10.0, 99.0, (6 * 10 + 6 * 99 + 20) / 13),
        (2022, "LN", 1, 0, 0, 0, None, None, None),
    ],
    reports.farm_year_outcomes: [
        (
            "1_2020",
            "1",
            2020,
            3,
            1,
            2,
            2,
            2,
            date(2020, 1, 1),
            date(2020, 1, 11),
            "Fail",
        ),
        (
            "2_2020",
            "2",
            2020,
            1,
            1,
            0,
            1,
            1,
            date(2020, 3, 1),
            date(2020, 3, 1),
            "Pass",
        ),
        ("2_2022", "2", 2022, 1, 0, 0, 1, 1, date(2022, 3, 1), date(2022, 3, 1), None),
    ],
    reports.failure_rate_cube: [
        ("total", None, None, None, 4, 2, 2, 0.5),
        ("canton+theme", None, "BE", "soil", 3, 1, 2, 1 / 3),
        ("canton+theme", None, "BE", "water", 1, 1, 1, 1.0),
    ],
    reports.outcome_transitions: [
        ("soil", None, 1, 0, 0, 1, 0.0, 1.0, None),
        ("water", None, 0, 1, 0, 0, 1.0, None, None),
    ],
    reports.category_risk_odds: [
        ("organic", "Ja", 2, 1, 0, 1, 5.0, 5 / ODDS_CI_FACTOR, 5 * ODDS_CI_FACTOR)
    ],
    reports.failure_by_size_decile: [
        (2020, 1, 3, 2, 2 / 3, 10.0, 10.0),
        (2020, 8, 1, 0, 0.0, 20.0, 20.0),
    ],
    reports.theme_co_failure: [("soil", "water", 1, 1, 1, 1, 1.0)],
    reports.inspection_history: [
        *[(2, 1, 1, 1, 579, 579), (3, 1, 1, 1, 579, 579), (4, 3, 3, 3, 10, 10)],
        *[(5, 0, 0, 0, None, None), (6, 1, 0, 0, 730, None)],
    ],
    reports.follow_up_after_failure: [
        (2, 4, "Pass", 10, 10),
        (3, None, None, None, None),
    ],
    reports.overdue_farms: [(1, "BE", 2020, date(2020, 1, 11))],
    reports.enrich_latest_structure: [
        *[(line_no, 2020, 1, 2020, "BE", 10.0, 10.0) for line_no in (2, 3, 4)],
        (5, 2020, 3, 2020, "BE", 20.0, 40.0),
        (6, 2022, 4, 2021, "BE", None, None),
    ],
    reports.structure_spells: [
        (1, 2020, 2020, None, None, "Ja", "entry"),
        (1, 2025, 2025, None, None, "Ja", "return"),
        (2, 2020, 2020, None, None, "Nein", "entry"),
        (2, 2021, 2021, None, None, "Ja", "change"),
        (3, 2020, 2020, None, None, None, "entry"),
    ],
    reports.top_nitrogen_importers: [
        ("BE", 2020, 1, 1, 200.0, 20.0),
        ("BE", 2020, 2, 2, 100.0, 5.0),
    ],
    reports.stocking_density_outliers: [(3, 2020, "hill", 3, 100.0, 2.0, 1.0)],
    reports.regional_crop_trends: [
        ("BE", 2020, "siloMaize", 1, 4.0, 25.0, None),
        ("BE", 2020, "potatos", 1, 12.0, 75.0, None),
        ("BE", 2021, "potatos", 1, 6.0, 100.0, 12.0),
    ],
    reports.link_farm_identities: [(1, 1, 1, 1), (2, 2, 2, 1), (3, 2, 2, 1)],
}


@pytest.fixture(scope="module")
def three_farms(sample_tables, tmp_path_factory) -> str:
    tables_dir = write_empty_tables(
        sample_tables, tmp_path_factory.mktemp("three-farms")
    )
    for table_name, (header, *rows) in TABLES.items():
        path = f"{tables_dir}/{table_name}.parquet"
        records = [dict(zip(header.split(), row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
    return tables_dir


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=job_name)
def test_job_matches_hand_computed_result(spark, three_farms, job):
    result_df = job(spark, three_farms).filter(RESULT_FILTERS.get(job, "true"))
    expected = [
        dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED_RESULTS[job]
    ]
    assert_same_rows(result_df, pseudonymize_rows(expected))
