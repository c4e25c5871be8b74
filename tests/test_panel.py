"""Test the prepared extracts and the panel against reference SQL."""

import pytest

from furrow.functions.pseudonyms import DEMO_KEY, SECOND_DEMO_KEY
from furrow.operators import joins
from furrow.plans import extras, panel, queries, sql
from furrow.sources.extracts import Extracts
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    pseudonymize_rows,
    job_name,
    unpack_panel,
)

REFERENCE_SQL = {
    queries.prepare_inspections: sql.PREPARED_INSPECTIONS,
    queries.prepare_structure: sql.PREPARED_STRUCTURE,
    queries.attach_nutrients: sql.STRUCTURE_WITH_NUTRIENTS,
    queries.prepare_milk: sql.PREPARED_MILK,
    queries.prepare_area: sql.PREPARED_AREA,
    queries.prepare_crops: sql.PREPARED_CROPS,
    queries.prepare_animals: sql.PREPARED_ANIMALS,
    queries.build_panel: sql.PANEL,
    queries.register_panel: sql.REGISTER_PANEL,
    queries.panel_extra_columns: sql.PANEL_WITH_EXTRA_COLUMNS,
    queries.erase_farms: sql.PANEL_WITHOUT_EXITED_FARMS,
    queries.find_farms: sql.PANEL_OF_EXITED_FARMS,
    queries.panel_sink: sql.LEVEL_USAGE,
    queries.panel_level_drift: sql.LEVEL_DRIFT,
    queries.panel_from_prepared_sources: sql.PANEL,
    queries.theme_panel: sql.WATER_PANEL,
    queries.extend_stored_panel: sql.PANEL_WITH_ADDITIONAL_SOURCE,
    queries.export_canton_panels: sql.LEVEL_USAGE_BY_CANTON,
    queries.impute_panel: sql.IMPUTED_PANEL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_job_matches_reference_sql(spark, tables, job):
    assert_same_rows(
        unpack_panel(job(spark, tables)),
        pseudonymize_rows(run_reference_sql(tables, REFERENCE_SQL[job])),
    )


def test_key_rotation_maps_old_to_new_pseudonyms(spark, tables):
    old_key_rows = pseudonymize_rows(
        run_reference_sql(tables, sql.INSPECTED_KEYS), ["old_id", "old_farm"]
    )
    expected = pseudonymize_rows(old_key_rows, ["new_id", "new_farm"], SECOND_DEMO_KEY)
    assert_same_rows(queries.rotate_pseudonyms(spark, tables), expected)


def test_skew_join_path_matches_reference_sql(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(joins, "FLOOD_ROWS", 3)
    for job in (queries.build_panel, queries.register_panel):
        expected = pseudonymize_rows(
            run_reference_sql(awkward_tables, REFERENCE_SQL[job])
        )
        assert_same_rows(unpack_panel(job(spark, awkward_tables)), expected)


def test_rejects_source_missing_required_column(spark, sample_tables):
    extracts = Extracts.from_tables(spark, sample_tables)
    incomplete_extracts = extracts.replace(
        land_use=extracts["land_use"].drop("grass_area")
    )
    with pytest.raises(ValueError, match="land_use lacks .*grass_area"):
        panel.build_panel(incomplete_extracts, DEMO_KEY)


@pytest.mark.parametrize(
    "columns, reason",
    [
        ({"land_use": {"absent": "x"}}, "lacks"),
        ({"nutrient_flows": {"cantonal_id": "x"}}, "identify"),
        ({"land_use": {"farm_zone": "Zone"}}, "taken"),
        ({"land_use": {"canton": "x"}, "nutrient_flows": {"canton": "x"}}, "taken"),
        ({"crop_areas": {"ha": "x"}}, "only from"),
    ],
)
def test_rejects_invalid_extra_columns(spark, sample_tables, columns, reason):
    with pytest.raises(ValueError, match=reason):
        extras.panel_with_extras(
            Extracts.from_tables(spark, sample_tables), DEMO_KEY, columns
        )


def test_numeric_nutrient_extra_column_is_filled_like_measures(spark, awkward_tables):
    extracts = Extracts.from_tables(spark, awkward_tables)
    panel_df = extras.panel_with_extras(
        extracts, DEMO_KEY, {"nutrient_flows": {"hof_mg": "hof_ntot"}}
    )
    assert panel_df.filter("NOT hof_ntot <=> hofMg").isEmpty()
