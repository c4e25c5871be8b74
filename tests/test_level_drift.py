"""Test category drift computed from the level counts of a small synthetic panel."""

from furrow.audits.drift import compute_category_drift
from furrow.functions.pseudonyms import DEMO_KEY
from furrow.sources.panel_store import PanelStore
from furrow.workspace import create_small_df


def panel_rows(spark, cantons_by_year):
    rows = [
        (f"{farm}_{year}", str(farm), year, canton)
        for year, cantons in cantons_by_year.items()
        for farm, canton in enumerate(cantons)
    ]
    return create_small_df(
        spark, rows, "ID string, farm string, year int, canton string"
    )


def make_panel_store(spark, path, cantons_by_year):
    store = PanelStore(spark, str(path))
    levels_schema = "column_name string, level string"
    store.write(
        panel_rows(spark, cantons_by_year),
        create_small_df(spark, [], levels_schema),
        DEMO_KEY,
        2,
    )
    return store


def test_drift_reflects_updates_without_scanning_panel_rows(spark, tmp_path):
    cantons_by_year = {2019: ["BE", "BE", "BE", "ZH"], 2021: ["BE", None], 2022: ["ZH"]}
    store = make_panel_store(spark, tmp_path, cantons_by_year)
    drift_df = compute_category_drift(store.yearly_level_counts())
    assert {path.split("/")[-4] for path in drift_df.inputFiles()} == {"counts"}
    unchanged_row = ("canton", 2021, 2019, 2, 2, 1, 1, 0.5)
    assert sorted(drift_df.collect()) == [
        unchanged_row,
        ("canton", 2022, 2021, 1, 1, 1, 2, 1.0),
    ]

    store.replace_farm_years(panel_rows(spark, {2022: [None, "BE"]}), None, DEMO_KEY)
    drift_df = compute_category_drift(store.yearly_level_counts())
    assert sorted(drift_df.collect()) == [
        unchanged_row,
        ("canton", 2022, 2021, 2, 2, 0, 0, 0.0),
    ]


def test_drift_is_empty_with_fewer_than_two_years(spark, tmp_path):
    for name, cantons_by_year in {"one": {2020: ["BE"]}, "none": {}}.items():
        assert compute_category_drift(
            make_panel_store(
                spark, tmp_path / name, cantons_by_year
            ).yearly_level_counts()
        ).isEmpty()
