"""Test that updates to large partitions write each row only once. All rows are synthetic."""

from itertools import count

import pytest

from furrow.functions.pseudonyms import DEMO_KEY
from furrow.sources import panel_store
from furrow.sources.panel_store import PanelStore
from furrow.workspace import create_small_df
from tests.support import collect_stage_metrics

NUM_FARMS = 1_000


def make_year_df(spark, year, theme, num_farms=NUM_FARMS):
    key_exprs = [f"id || '_{year}' AS ID", "string(id) AS farm"]
    df = spark.range(num_farms, numPartitions=2)
    return df.selectExpr(*key_exprs, f"{year} AS year", f"'{theme}' AS theme")


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(panel_store, "SMALL_FOLDER_BYTES", 0)
    store = PanelStore(spark, f"{tmp_path}/a panel")
    levels_df = create_small_df(
        spark, [("theme", "old")], "column_name string, level string"
    )
    store.write(
        make_year_df(spark, 2020, "old").union(make_year_df(spark, 2021, "old")),
        levels_df,
        DEMO_KEY,
    )
    return store


def sizes(store):
    row_counts = {
        row[:2]: row[2]
        for row in store.rows().groupBy("year", "theme").count().collect()
    }
    stored_counts = (
        store.yearly_level_counts().filter("column_name = 'theme'").collect()
    )
    assert row_counts == {(row.year, row.level): row.row_count for row in stored_counts}
    return row_counts


def count_rows_written(spark, update):
    return sum(stage.outputRecords() for stage in collect_stage_metrics(spark, update))


def test_upsert_writes_each_row_once(spark, store):
    updates_df = make_year_df(spark, 2020, "new", 5).union(
        make_year_df(spark, 2022, "new", 1)
    )
    assert (
        count_rows_written(
            spark, lambda: store.replace_farm_years(updates_df, None, DEMO_KEY)
        )
        < 1.1 * NUM_FARMS
    )
    unchanged_counts = {(2020, "old"): NUM_FARMS - 5, (2021, "old"): NUM_FARMS}
    assert sizes(store) == unchanged_counts | {(2020, "new"): 5, (2022, "new"): 1}


@pytest.mark.parametrize("whole", [False, True])
def test_interruption_between_file_moves_leaves_complete_new_panel(
    spark, store, monkeypatch, whole
):
    def fail_after_first_move(*args):
        if next(move_counter):
            raise InterruptedError
        original_move_file(*args)

    move_counter = count()
    original_move_file = panel_store.move_file
    new_df = make_year_df(spark, 2020, "new")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(panel_store, "move_file", fail_after_first_move)
        if whole:
            store.write(new_df, store.declared_levels(), DEMO_KEY)
        else:
            store.replace_years(new_df, [2020], None, DEMO_KEY)
    expected = {(2020, "new"): NUM_FARMS} | (
        {} if whole else {(2021, "old"): NUM_FARMS}
    )
    assert sizes(store) == expected
    assert "staged" not in store.finish_update()
    assert sizes(store) == expected


def test_replace_years_writes_each_row_once(spark, store):
    def refresh():
        store.replace_years(
            make_year_df(spark, 2020, "new"), [2020, 2021], None, DEMO_KEY
        )

    assert count_rows_written(spark, refresh) < 1.1 * NUM_FARMS
    assert sizes(store) == {(2020, "new"): NUM_FARMS}


def test_remove_farms_writes_retained_rows_once_and_purges_deleted_rows(
    spark, store, tmp_path
):
    farms_df = spark.range(10).selectExpr("string(id) AS farm")
    assert (
        count_rows_written(spark, lambda: store.remove_farms(farms_df))
        < 2.1 * NUM_FARMS
    )
    assert sizes(store) == {
        (2020, "old"): NUM_FARMS - 10,
        (2021, "old"): NUM_FARMS - 10,
    }
    reader = spark.read.schema("farm string").option("pathGlobFilter", "*.parquet")
    all_files_df = reader.parquet(str(tmp_path), recursiveFileLookup=True)
    assert all_files_df.join(farms_df, "farm").isEmpty()
