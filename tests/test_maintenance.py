"""Test incremental updates, failure recovery and key rotation for stored tables and panels."""

import pytest
from pyspark.sql.functions import col, raise_error

from furrow.functions.pseudonyms import DEMO_KEY, SECOND_DEMO_KEY
from furrow.plans import queries, updates
from furrow.plans.panel import store_panel
from furrow.plans.sql import PANEL
from furrow.plans.staged import STAGES, StagedBuild
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    pseudonymize_rows,
    collect_rows,
    collect_stage_metrics,
    unpack_panel,
)


@pytest.fixture
def extracts(spark, awkward_tables):
    return Extracts.from_tables(spark, awkward_tables)


@pytest.fixture
def whole_panel(awkward_tables):
    return run_reference_sql(awkward_tables, PANEL)


def test_incremental_refresh_and_merge_match_full_build(
    spark, extracts, whole_panel, tmp_path
):
    inspections_df = extracts["inspections"]
    is_late = col("line_no") > 1200
    initial_extracts = extracts.replace(inspections=inspections_df.filter(~is_late))
    store = store_panel(initial_extracts, DEMO_KEY, str(tmp_path), buckets=3)
    other_year_files = {
        file for file in store.rows().inputFiles() if "year=2024" not in file
    }

    updates.refresh_years(store, extracts, DEMO_KEY, [2024])
    expected_2024 = [row for row in whole_panel if row["year"] == 2024]
    assert_same_rows(
        store.rows().filter("year = 2024"), pseudonymize_rows(expected_2024)
    )
    assert other_year_files < set(store.rows().inputFiles())

    for _ in range(2):
        updates.merge_inspections(
            store, extracts, DEMO_KEY, inspections_df.filter(is_late)
        )
        assert_same_rows(store.rows(), pseudonymize_rows(whole_panel))
    with pytest.raises(ValueError, match="another secret"):
        updates.refresh_years(store, extracts, SECOND_DEMO_KEY, [2024])


def test_rekeyed_panel_matches_full_build_with_new_secret(
    spark, awkward_tables, whole_panel, tmp_path
):
    rekeyed_df = queries.rekey_panel(spark, awkward_tables, output=str(tmp_path))
    assert_same_rows(
        unpack_panel(rekeyed_df), pseudonymize_rows(whole_panel, key=SECOND_DEMO_KEY)
    )
    old_store, new_store = (
        PanelStore(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    assert_same_rows(new_store.levels(), collect_rows(old_store.levels()))


def test_failed_build_resumes_only_with_same_secret(
    spark, extracts, whole_panel, tmp_path
):
    def get_run_numbers(build):
        return dict(build.summary().select("stage", "run_no").collect())

    failing_df = extracts["land_use"].withColumn(
        "trees", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        StagedBuild(spark, str(tmp_path), DEMO_KEY).run(
            extracts.replace(land_use=failing_df)
        )

    resumed_build = StagedBuild(spark, str(tmp_path), DEMO_KEY)
    completed_stage_files = resumed_build.rows("prepare_milk").inputFiles()
    resumed_build.run(extracts)
    assert resumed_build.rows("prepare_milk").inputFiles() == completed_stage_files
    assert get_run_numbers(resumed_build) == dict.fromkeys(STAGES, 1) | {
        "prepare_area": 2,
        "build_panel": 2,
    }
    assert_same_rows(resumed_build.panel.rows(), pseudonymize_rows(whole_panel))

    rotated_build = StagedBuild(spark, str(tmp_path), SECOND_DEMO_KEY)
    rotated_build.run(extracts)
    assert get_run_numbers(rotated_build) == dict.fromkeys(STAGES, 3)
    assert_same_rows(
        rotated_build.panel.rows(), pseudonymize_rows(whole_panel, key=SECOND_DEMO_KEY)
    )


def test_stage_joins_and_counts_shuffle_compact_keys(
    spark, settings, extracts, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    replicated_df = extracts["land_use"].limit(1).crossJoin(spark.range(40_000))
    uninspected_df = replicated_df.withColumn("farm_no", -1 - col("id")).drop("id")
    enlarged_extracts = extracts.replace(
        land_use=extracts["land_use"].unionByName(uninspected_df)
    )
    build = StagedBuild(spark, str(tmp_path), DEMO_KEY)
    build.run(enlarged_extracts, STAGES[:-1])
    stages = collect_stage_metrics(
        spark, lambda: (build.run(enlarged_extracts), build.summary().collect())
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 128 * 40_000
