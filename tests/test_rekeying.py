"""Test that key rotation avoids shuffling full digests. All test data is synthetic."""

from furrow.functions.pseudonyms import DEMO_KEY, SECOND_DEMO_KEY
from furrow.plans.prepare import prepare_inspections
from furrow.plans.updates import rekey_panel
from furrow.sources.panel_store import PanelStore
from furrow.workspace import create_small_df
from tests.support import assert_same_rows, collect_rows, collect_stage_metrics


def test_rekeying_shuffles_less_than_two_digests_per_farm_year(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = spark.range(5_000, numPartitions=2).selectExpr(
        "nullif(id, 0) AS farm_no",
        "'2020-05-01' AS inspection_date",
        "'basic' AS inspection_type",
        "'water' AS theme",
        "0D AS current_fail",
        "0D AS previous_fail",
    )
    old_store, new_store = (
        PanelStore(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    levels_df = create_small_df(
        spark, [("theme", "water")], "column_name string, level string"
    )
    old_store.write(prepare_inspections(raw_df, DEMO_KEY), levels_df, DEMO_KEY)
    stages = collect_stage_metrics(
        spark,
        lambda: rekey_panel(old_store, new_store, raw_df, DEMO_KEY, SECOND_DEMO_KEY),
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 5_000 * 2 * 64
    assert_same_rows(
        new_store.rows(), collect_rows(prepare_inspections(raw_df, SECOND_DEMO_KEY))
    )
