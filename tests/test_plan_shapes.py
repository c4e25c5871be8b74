"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from furrow.audits.values import previous_outcomes
from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer, clear_text
from furrow.operators.joins import partition_by_membership
from furrow.plans.panel import build_panel
from furrow.reports import history
from furrow.reports.register import top_nitrogen_importers
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize
from tests.support import get_query_plan, collect_column

# Make a few thousand rows behave like a table that is too large to broadcast.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}

ROW_LEVEL_JOINS = {
    "panel": lambda extracts: build_panel(extracts, DEMO_KEY),
    "history": history.inspection_history,
    "follow_up": history.follow_up_after_failure,
    "latest_structure": history.latest_structure,
    "previous_outcomes": previous_outcomes,
    "membership": lambda extracts: partition_by_membership(
        extracts["inspections"], extracts["crop_areas"], "farm_no"
    ).marked,
}


@pytest.fixture
def extracts(spark, sample_tables):
    return Extracts.from_tables(spark, sample_tables)


@pytest.mark.parametrize("job", ROW_LEVEL_JOINS)
def test_duplicate_inspections_trigger_skew_join(spark, settings, extracts, job):
    # AQE detects skew by compressed size, and duplicate rows compress very well.
    duplicates_df = spark.range(10**9, 10**9 + 100_000, numPartitions=8).selectExpr(
        "id AS line_no",
        "7L AS farm_no",
        "'2024-05-05' AS inspection_date",
        "'soil' AS theme",
    )
    skewed_df = extracts["inspections"].unionByName(
        duplicates_df.selectExpr("*", "1D current_fail"), True
    )
    skewed_df = materialize(skewed_df, "flooded")
    settings(LARGE_INPUT_SETTINGS)
    result_df = ROW_LEVEL_JOINS[job](extracts.replace(inspections=skewed_df))
    result_df.toArrow()
    assert "SortMergeJoin(skew=true)" in get_query_plan(result_df)


@pytest.mark.parametrize(
    "source, measure, column",
    [("land_use", "trees", "trees"), ("nutrient_flows", "hof_mg", "hofMg")],
)
def test_hot_key_in_source_is_split_across_tasks(
    spark, settings, extracts, source, measure, column
):
    hot_key_df = spark.range(20_000, numPartitions=8).selectExpr(
        "2024 survey_year", f"id / 7 {measure}"
    )
    skewed_df = materialize(extracts[source].unionByName(hot_key_df, True), "flooded")
    settings(LARGE_INPUT_SETTINGS)
    result_df = build_panel(extracts.replace(**{source: skewed_df}), DEMO_KEY)
    partition_ids_pdf = result_df.select(
        "year", column, spark_partition_id().alias("task")
    ).toPandas()
    partition_sizes = partition_ids_pdf[
        partition_ids_pdf.year == 2024
    ].task.value_counts()
    assert (
        partition_sizes.sum() > 20_000
        and partition_sizes.max() <= partition_sizes.sum() / 2
    )


def test_join_fan_out_is_spread_across_tasks(spark, extracts):
    null_key_df = spark.range(20).selectExpr(
        "2024 AS survey_year", "'2024-05-05' AS inspection_date"
    )
    source_names = ["inspections", "farm_structure", "land_use", "animals_summering"]
    skewed_extracts = extracts.replace(
        **{n: extracts[n].unionByName(null_key_df, True) for n in source_names}
    )
    partition_ids_df = build_panel(skewed_extracts, clear_text).select(
        "ID", spark_partition_id().alias("task")
    )
    partition_sizes = collect_column(
        partition_ids_df.where("ID = 'NA_2024'").groupBy("task").count(), "count"
    )
    assert (
        sum(partition_sizes) >= 20**4
        and len(partition_sizes) >= 6
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_each_table_is_shuffled_once_before_hashing(settings, extracts):
    settings(LARGE_INPUT_SETTINGS)
    plan = get_query_plan(build_panel(extracts, DEMO_KEY))
    # Six shuffles for the farm-year join, plus two to first join the register to the nutrients.
    assert plan.count("Exchange") == 6 + 2
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_theme_filter_is_pushed_down_to_single_inspections_scan(settings, extracts):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(build_panel(extracts, DEMO_KEY, theme="water"))
    (scan,) = re.findall(".*inspections.parquet.*", plan)
    assert "EqualTo(theme,water)" in scan


def test_panel_prunes_scans_and_hashes_once(settings, extracts):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(build_panel(extracts, DEMO_KEY))
    assert (
        len(
            re.findall(r"PushedFilters: .*GreaterThanOrEqual\(survey_year,2019\)", plan)
        )
        == 7
    )
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("remark|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_unused_sources_and_pseudonyms_are_pruned(settings, extracts):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_query_plan(build_panel(extracts, DEMO_KEY).select("theme", "LN"))
    assert not re.search("Python|crop_areas|milk_records", plan)


def test_sha256_panel_uses_no_python_udf(extracts):
    assert "Python" not in get_query_plan(
        build_panel(extracts, Pseudonymizer(DEMO_KEY.secret, "sha256"))
    )


def test_top_n_limit_is_applied_before_shuffle(extracts):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(top_nitrogen_importers(extracts))
    )
