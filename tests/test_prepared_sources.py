"""Test building panels from prepared, bucketed sources. The secret is a dummy test value."""

import re

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from furrow import cli
from furrow.files import read_json
from furrow.functions.pseudonyms import DEMO_KEY, clear_text
from furrow.operators import joins
from furrow.operators.categories import get_level_metadata
from furrow.plans import sql, updates
from furrow.plans.panel import build_panel, store_panel
from furrow.plans.prepared import PreparedSources, prepare_sources, prepare_years
from furrow.sources.extracts import Extracts
from furrow.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    collect_plan_metrics,
    run_reference_sql,
    pseudonymize_rows,
    get_query_plan,
    collect_column,
)


@pytest.fixture(scope="module")
def extracts(spark, awkward_tables):
    return Extracts.from_tables(spark, awkward_tables)


@pytest.fixture(scope="module")
def folder(extracts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sources") / "in buckets")
    prepare_sources(extracts, path, buckets=4)
    return path


@pytest.fixture
def sources(spark, folder):
    """Open the prepared sources after dropping their catalog entries, to simulate a new session."""
    for table in spark.catalog.listTables(pattern="furrow_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return PreparedSources.open(spark, folder)


def make_inspection_extracts(inspections_df):
    return Extracts({"inspections": inspections_df}.__getitem__)


def test_only_inspections_are_shuffled(settings, extracts, sources, awkward_tables):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    panel_df = build_panel(
        make_inspection_extracts(extracts["inspections"]), clear_text, sources=sources
    )
    scans = [
        (node, ancestors)
        for node, _, ancestors in collect_plan_metrics(panel_df)
        if "FileScan" in node
    ]
    assert ["Exchange" in ancestors for _, ancestors in scans] == [True] + [False] * 5
    assert all("Bucketed: true" in node for node, _ in scans[1:])
    assert_same_rows(panel_df, run_reference_sql(awkward_tables, sql.PANEL))


def test_small_batch_reads_one_bucket_and_partition_per_source(
    spark, settings, sources
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    farm_year = sources.tables[0].select("ID", "year").first()
    batch_df = create_small_df(spark, [farm_year], "ID string, year int")
    assert (
        get_query_plan(sources.widen(batch_df)).count(
            "SelectedBucketsCount: 1 out of 4"
        )
        == 5
    )
    scan_metrics = [
        metrics
        for node, metrics, _ in collect_plan_metrics(sources.widen(batch_df))
        if "FileScan" in node
    ]
    assert [metrics["numPartitions"] for metrics in scan_metrics] == [1] * 5
    with pytest.raises(ValueError, match="only from 2019"):
        sources.widen(batch_df.withColumn("year", lit(2018)))


def test_hot_keys_are_detected_from_stored_statistics(
    extracts, sources, awkward_tables, monkeypatch
):
    monkeypatch.setattr(joins, "FLOOD_ROWS", 3)
    panel_df = build_panel(extracts, clear_text, sources=sources)
    assert "_cell" in get_query_plan(panel_df) and not re.search(
        "land_use|crop_areas", get_query_plan(panel_df)
    )
    assert_same_rows(panel_df, run_reference_sql(awkward_tables, sql.PANEL))


def test_hot_key_in_source_is_split_across_tasks(spark, settings, extracts, tmp_path):
    hot_key_df = spark.range(40_000, numPartitions=8).selectExpr(
        "2024 survey_year", "id / 7 trees"
    )
    skewed_extracts = extracts.replace(
        land_use=extracts["land_use"].unionByName(hot_key_df, True)
    )
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    sources = prepare_sources(skewed_extracts, str(tmp_path), buckets=2)
    rows_per_file_df = sources.tables[2].groupBy("_metadata.file_path").count()
    assert max(collect_column(rows_per_file_df, "count")) < 20_000

    nodes = collect_plan_metrics(
        build_panel(skewed_extracts, clear_text, sources=sources).select("trees")
    )
    rows_per_scan = [
        metrics["numOutputRows"]
        for node, metrics, _ in nodes
        if re.match("FileScan.*trees", node)
    ]
    assert len(rows_per_scan) == 2 and 40_000 < sum(rows_per_scan) < 55_000


def test_merge_requires_only_inspections_extract(
    extracts, sources, awkward_tables, tmp_path
):
    inspections_df = extracts["inspections"]
    is_late = expr("line_no % 40 = 0 OR theme <=> 'water'")
    initial_extracts = extracts.replace(inspections=inspections_df.filter(~is_late))
    store = store_panel(initial_extracts, DEMO_KEY, str(tmp_path), sources=sources)
    batch_df = inspections_df.filter(is_late)
    inspection_extracts = make_inspection_extracts(inspections_df)
    updates.merge_inspections(
        store, inspection_extracts, DEMO_KEY, batch_df, sources=sources
    )
    assert_same_rows(
        store.rows(), pseudonymize_rows(run_reference_sql(awkward_tables, sql.PANEL))
    )
    assert_same_rows(
        store.level_usage(), run_reference_sql(awkward_tables, sql.LEVEL_USAGE)
    )


def test_prepare_years_recovers_from_failed_run(
    spark, extracts, awkward_tables, tmp_path
):
    land_use_df = extracts["land_use"]
    misdated_df = land_use_df.withColumn(
        "survey_year", expr("IF(survey_year = 2024, 2030, survey_year)")
    )
    initial_sources = prepare_sources(
        extracts.replace(land_use=misdated_df), str(tmp_path), buckets=2
    )
    unaffected_files = {
        file
        for file in initial_sources.tables[2].inputFiles()
        if "year=2030" not in file
    }

    failing_df = land_use_df.withColumn("trees", raise_error("lost").cast("double"))
    with pytest.raises(Exception, match="lost"):
        prepare_years(extracts.replace(land_use=failing_df), str(tmp_path), [2024])
    with pytest.raises(FileNotFoundError):
        PreparedSources.open(spark, str(tmp_path))

    recovered_sources = prepare_years(extracts, str(tmp_path), [2030])
    assert unaffected_files < set(recovered_sources.tables[2].inputFiles())
    assert 2030 not in collect_column(recovered_sources.tables[2], "year")
    panel_df = build_panel(extracts, clear_text, sources=recovered_sources)
    assert_same_rows(panel_df, run_reference_sql(awkward_tables, sql.PANEL))


def test_cli_updates_and_exports_stored_panel(
    spark, extracts, sources, awkward_tables, tmp_path
):
    def run_cli(command, *args, **paths):
        path_args = (f"--{option}={tmp_path}/{name}" for option, name in paths.items())
        cli.main([command, *path_args, *args])

    expected = run_reference_sql(awkward_tables, sql.PANEL)
    farm = next(row["farm"] for row in expected if row["farm"])
    store = store_panel(
        extracts, DEMO_KEY, f"{tmp_path}/panel", first_year=2021, sources=sources
    )
    extracts["inspections"].filter("inspection_date LIKE '2020%'").write.parquet(
        f"{tmp_path}/late"
    )
    (tmp_path / "key").write_text(DEMO_KEY.secret)
    (tmp_path / "farms").write_text(farm)
    key_arg = f"--key-file={tmp_path}/key"
    tables_arg = f"--tables={awkward_tables}"

    run_cli("prepare", tables_arg, "--buckets=2", output="sources")
    run_cli(
        "refresh",
        key_arg,
        tables_arg,
        "--years",
        "2019",
        panel="panel",
        sources="sources",
    )
    run_cli(
        "merge", key_arg, tables_arg, panel="panel", sources="sources", batch="late"
    )
    assert_same_rows(store.rows(), pseudonymize_rows(expected))

    run_cli("find", key_arg, panel="panel", farms="farms", output="found")
    matched_df = spark.read.parquet(f"{tmp_path}/found/result")
    assert_same_rows(
        matched_df, pseudonymize_rows([row for row in expected if row["farm"] == farm])
    )

    run_cli(
        "extend",
        key_arg,
        f"--source={awkward_tables}/land_use.parquet",
        panel="panel",
        output="wide",
    )
    run_cli("export", "--by=year", panel="wide", output="years")
    exported_df = spark.read.parquet(f"{tmp_path}/years/exports")
    assert exported_df.count() == len(expected) and "canton_x" in get_level_metadata(
        exported_df
    )


def test_large_sources_get_more_buckets_than_cores(
    spark, extracts, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "furrow.plans.prepared.input_bytes", lambda df: num_cores * 8 * 2**20
    )
    sources = prepare_sources(extracts, str(tmp_path), first_year=2024)
    assert read_json(spark, f"{tmp_path}/sources.json")["buckets"] == 7 * num_cores // 2
    panel_df = build_panel(extracts, clear_text, 2024, sources=sources)
    assert_same_rows(
        panel_df, build_panel(extracts, clear_text, 2024).toArrow().to_pylist()
    )
