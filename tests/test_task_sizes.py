"""Tests that write parallelism for wide rows scales with input size. All data is synthetic."""

import pyarrow.parquet as pq

from furrow import session
from furrow.files import input_bytes
from furrow.functions.pseudonyms import DEMO_KEY
from furrow.sources.panel_store import PanelStore
from furrow.workspace import materialize, create_small_df
from tests.support import assert_same_rows, collect_rows, collect_stage_metrics


def farms(spark, num_rows):
    columns = [
        "sha2(string(id), 512) AS ID",
        "sha2(string(-id), 512) AS farm",
        "2020 AS year",
    ]
    return materialize(spark.range(num_rows).selectExpr(*columns), "farms")


def test_small_input_keeps_original_session(spark):
    df = farms(spark, 10)
    assert session.with_small_tasks(df) is df


def test_input_bytes_estimates_size_of_few_and_many_files(spark, tmp_path):
    for num_files in (2, 40):
        table_dir = tmp_path / f"{num_files} files"
        spark.range(10**5, numPartitions=num_files).write.parquet(str(table_dir))
        total_bytes = sum(file.stat().st_size for file in table_dir.glob("*.parquet"))
        assert (
            total_bytes
            <= input_bytes(spark.read.parquet(str(table_dir)))
            < 1.1 * total_bytes
        )


def test_large_panel_is_written_by_small_tasks(spark, settings, monkeypatch, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = farms(spark, 40_000)
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        session, "WIDE_TASK_BYTES", input_bytes(df) // (4 * num_cores + 16)
    )
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    joined_df = df.join(df.select("ID"), "ID")
    levels_df = create_small_df(
        spark, [("theme", "water")], "column_name string, level string"
    )
    store = PanelStore(spark, str(tmp_path))
    stages = collect_stage_metrics(
        spark, lambda: store.write(joined_df, levels_df, DEMO_KEY)
    )
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == 40_000)
    assert write_stage.numTasks() > 2 * num_cores + 8
    file_metadata = pq.read_metadata(next(tmp_path.glob("rows/*/*/*.parquet")))
    assert file_metadata.row_group(0).column(0).compression == "ZSTD"
    assert_same_rows(store.rows(), collect_rows(df))


def test_large_input_caps_codegen_method_size_at_jit_limit(
    spark, settings, monkeypatch
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    settings({limit_key: "65535"})
    df = farms(spark, 1_000)
    assert session.with_codegen_method_limit(df) is df
    for num_tasks in (1, 2 * spark.sparkContext.defaultParallelism):
        monkeypatch.setattr(session, "WIDE_TASK_BYTES", input_bytes(df) // num_tasks)
        for tuned_df in (
            session.with_codegen_method_limit(df),
            session.with_small_tasks(df),
        ):
            assert (
                tuned_df.sparkSession.conf.get(limit_key) == "8000"
                and tuned_df.count() == 1_000
            )
    assert spark.conf.get(limit_key) == "65535"


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, tmp_path):
    columns = [
        "sha2(string(id % 9), 512) AS ID",
        "string(id % 9) AS farm",
        "2020 AS year",
    ]
    df = spark.range(5_000).selectExpr(
        *columns, "'water' AS theme", "id % 9 / 7 AS milk"
    )
    levels_df = create_small_df(
        spark, [("theme", "water")], "column_name string, level string"
    )
    store = PanelStore(spark, str(tmp_path))
    store.write(df, levels_df, DEMO_KEY)
    row_group = (
        pq.read_metadata(next(tmp_path.glob("rows/*/*/*.parquet")))
        .row_group(0)
        .to_dict()
    )
    dictionary_columns = {
        chunk["path_in_schema"]
        for chunk in row_group["columns"]
        if chunk["has_dictionary_page"]
    }
    assert dictionary_columns == {"farm", "theme"}
    assert_same_rows(store.rows(), collect_rows(df))


def test_erasure_sorts_large_panel_in_small_tasks(
    spark, settings, monkeypatch, tmp_path
):
    # With a negligible file open cost, Spark would otherwise pack the files into one task per core.
    settings({"spark.sql.files.openCostInBytes": "1"})
    num_cores = spark.sparkContext.defaultParallelism
    df = farms(spark, 20_000).repartition(4 * num_cores)
    levels_df = create_small_df(
        spark, [("theme", "water")], "column_name string, level string"
    )
    store = PanelStore(spark, str(tmp_path))
    store.write(df, levels_df, DEMO_KEY)
    monkeypatch.setattr(
        session, "WIDE_TASK_BYTES", input_bytes(store.rows()) // (4 * num_cores)
    )
    erased_farms_df = spark.range(10).selectExpr("sha2(string(-id), 512) AS farm")
    stages = collect_stage_metrics(spark, lambda: store.remove_farms(erased_farms_df))
    write_stages = [stage for stage in stages if stage.outputRecords() == 19_990]
    assert write_stages and all(
        stage.numTasks() >= 4 * num_cores for stage in write_stages
    )
    assert store.rows().sparkSession is spark
    expected_df = df.join(erased_farms_df, "farm", "left_anti").select(df.columns)
    assert_same_rows(store.rows(), collect_rows(expected_df))
