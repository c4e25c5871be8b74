"""Tests for streaming jobs with out-of-order data, restarts and batch replay."""

from datetime import date, datetime
from functools import partial
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from furrow.functions.pseudonyms import DEMO_KEY, clear_text
from furrow.plans.sql import LEVEL_USAGE, PANEL
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.streaming import feeds, jobs
from furrow.streaming.base import KeyedUpsertJob
from tests.support import (
    assert_same_rows,
    assert_same_values,
    run_reference_sql,
    pseudonymize_rows,
    collect_column,
)


@pytest.fixture(autouse=True)
def short_epochs(monkeypatch):
    monkeypatch.setattr("furrow.streaming.base.BATCHES_PER_EPOCH", 2)


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Crash a job after it writes a batch but before Spark commits the checkpoint, then restart it."""

    def run(start_query, target_class=KeyedUpsertJob, method="_merge"):
        original_write = getattr(target_class, method)

        def write_then_crash(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interr"
        ):
            patch.setattr(target_class, method, write_then_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_single_row_upsert_rewrites_one_bucket_and_survives_crash(
    spark, tmp_path, run_with_a_crash
):
    job = jobs.FirstMilkRecords(spark, f"{tmp_path}/out", clear_text, 8)
    input_dir = f"{tmp_path}/in"
    assert job.rows().isEmpty()
    append_to_inbox(
        spark,
        input_dir,
        feeds.MILK_SCHEMA,
        [(n, n or None, 2020, "5") for n in range(200)],
    )
    job.start(feeds.read_milk_stream(spark, input_dir)).awaitTermination()
    files_before = set(job.rows().inputFiles())

    # Crash after the partial aggregates are written but before the output rows are.
    append_to_inbox(spark, input_dir, feeds.MILK_SCHEMA, [(200, None, 2020, "6")])
    run_with_a_crash(
        lambda: job.start(feeds.read_milk_stream(spark, input_dir)), method="_overwrite"
    )
    assert sorted(collect_column(job.rows(), "dropped")) == [0] * 199 + [1]
    assert (
        len(files_before) == 8 and len(files_before - set(job.rows().inputFiles())) == 1
    )


def test_completed_epochs_are_not_reread(spark, tmp_path, run_with_a_crash):
    job = jobs.FirstMilkRecords(spark, f"{tmp_path}/out", clear_text, 2)
    input_dir = f"{tmp_path}/in"
    for batch_id in range(4):
        for file in (
            (tmp_path / "out/partials/epoch=0").rglob("*.parquet")
            if batch_id == 3
            else ()
        ):
            file.write_text("made unreadable for the test")
        append_to_inbox(
            spark,
            input_dir,
            feeds.MILK_SCHEMA,
            [(9 - batch_id, 1, 2020, str(batch_id % 2))],
        )
        run_with_a_crash(lambda: job.start(feeds.read_milk_stream(spark, input_dir)))
    assert job.rows().collect() == [("1_2020", 6, 1.0, 3, 2)]


def test_each_batch_is_read_once(spark, awkward_tables, tmp_path):
    input_dir = f"{tmp_path}/in"
    extracts = Extracts.from_tables(spark, awkward_tables)
    status_job = jobs.FarmStatus(spark, f"{tmp_path}/status", DEMO_KEY, 2)
    appender = jobs.PanelAppender(spark, f"{tmp_path}/panel", DEMO_KEY, 2)
    for inspection_date in ("too early to count", "2020-01-01"):
        append_to_inbox(
            spark,
            input_dir,
            feeds.INSPECTION_SCHEMA,
            [make_inspection(1, inspection_date, 0.0)],
        )
    for start_query in (status_job.start, partial(appender.start, extracts=extracts)):
        query = start_query(
            feeds.read_inspection_stream(spark, input_dir, files_per_batch=1)
        )
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert status_job.rows().count() == 1 <= appender.rows().count()


def test_stream_session_does_not_modify_caller_config(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "77",
            "spark.sql.session.timeZone": "Europe/Zurich",
        }
    )
    stream_conf = feeds.create_stream_session(spark, 2).conf
    assert stream_conf.get("spark.sql.session.timeZone") == "Europe/Zurich"
    assert [
        conf.get("spark.sql.shuffle.partitions") for conf in (stream_conf, spark.conf)
    ] == ["2", "77"]


def append_to_inbox(spark, input_dir, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        input_dir, mode="append"
    )


def make_inspection(
    line_no, inspection_date, fail_share, farm=1, theme="soil", recorded=None
):
    return (line_no, farm, inspection_date, "base", theme, fail_share, None, recorded)


def test_late_results_are_counted_once_in_inspection_month(
    spark, tmp_path, run_with_a_crash
):
    job = jobs.MonthlyFailureRates(spark, f"{tmp_path}/out")
    input_dir = f"{tmp_path}/in"
    batches = [
        [make_inspection(1, "2020-01-01", 0.0, recorded=datetime(2020, 1, 31, 23, 59))],
        [
            make_inspection(2, "2025-03-09", 1.0, theme=None),
            make_inspection(3, "2018-01-01", 1.0),
        ],
        [
            make_inspection(4, "2020-01-01", 0.5, recorded=datetime(2020, 2, 1)),
            make_inspection(5, "?", 1.0),
        ],
    ]
    for batch in batches:
        append_to_inbox(spark, input_dir, feeds.INSPECTION_SCHEMA, batch)
        stream_df = feeds.read_inspection_stream(spark, input_dir)
        run_with_a_crash(
            partial(job.start, stream_df), jobs.MonthlyFailureRates, "_store"
        )
    assert sorted(job.rows().collect()) == [
        (date(2020, 1, 1), "soil", 2, 1, 1, 0.5),
        (date(2025, 3, 1), None, 1, 1, 0, 1.0),
    ]


def test_late_pass_closes_only_failures_on_or_before_its_date(
    spark, tmp_path, run_with_a_crash
):
    job = jobs.FarmStatus(spark, f"{tmp_path}/out", clear_text)
    input_dir = f"{tmp_path}/in"
    batches = [
        [make_inspection(1, "2020-01-01", 1.0, farm=None)],
        [make_inspection(n, f"2020-0{n}-01", 1.0) for n in (2, 3, 4, 5)],
        [make_inspection(7, "2020-03-01", 0.0), make_inspection(8, "2020-05-01", 1.0)],
        [
            make_inspection(10, "2021-01-01", 1.0, farm=2),
            make_inspection(9, "2021-01-01", 0.0, farm=2),
        ],
    ]
    for batch in batches:
        append_to_inbox(spark, input_dir, feeds.INSPECTION_SCHEMA, batch)
    run_with_a_crash(
        lambda: job.start(
            feeds.read_inspection_stream(spark, input_dir, files_per_batch=1)
        )
    )
    assert sorted(job.rows().collect()) == [
        ("1", "soil", date(2020, 5, 1), "Fail", date(2020, 3, 1), 2),
        ("2", "soil", date(2021, 1, 1), "Fail", date(2021, 1, 1), 0),
    ]


def test_deduplication_keeps_earliest_milk_record_when_it_arrives_late(
    spark, tmp_path, run_with_a_crash
):
    job = jobs.FirstMilkRecords(spark, f"{tmp_path}/out", clear_text)
    input_dir = f"{tmp_path}/in"
    batches = [
        [
            (5, 1, 2020, "1'000"),
            (6, 1, 2020, "1000"),
            (7, 1, 2020, None),
            (8, None, None, "NaN"),
        ],
        [(1, 1, 2020, "junk"), (9, None, None, "NaN")],
    ]
    for batch in batches:
        append_to_inbox(spark, input_dir, feeds.MILK_SCHEMA, batch)
        run_with_a_crash(lambda: job.start(feeds.read_milk_stream(spark, input_dir)))
    valid_key_row, null_key_row = sorted(job.rows().collect())
    assert valid_key_row == ("1_2020", 1, None, 3, 2)
    assert_same_values(null_key_row, ("NA_NA", 8, nan, 1, 0))
    rekeyed_job = jobs.FirstMilkRecords(spark, f"{tmp_path}/out", DEMO_KEY)
    with pytest.raises(ValueError, match="another secret"):
        rekeyed_job.start(feeds.read_milk_stream(spark, input_dir))


def test_crop_files_are_aggregated_once_or_quarantined(
    spark, tmp_path, run_with_a_crash
):
    job = jobs.CropTotals(spark, f"{tmp_path}/out", clear_text)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    header = "BBS ID (as number),Jahr,Kultur++,ha\n"
    batches = [
        {
            1: header
            + "1,2020,Silomais,2\n1,2020,Kartoffeln,x\n1,2020,Unbekannt,1\nTotal\n"
        },
        {
            2: header + "1,2020, Silomais ,1'000\n1,2020,Kartoffeln,3\n",
            3: "ha\n1\n",
            4: "",
        },
    ]
    for batch in batches:
        for file_no, text in batch.items():
            (input_dir / f"{file_no}_crop_areas.csv").write_text(text)
        run_with_a_crash(lambda: job.start(str(input_dir)))
    expected = [("1_2020", "potatos", 2, None), ("1_2020", "siloMaize", 2, 1002.0)]
    assert sorted(job.rows().collect()) == expected
    quarantine_glob = f"{tmp_path}/out/quarantine/*"
    assert collect_column(
        spark.read.parquet(f"{quarantine_glob}/ragged_records"), "record"
    ) == ["Total"]
    assert sorted(
        collect_column(spark.read.parquet(f"{quarantine_glob}/rejected_files"))
    ) == [3, 4]


def test_streamed_panel_matches_batch_panel(
    spark, awkward_tables, tmp_path, run_with_a_crash
):
    extracts = Extracts.from_tables(spark, awkward_tables)
    job = jobs.PanelAppender(spark, f"{tmp_path}/out", DEMO_KEY, 4)
    input_dir = f"{tmp_path}/in"
    for predicate in ("line_no > 700", "line_no <= 700"):
        extracts["inspections"].filter(predicate).repartition(2).write.parquet(
            input_dir, mode="append"
        )
        stream_df = feeds.read_inspection_stream(spark, input_dir, 1)
        run_with_a_crash(partial(job.start, stream_df, extracts), PanelStore, "append")
    store = PanelStore(spark, f"{tmp_path}/out/panel")
    assert_same_rows(
        store.rows().drop("line_no"),
        pseudonymize_rows(run_reference_sql(awkward_tables, PANEL)),
    )
    assert_same_rows(
        store.level_usage(), run_reference_sql(awkward_tables, LEVEL_USAGE)
    )
