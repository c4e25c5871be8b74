"""Tests for the shared workspace directory and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from furrow import cli, workspace
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.plans.sql import PREPARED_MILK
from tests.support import assert_same_rows, run_reference_sql, pseudonymize_rows


def test_scratch_scope_uses_configured_directory_and_removes_only_its_tables(
    spark, monkeypatch, tmp_path
):
    original_get = type(spark.conf).get

    def get_with_shared_dir(conf, key, *default):
        is_shared_dir_key = key == workspace.SHARED_FOLDER_SETTING
        return str(tmp_path) if is_shared_dir_key else original_get(conf, key, *default)

    monkeypatch.setattr(type(spark.conf), "get", get_with_shared_dir)
    (tmp_path / "of someone else").touch()
    with workspace.scratch_scope(spark):
        (materialized_df,) = workspace.run_concurrently(
            lambda: workspace.materialize(spark.range(3), "numbers")
        )
        assert materialized_df.count() == 3 and all(
            str(tmp_path) in file for file in materialized_df.inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["of someone else"]


def test_rolling_materializer_keeps_only_latest_table(spark):
    materialize = workspace.make_rolling_materializer("numbers")
    table_dirs = []
    df = spark.range(3)
    for _ in range(3):
        df = materialize(df.selectExpr("id + 1 AS id"))
        table_dirs.append(Path(df.inputFiles()[0].removeprefix("file:")).parent)
    assert [table_dir.exists() for table_dir in table_dirs] == [False, False, True]
    assert sorted(df.collect()) == [(3,), (4,), (5,)]


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_scratch_path_raises_without_shared_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_save_table_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    for num_rows in (5, 2):
        saved_df = workspace.save_table(spark.range(num_rows), str(tmp_path), "numbers")
    assert saved_df.count() == 2 and (tmp_path / "notes.txt").exists()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        workspace.collect_bounded(spark.range(3), 2, "numbers")


def test_cli_runs_job_without_falling_back_to_demo_key(
    spark, awkward_tables, tmp_path: Path
):
    command = [
        "run",
        "prepare_milk",
        f"--tables={awkward_tables}",
        f"--output={tmp_path}",
    ]
    with pytest.raises(SystemExit, match="--key-file"):
        cli.main(command)
    # Dummy secret, used only in this test.
    (tmp_path / "key").write_text("made-up secret")
    cli.main([*command, f"--key-file={tmp_path}/key"])
    expected = pseudonymize_rows(
        run_reference_sql(awkward_tables, PREPARED_MILK),
        key=Pseudonymizer("made-up secret"),
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_cli_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs()) > 80
