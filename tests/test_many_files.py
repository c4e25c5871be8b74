"""Test that many small files are batched into a few tasks. All files are synthetic."""

import pytest
from pyspark.sql.functions import lit

from furrow.files import empty_files
from furrow.sources.delimited import open_files
from tests.support import collect_stage_metrics


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def inbox(cores, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "16m"})
    for n in range(25 * cores):
        (tmp_path / f"{n}.csv").write_text(f"farm,column{n}\n1,2\n")
    (tmp_path / "empty.csv").touch()
    return str(tmp_path)


def test_header_scan_uses_bounded_task_count(spark, cores, inbox):
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.append(open_files(spark, inbox, lit(",")))
    )
    assert max(stage.numTasks() for stage in stages) <= max(2 * cores, 8)
    assert results[0].sparkSession is spark
    headers = sorted(row.headers for row in results[0].collect())
    assert headers == sorted(["farm", f"column{n}"] for n in range(25 * cores))


def test_empty_file_detection_uses_bounded_task_count(spark, cores, inbox):
    rows = []
    stages = collect_stage_metrics(
        spark, lambda: rows.extend(empty_files(spark, inbox).collect())
    )
    assert max(stage.numTasks() for stage in stages) <= max(cores, 8)
    assert [row.file_name for row in rows] == ["empty.csv"]
