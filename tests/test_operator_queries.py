"""Test individual steps of the panel build on full extracts."""

import pytest

from furrow.operators import queries, sql
from tests.support import collect_stage_metrics


def test_partition_by_membership_writes_without_sorting(spark, awkward_tables):
    # Force any sort above this row threshold to spill, so it shows up in the stage metrics.
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    executor_conf.set(spill_threshold_key, "100")
    try:
        stages = collect_stage_metrics(
            spark, lambda: queries.partition_by_membership(spark, awkward_tables)
        )
    finally:
        executor_conf.remove(spill_threshold_key)
    (write_stage,) = (stage for stage in stages if stage.outputRecords())
    assert write_stage.outputRecords() > 1_000 and write_stage.diskBytesSpilled() == 0
