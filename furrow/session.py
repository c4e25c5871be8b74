"""SparkSession helpers. The library works with any session and never modifies its configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.files import input_bytes

# Input size limit per task, since compressed panel rows expand more than 10x during a sort.
WIDE_TASK_BYTES = 16 * 2**20

DEFAULT_SETTINGS = {
    # Disable the Spark UI because query plans and the underlying data are confidential.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so avoid generating them for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One panel build nearly fills the default cache of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Sketches are grouped by crop and year; the default of 128 would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("furrow").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the SparkContext and config of ``spark``, overriding ``settings``."""
    session = spark.newSession()
    inherited = {
        name: v
        for name, v in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``, so it and any derived DataFrames use that session's config."""
    # A union uses the session of its left input. The optimiser then prunes that empty input.
    empty_df = session.createDataFrame(
        to_arrow_schema(df.schema).empty_table(), df.schema
    )
    return empty_df.limit(0).union(df)


def with_small_tasks(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with partitions small enough to sort wide rows in memory.

    The task count then scales with input size. Input that is small relative to the default
    parallelism keeps its partitioning. :func:`with_codegen_method_limit` applies in both cases.
    DataFrames read directly from files also need :func:`scan_in_small_tasks`.
    """
    spark = df.sparkSession
    num_tasks = input_bytes(df) // WIDE_TASK_BYTES
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return with_codegen_method_limit(df) if num_tasks else df
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: min(_parse_byte_size(spark.conf.get(key)), WIDE_TASK_BYTES)
        for key in size_keys
    }
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = spark.conf.get(initial_partitions_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings[initial_partitions_key] = max(int(num_partitions), num_tasks)
    return bind_to_session(
        df, clone_session(spark, settings | _codegen_limit_overrides(spark))
    )


def scan_in_small_tasks(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return ``scan(spark)``, capping splits at ``WIDE_TASK_BYTES`` if the input is large.

    Input is large if it exceeds one such split per core. Spark computes file splits from the config
    of the session that created the scan, regardless of which session runs the query.
    """
    df = scan(spark)
    key = "spark.sql.files.maxPartitionBytes"
    threshold_bytes = spark.sparkContext.defaultParallelism * WIDE_TASK_BYTES
    if (
        _parse_byte_size(spark.conf.get(key)) <= WIDE_TASK_BYTES
        or input_bytes(df) <= threshold_bytes
    ):
        return df
    return bind_to_session(scan(clone_session(spark, {key: WIDE_TASK_BYTES})), spark)


def with_codegen_method_limit(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session that keeps generated methods within the JVM's JIT size limit.

    Joins on wide rows exceed that limit by default. Small input is returned unchanged because it
    does not justify the overhead of another session.
    """
    settings = _codegen_limit_overrides(df.sparkSession)
    if not settings or input_bytes(df) < WIDE_TASK_BYTES:
        return df
    return bind_to_session(df, clone_session(df.sparkSession, settings))


def _codegen_limit_overrides(spark: SparkSession) -> dict[str, int]:
    key = "spark.sql.codegen.hugeMethodLimit"
    limit = int(DEFAULT_SETTINGS[key])
    return {key: limit} if int(spark.conf.get(key)) > limit else {}


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
