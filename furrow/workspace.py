"""Helpers for scratch tables on shared cluster storage, saving results and bounded collects."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_paths: ContextVar[list[str] | None] = ContextVar("scope_paths", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` ends, or at exit if there is no scope.
    """
    path = f"{_get_shared_folder(spark)}/furrow-{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _scope_paths.get()) is None:
        atexit.register(_remove_at_exit, *resolve_hadoop_path(spark, path))
    else:
        tracked_paths.append(path)
    return path


def _remove_at_exit(file_system, folder) -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, ConnectionError):
        file_system.delete(folder, True)


def _remove_scratch_path(spark: SparkSession, path: str) -> None:
    file_system, folder = resolve_hadoop_path(spark, path)
    file_system.delete(folder, True)


@contextmanager
def scratch_scope(
    spark: SparkSession, keep: Callable[[], bool] = lambda: False
) -> Iterator[None]:
    """Delete the scratch paths created inside the block on exit, so save any results first.

    If ``keep`` returns true on exit, the paths are retained so that a later run can recover.
    """
    tracked_paths: list[str] = []
    token = _scope_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in () if keep() else tracked_paths:
            _remove_scratch_path(spark, path)


def materialize(
    df: DataFrame, label: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch path and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. Its file sizes also give Spark accurate
    statistics for choosing broadcast joins. If given, ``session`` is used for the read.
    """
    return _read_back(df, scratch_path(df.sparkSession, label), session)


def make_rolling_materializer(label: str) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`materialize` for loops that deletes the previous table after each write."""
    tracked_paths: list[str] = []

    def materialize_next(df: DataFrame) -> DataFrame:
        tracked_paths.append(scratch_path(df.sparkSession, label))
        materialized_df = _read_back(df, tracked_paths[-1])
        while len(tracked_paths) > 1:
            _remove_scratch_path(df.sparkSession, tracked_paths.pop(0))
        return materialized_df

    return materialize_next


def _read_back(
    df: DataFrame, path: str, session: SparkSession | None = None
) -> DataFrame:
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``folder`` and read it back.

    An existing table with that name is overwritten; the rest of the folder is left untouched.
    """
    df.write.parquet(f"{folder}/{name}", mode="overwrite", partitionBy=partition_by)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return saved_df.select(*df.columns) if partition_by else saved_df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
