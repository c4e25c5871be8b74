"""Streaming file sources that read from landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from furrow.session import clone_session

INSPECTION_SCHEMA = """
    line_no bigint, farm_no bigint, inspection_date string, inspection_type string, theme string,
    current_fail double, previous_fail double, recorded_at timestamp_ntz
"""
MILK_SCHEMA = "line_no bigint, farm_no bigint, survey_year int, milk_kg string"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def create_stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """Clone ``spark`` into a session whose streams use ``state_partitions`` state store partitions.

    With a large cluster's default session, a stream would write one state file per shuffle
    partition in every micro-batch, no matter how small the state is.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": state_partitions})


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_inspection_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw inspections from the Parquet files that land in ``input_dir``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INSPECTION_SCHEMA)
        .parquet(input_dir)
    )


def read_milk_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw milk records from the Parquet files that land in ``input_dir``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(MILK_SCHEMA)
        .parquet(input_dir)
    )


def read_file_stream(
    spark: SparkSession, input_dir: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each non-empty file in ``input_dir`` that matches a glob pattern."""
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    return reader.option("pathGlobFilter", pattern).load(input_dir).select("path")
