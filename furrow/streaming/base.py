"""Base classes for streaming jobs with a single output directory and safe restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.files import glob_paths, read_json, write_json
from furrow.functions.pseudonyms import KeyFunction, Pseudonymizer
from furrow.operators.joins import union_sources
from furrow.workspace import create_small_df

DEFAULT_BUCKETS = 256
BATCHES_PER_EPOCH = 32


class StreamingJob:
    """Base class for jobs that store their tables and checkpoint under ``output``.

    ``start`` processes the available data and stops, unless given a trigger ``interval``.
    Restarting on the same directory resumes with exactly-once semantics. Restarting with a
    different secret or ``settings`` raises an error, as old and new rows would be inconsistent.
    """

    def __init__(
        self, spark: SparkSession, output: str, key_fn: KeyFunction, **settings: Any
    ):
        self._spark = spark
        self._output = output
        self._keyer = key_fn
        fingerprint = key_fn.fingerprint if isinstance(key_fn, Pseudonymizer) else None
        self._settings = {"key_fingerprint": fingerprint, **settings}

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        settings_file = f"{self._output}/settings.json"
        if read_json(self._spark, settings_file) not in (None, self._settings):
            raise ValueError(
                f"{self._output} was started with another secret or other settings."
            )
        write_json(self._spark, settings_file, self._settings)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self._output}/checkpoint"
        )


class KeyedUpsertJob(StreamingJob, ABC):
    """Base class for jobs that upsert one row per key, at any key cardinality.

    Both tables are plain partitioned Parquet. Each micro-batch is partially aggregated into
    ``partials/epoch=<e>/bucket=<n>/batch=<id>``. For each affected bucket, ``rows/bucket=<n>`` is
    then recomputed from the epoch's partial aggregates. Neither step reads what it overwrites,
    so replaying a batch after a failure at any point is idempotent.

    The first batch of an epoch compacts the previous epoch into its own output. The cost per
    batch therefore does not grow with the age of the stream, and older epochs are never reread.
    """

    # The bucketing column and the schema of the output table.
    KEY: str
    SCHEMA: str

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key_fn: KeyFunction,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(
            spark, output, key_fn, buckets=buckets, epoch=BATCHES_PER_EPOCH
        )
        self._buckets = buckets

    def rows(self) -> DataFrame:
        if not glob_paths(self._spark, self._output, "rows"):
            return create_small_df(self._spark, [], self.SCHEMA)
        return (
            self._spark.read.schema(self.SCHEMA)
            .parquet(f"{self._output}/rows")
            .drop("bucket")
        )

    @abstractmethod
    def _combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into a smaller, equivalent set."""

    def _finish(self, combined_df: DataFrame) -> DataFrame:
        """Compute the output rows from the fully merged partial aggregates of a set of keys."""
        return combined_df

    def _merge(self, partials_df: DataFrame, batch_id: int) -> None:
        epoch, batch_offset = divmod(batch_id, BATCHES_PER_EPOCH)
        table, previous_table = (
            f"partials/epoch={number}" for number in (epoch, epoch - 1)
        )
        reader = self._spark.read.schema(partials_df.schema).option(
            "recursiveFileLookup", True
        )
        if epoch and not batch_offset:
            previous_df = reader.parquet(f"{self._output}/{previous_table}")
            partials_df = self._combine(union_sources(partials_df, previous_df))

        self._overwrite(partials_df.withColumn("batch", lit(batch_id)), table, "batch")
        batch_paths = glob_paths(
            self._spark, self._output, f"{table}/bucket=*/batch={batch_id}"
        )
        if bucket_paths := [path.rpartition("/")[0] for path in batch_paths]:
            self._overwrite(
                self._finish(self._combine(reader.parquet(*bucket_paths))), "rows"
            )

    def _overwrite(self, df: DataFrame, table: str, *subpartition_cols: str) -> None:
        bucketed_df = df.withColumn(
            "bucket", pmod(xxhash64(self.KEY), lit(self._buckets))
        )
        # Without rebalancing, every task would write a small file to every bucket.
        writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy(
            "bucket", *subpartition_cols
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self._output}/{table}", mode="overwrite")
