"""Bucketed Spark tables, stored in a directory so that any later session can read them.

Rows are bucketed and sorted by key. Joins on that key avoid shuffling the table, and filters on it
prune buckets and row groups. Spark reads bucketing metadata only from its catalog, so the directory
is registered as an external table. The catalog entry owns no data and may be dropped at any time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from furrow.files import resolve_hadoop_path
from furrow.functions.values import quoted
from furrow.session import with_small_tasks


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by ``key`` and partitioned by the integer column ``partition``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    buckets: int
    partition: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        writer = with_small_tasks(self._dealt(df)).write.partitionBy(self.partition)
        writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key)
        options = {"path": self._location, "partitionOverwriteMode": "static"}
        writer.saveAsTable(self._name, "parquet", "overwrite", **options)

    def replace_partition(self, df: DataFrame, value: int) -> None:
        """Overwrite one partition with the matching rows of ``df``, clearing it if none match."""
        partition_spec = f"{quoted(self.partition)} = {value:d}"
        partition_df = self._dealt(df.filter(partition_spec)).drop(self.partition)
        statement = f"INSERT OVERWRITE {self._register()} PARTITION ({partition_spec}) TABLE {{own}}"
        self.spark.sql(statement, own=partition_df)

    def read(self) -> DataFrame:
        return self.spark.table(self._register())

    def read_unbucketed(self) -> DataFrame:
        """Read the table in even splits, for jobs where one task should not get a whole bucket."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket ID so each bucket is written as one file, or several if skewed."""
        bucket_id = pmod(F.hash(quoted(self.key)), lit(self.buckets))
        rebalanced = df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket")
        return rebalanced.selectExpr(*map(quoted, self.schema.names))

    def _register(self) -> str:
        columns = (
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in self.schema
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({", ".join(columns)}) USING parquet
            OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({quoted(self.partition)})
            CLUSTERED BY ({quoted(self.key)}) SORTED BY ({quoted(self.key)})
            INTO {self.buckets:d} BUCKETS LOCATION {{location}}""",
            location=self._location,
        )
        # Another session may have added or replaced partitions.
        self.spark.sql(f"REPAIR TABLE {self._name} SYNC PARTITIONS")
        return self._name

    @property
    def _location(self) -> str:
        return resolve_hadoop_path(self.spark, self.path)[1].toString()

    @property
    def _name(self) -> str:
        """Catalog name hashed from the location and layout, so a stale entry is never reused."""
        table_spec = [
            self._location,
            self.schema.simpleString(),
            self.key,
            self.buckets,
        ]
        return f"furrow_{hashlib.sha256(repr(table_spec).encode()).hexdigest()[:24]}"
