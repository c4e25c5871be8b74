"""Join key frequency statistics, computed once and persisted for reuse by later joins.

Most keys have a single row and cannot cause skew, so only duplicate keys are stored. A JSON summary
tells a join, without running a Spark job, whether hot keys are possible and how large the list of
them can be. Statistics are a snapshot: joins stay correct if the table changes, but only mitigate
skew for the recorded hot keys, so recompute the statistics after large changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2, octet_length, struct
from pyspark.sql.types import StructType

from furrow.files import read_json, write_json
from furrow.functions.values import quoted
from furrow.operators.columns import require_columns
from furrow.workspace import save_table, scratch_path

# Broadcast overhead per key, added to twice the byte length of its string representation.
_BYTES_PER_KEY = 128


class KeyFrequencyBucket(NamedTuple):
    """Histogram bucket for keys whose row counts lie between two consecutive powers of two."""

    most_rows: int
    keys: int
    rows: int
    bytes: int


class KeyStatistics(NamedTuple):
    """Key frequency statistics for a table.

    ``repeated`` holds the duplicate keys with their row counts in ``_rows``. ``classes`` holds the
    histogram buckets in ascending order.
    """

    repeated: DataFrame
    classes: Sequence[KeyFrequencyBucket]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyStatistics:
        """Load statistics written by :func:`count_keys` without triggering a Spark job."""
        if not (summary := read_json(spark, f"{path}/keys.json")):
            raise FileNotFoundError(f"No complete key statistics are stored at {path}.")
        reader = spark.read.schema(StructType.fromJson(summary["schema"]))
        buckets = [KeyFrequencyBucket(**fields) for fields in summary["classes"]]
        return cls(reader.parquet(f"{path}/repeated_keys"), buckets)

    @property
    def most_rows(self) -> int:
        """The maximum row count of any key."""
        return self.classes[-1].most_rows if self.classes else 1

    def bytes_from(self, min_rows: float) -> int:
        """Return an upper bound on the broadcast size of keys with at least ``min_rows`` rows."""
        return sum(
            bucket.bytes for bucket in self.classes if bucket.most_rows >= min_rows
        )


def count_keys(
    df: DataFrame,
    on: str | Sequence[str],
    path: str | None = None,
    weight: str | None = None,
) -> KeyStatistics:
    """Count rows per key, including null keys, and write the statistics to ``path``.

    ``path`` defaults to a scratch path. If ``weight`` is given, that column is summed instead of
    counting rows.
    """
    spark = df.sparkSession
    key_names = [on] if isinstance(on, str) else on
    require_columns(df, key_names)
    key_columns = list(map(quoted, key_names))
    path = path or scratch_path(spark, "keys")

    write_json(spark, f"{path}/keys.json", {})
    row_count = F.sum(quoted(weight)) if weight else count("*")
    key_counts = df.groupBy(*key_columns).agg(row_count.alias("_rows"))
    duplicate_keys = save_table(key_counts.filter("_rows > 1"), path, "repeated_keys")
    key_bytes = _BYTES_PER_KEY + 2 * octet_length(struct(*key_columns).cast("string"))
    histogram = duplicate_keys.groupBy(floor(log2("_rows"))).agg(
        F.max("_rows"), count("*"), F.sum("_rows"), F.sum(key_bytes)
    )
    buckets = [KeyFrequencyBucket(*row[1:]) for row in sorted(histogram.collect())]
    summary = {
        "schema": duplicate_keys.schema.jsonValue(),
        "classes": [b._asdict() for b in buckets],
    }
    write_json(spark, f"{path}/keys.json", summary)
    return KeyStatistics(duplicate_keys, buckets)
