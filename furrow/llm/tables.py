"""Helpers for materializing intermediate tables and joining results back to the documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, transform, translate, xxhash64

from furrow.session import bind_to_session, clone_session
from furrow.workspace import scratch_path

BROADCAST_BYTES = 32 * 2**20
NARROW_ROWS_PER_TASK = 500_000

# Ids may be null or duplicated, so documents are keyed by both id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


@dataclass
class MaterializedTable:
    """A DataFrame backed by a table in shared storage, which survives executor loss."""

    rows: DataFrame

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @property
    def tasks(self) -> int:
        """The target number of partitions for a narrow table with this row count."""
        return self.count // NARROW_ROWS_PER_TASK + 1

    def total(self, column: Column | str) -> float:
        return self.rows.agg(F.sum(column)).first()[0] or 0

    def join_side(self, row_bytes: int | Column = 48) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit in ``BROADCAST_BYTES``.

        Larger tables are left to a shuffle join.
        """
        estimated_bytes = (
            self.count * row_bytes
            if isinstance(row_bytes, int)
            else self.total(row_bytes)
        )
        return broadcast(self.rows) if estimated_bytes <= BROADCAST_BYTES else self.rows


def store(df: DataFrame, label: str, codec: str = "zstd") -> MaterializedTable:
    """Materialize ``df`` to a path owned by the enclosing scratch scope."""
    return materialize_at(df, scratch_path(df.sparkSession, label), codec)


def materialize_with_count(df: DataFrame, label: str, count: int) -> MaterializedTable:
    """Materialize ``df`` with :func:`store` and cache its known row ``count``.

    This avoids a count query, which matters because every query retains memory on the driver.
    """
    table = store(df, label)
    table.count = count
    return table


def materialize_at(df: DataFrame, path: str, codec: str = "zstd") -> MaterializedTable:
    # These tables are mostly hashes, which do not benefit from Parquet dictionary encoding.
    df.write.option("parquet.enable.dictionary", False).parquet(path, compression=codec)
    return MaterializedTable(df.sparkSession.read.schema(df.schema).parquet(path))


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that deletes a query's shuffle files as soon as the query ends.

    By default they remain until the driver runs garbage collection, so the shuffle files from each
    step of an operator would accumulate on the executors' disks.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return bind_to_session(df, clone_session(df.sparkSession, cleanup_conf))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``DOCUMENT_KEY``, aliasing the sides as ``doc`` and ``found`` to avoid ambiguity."""
    join_condition = (
        "doc.doc_id <=> found.doc_id AND xxhash64(doc.text) = found.text_hash"
    )
    return docs.alias("doc").join(results.alias("found"), expr(join_condition), how)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
