"""Precompute and store the five attribute sources for reuse with later inspections.

Registers change once a year, while inspections arrive daily. Each source is therefore cleaned,
aggregated and shuffled only once, then stored with its key statistics in a table bucketed by
farm-year and partitioned by year. Builds, refreshes, merges and streaming batches then shuffle
only their inspections, and benefit from partition pruning and, for few keys, bucket pruning.

The keys contain cleartext farm numbers, so the folder needs the same protection as the extracts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from furrow.files import input_bytes, read_json, write_json
from furrow.layout import EXTRACT_LAYOUT, FIRST_YEAR
from furrow.operators.joins import find_skewed_keys
from furrow.operators.key_filters import any_key, collect_keys_if_small, list_filter
from furrow.operators.key_statistics import KeyStatistics, count_keys
from furrow.plans.panel import SOURCE_NAMES, UNIQUE_SOURCES, RawSources, with_attributes
from furrow.session import WIDE_TASK_BYTES
from furrow.sources.bucketed import BucketedTable
from furrow.sources.extracts import Extracts
from furrow.workspace import run_concurrently

# Inspection dates have four-digit years.
_MAX_YEAR = 9999

_Manifest = dict[str, Any]
_Source = tuple[DataFrame, KeyStatistics | None]


class PreparedSources(NamedTuple):
    """The stored sources in panel order. Sources with unique keys have no key statistics."""

    tables: Sequence[DataFrame]
    statistics: Sequence[KeyStatistics | None]
    first_year: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PreparedSources:
        """Open the sources written by :func:`prepare_sources`."""
        if not is_prepared(spark, folder):
            raise FileNotFoundError(
                f"No completely prepared sources are stored at {folder}."
            )
        manifest = _read_manifest(spark, folder)

        def read_source(name: str) -> _Source:
            schema = StructType.fromJson(manifest["schemas"][name])
            df = _table(spark, folder, name, schema, manifest["buckets"]).read()
            is_unique = name in UNIQUE_SOURCES
            return df, (
                None if is_unique else KeyStatistics.load(spark, f"{folder}/{name}")
            )

        sources = run_concurrently(
            *(partial(read_source, name) for name in SOURCE_NAMES)
        )
        return cls(*zip(*sources), manifest["first_year"])

    def widen(self, df: DataFrame) -> DataFrame:
        """Join all attributes to ``df``, eagerly reading its cleartext ``ID`` and ``year``."""
        years, collected_keys, skewed_keys = run_concurrently(
            lambda: [year for (year,) in df.select("year").distinct().collect()],
            lambda: collect_keys_if_small(df.select("ID")),
            lambda: find_skewed_keys([df, *self.statistics], "ID"),
        )
        if min(years, default=self.first_year) < self.first_year:
            raise ValueError(
                f"The sources were prepared only from {self.first_year} on."
            )
        key_filter = any_key if collected_keys is None else list_filter(collected_keys)
        predicate = col("year").isin(years) & key_filter(col("ID"))
        sources = [table.filter(predicate).drop("year") for table in self.tables]
        return with_attributes(df, sources, skewed_keys)


def is_prepared(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains prepared sources with no incomplete writes."""
    return _read_manifest(spark, folder).get("unfinished_years") == []


def prepare_sources(
    extracts: Extracts,
    folder: str,
    buckets: int | None = None,
    first_year: int = FIRST_YEAR,
) -> PreparedSources:
    """Prepare all sources and write them to ``folder``, overwriting existing ones.

    Joins run one task per bucket. ``buckets`` defaults to one per core, or more for large
    sources, so that bucket size stays bounded as the data grows.
    """
    spark = extracts["farm_structure"].sparkSession
    buckets = buckets or max(
        spark.sparkContext.defaultParallelism, _estimate_bucket_count(extracts)
    )
    write_json(spark, f"{folder}/sources.json", {})
    year_filter = col("survey_year").between(first_year, _MAX_YEAR)
    manifest = {"buckets": buckets, "first_year": first_year}
    return _store(
        RawSources(extracts, year_filter), folder, manifest, BucketedTable.write
    )


def _estimate_bucket_count(extracts: Extracts) -> int:
    names = [name for name in EXTRACT_LAYOUT if name != "inspections"]
    extracts.open(names)
    return sum(input_bytes(extracts[name]) for name in names) // WIDE_TASK_BYTES


def prepare_years(
    extracts: Extracts, folder: str, years: Sequence[int]
) -> PreparedSources:
    """Rebuild only the partitions for ``years`` from corrected or extended extracts.

    If interrupted, the sources cannot be opened until a later call has completed those years.
    """
    spark = extracts["farm_structure"].sparkSession
    if not (manifest := _read_manifest(spark, folder)):
        raise FileNotFoundError(f"No sources have been prepared at {folder}.")
    valid_years = range(manifest["first_year"], _MAX_YEAR + 1)
    years = sorted(
        {
            *manifest["unfinished_years"],
            *(year for year in years if year in valid_years),
        }
    )
    write_json(spark, f"{folder}/sources.json", manifest | {"unfinished_years": years})

    def overwrite_partitions(table: BucketedTable, df: DataFrame) -> None:
        for year in years:
            table.replace_partition(df, year)

    raw_sources = RawSources(extracts, col("survey_year").isin(years))
    return _store(raw_sources, folder, manifest, overwrite_partitions)


def _store(
    raw_sources: RawSources,
    folder: str,
    manifest: _Manifest,
    write_fn: Callable[[BucketedTable, DataFrame], None],
) -> PreparedSources:
    def write_source(name: str, prepare_fn: Callable[[], DataFrame]) -> _Source:
        df = prepare_fn().withColumn("year", _extract_year("ID"))
        table = _table(df.sparkSession, folder, name, df.schema, manifest["buckets"])
        write_fn(table, df)
        if name in UNIQUE_SOURCES:
            return table.read(), None
        return table.read(), count_keys(
            table.read_unbucketed(), "ID", f"{folder}/{name}"
        )

    tasks = (
        partial(write_source, *source)
        for source in zip(SOURCE_NAMES, raw_sources.preparations())
    )
    tables, statistics = zip(*run_concurrently(*tasks))
    schemas = {
        name: table.schema.jsonValue() for name, table in zip(SOURCE_NAMES, tables)
    }
    final_manifest = manifest | {"schemas": schemas, "unfinished_years": []}
    write_json(tables[0].sparkSession, f"{folder}/sources.json", final_manifest)
    return PreparedSources(tables, statistics, manifest["first_year"])


def _table(
    spark: SparkSession, folder: str, name: str, schema: StructType, buckets: int
) -> BucketedTable:
    return BucketedTable(spark, f"{folder}/{name}/rows", schema, "ID", buckets, "year")


def _extract_year(id_column: str) -> Column:
    return substring_index(id_column, "_", -1).try_cast("int")


def _read_manifest(spark: SparkSession, folder: str) -> _Manifest:
    return read_json(spark, f"{folder}/sources.json") or {}
