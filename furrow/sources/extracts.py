"""The eight raw extracts that are the input to every job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from furrow.layout import CROP_NAMES, EXTRACT_LAYOUT, Field, Layout
from furrow.operators.columns import require_columns
from furrow.workspace import collect_bounded, run_concurrently

MAX_DICTIONARY_ROWS = 1_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_crop_names(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Read the ``crop_groups`` table as a mapping from crop label to panel column."""
    groups = read_table(spark, tables_dir, "crop_groups").select(
        "crop_label", "crop_name"
    )
    return dict(collect_bounded(groups, MAX_DICTIONARY_ROWS, "crop groups"))


def read_layout(spark: SparkSession, tables_dir: str) -> Layout:
    """Read the required fields of each extract from the ``extract_headers`` table."""
    headers = read_table(spark, tables_dir, "extract_headers")
    layout: dict[str, list[Field]] = {}
    for row in collect_bounded(headers, MAX_DICTIONARY_ROWS, "extract headers"):
        field = Field(row.header_text, row.field_name, row.field_type)
        layout.setdefault(row.extract_name, []).append(field)
    return layout


class Extracts:
    """The raw extracts by name, as in ``extracts["inspections"]``, and the crop name mapping.

    Extracts are opened lazily. Accessing one that lacks a required column raises an error.
    """

    def __init__(
        self,
        open_extract: Callable[[str], DataFrame],
        load_crop_names: Callable[[], Mapping[str, str]] = CROP_NAMES.copy,
    ):
        self._open_extract = cache(open_extract)
        self._load_crop_names = cache(load_crop_names)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> Extracts:
        """Read the extracts and the crop name mapping from a directory of Parquet tables."""
        return cls(
            lambda name: read_table(spark, tables_dir, name),
            lambda: read_crop_names(spark, tables_dir),
        )

    def replace(self, **tables: DataFrame) -> Extracts:
        """Return a copy with the named extracts overridden."""
        return Extracts(
            lambda name: tables[name] if name in tables else self[name],
            self._load_crop_names,
        )

    def open(self, names: Iterable[str]) -> None:
        """Open extracts concurrently up front, so steps that share one do not each open it."""
        run_concurrently(*(partial(self.__getitem__, name) for name in names))

    def __getitem__(self, name: str) -> DataFrame:
        extract = self._open_extract(name)
        require_columns(extract, (field.name for field in EXTRACT_LAYOUT[name]), name)
        return extract

    @property
    def crop_names(self) -> Mapping[str, str]:
        return self._load_crop_names()
