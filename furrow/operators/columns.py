"""Projections and row filters that, unlike Spark's built-ins, raise on missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from furrow.functions.values import is_present, quoted


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df`` (case-sensitive)."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the required columns {missing}.")


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, which supports swaps and case-only changes."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, ignoring duplicate names."""
    names = list(dict.fromkeys(columns))
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Drop ``columns``. Missing columns raise an error unless ``strict`` is false."""
    names = list(columns)
    if strict:
        require_columns(df, names)
    return select_columns(df, (name for name in df.columns if name not in names))


def filter_min_year(df: DataFrame, column: str, min_year: int) -> DataFrame:
    """Keep rows whose year is at least ``min_year``; rows with a null year are dropped."""
    return df.filter(col(quoted(column)) >= min_year)


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.filter(col(quoted(column)) == value)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column.

    Each column gets its own predicate, so Spark can push them down independently.
    """
    return df.filter(reduce(and_, map(is_present, df.schema), lit(True)))
