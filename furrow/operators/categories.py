"""Encode categorical columns as integer codes based on their sorted levels.

Levels are stored in a DataFrame because a column's cardinality is unbounded. Small level lists are
also attached to the column as field metadata, which survives filters, joins and Parquet I/O.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    inline,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from furrow.functions.values import quoted, translate
from furrow.operators.columns import require_columns
from furrow.operators.joins import lookup_join
from furrow.operators.ranking import with_running_total
from furrow.operators.reshape import unpivot
from furrow.workspace import materialize

# Inline up to this many levels in total as literals in the query plan; above that, use joins.
MAX_INLINE_LEVELS = 500
# Metadata key for a column's levels, and the maximum size of a level list stored under it.
LEVELS, MAX_CARRIED_BYTES = "levels", 32 * 2**10


class CategoricalEncoding(NamedTuple):
    """An encoded DataFrame and its lookup table of ``column_name``, ``level`` and ``code``."""

    coded: DataFrame
    levels: DataFrame


def observed_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, in one pass over all columns."""
    require_columns(df, columns)
    string_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    return (
        unpivot(string_df, [], columns, "level").filter(isnotnull("level")).distinct()
    )


def count_levels(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per group, ``column_name`` and ``level``, including null levels."""
    structs = (struct(lit(name), col(quoted(name)).cast("string")) for name in columns)
    struct_array = array(*structs).cast(
        "array<struct<column_name: string, level: string>>"
    )
    long_df = df.select(*map(quoted, by), inline(struct_array))
    return long_df.groupBy(*map(quoted, long_df.columns)).agg(
        count("*").alias("row_count")
    )


def collect_levels(
    levels: DataFrame, columns: Iterable[str], max_bytes: int = MAX_CARRIED_BYTES
) -> dict[str, list[str] | None]:
    """Collect each column's levels in code order, or None if they exceed ``max_bytes``."""
    sizes = levels.groupBy("column_name").agg(
        F.sum(octet_length("level") + 4).alias("bytes")
    )
    entry_within_limit = when(col("bytes") <= max_bytes, struct("code", "level"))
    sorted_levels = sort_array(collect_list(entry_within_limit))["level"]
    level_lists = (
        lookup_join(levels, sizes, "column_name")
        .groupBy("column_name")
        .agg(sorted_levels)
    )
    levels_by_column = {name: values or None for name, values in level_lists.collect()}
    return {name: levels_by_column.get(name, []) for name in columns}


def with_level_metadata(
    df: DataFrame, levels_by_column: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Mark columns as categorical and replace the levels in their metadata. None clears them."""

    def annotate_column(field: StructField) -> Column:
        if field.name not in levels_by_column:
            return col(quoted(field.name))
        metadata = {
            key: value for key, value in field.metadata.items() if key != LEVELS
        }
        level_metadata = (
            {}
            if levels_by_column[field.name] is None
            else {LEVELS: list(levels_by_column[field.name])}
        )
        updated_metadata = metadata | level_metadata | {"categorical": True}
        return col(quoted(field.name)).alias(field.name, metadata=updated_metadata)

    require_columns(df, levels_by_column)
    return df.select(*map(annotate_column, df.schema))


def get_level_metadata(df: DataFrame) -> dict[str, list[str]]:
    """Return the levels stored in column metadata. A level's code is its 1-based position."""
    return {
        field.name: field.metadata[LEVELS]
        for field in df.schema
        if LEVELS in field.metadata
    }


def decode_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode integer codes using the levels stored in each column's metadata."""
    levels_by_column = get_level_metadata(df)
    if missing := [name for name in columns if name not in levels_by_column]:
        raise ValueError(
            f"{missing} carry no levels; join them with their table of levels."
        )
    level_arrays = {
        name: lit(levels_by_column[name]).cast("array<string>") for name in columns
    }
    return df.withColumns(
        {name: element_at(level_arrays[name], col(quoted(name))) for name in columns}
    )


def assign_level_codes(
    levels: DataFrame, numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign each level a 1-based ``code`` within its column.

    Levels are sorted by value for ``numeric_columns`` and by code point otherwise.
    """
    numeric_value = when(
        col("column_name").isin(list(numeric_columns)), col("level").try_cast("double")
    )
    ranked = with_running_total(
        levels.withColumn("value", numeric_value), ["column_name"], ["value", "level"]
    )
    return ranked.selectExpr(*levels.columns, "int(before + 1) AS code")


def as_categorical(
    df: DataFrame, columns: Sequence[str], max_inline_levels: int = MAX_INLINE_LEVELS
) -> CategoricalEncoding:
    """Encode ``columns`` as integer codes with level metadata, preserving nulls."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    levels = materialize(
        assign_level_codes(observed_levels(df, columns), numeric_columns), "levels"
    )
    encoded_df = apply_codes(df, columns, levels, max_inline_levels)
    return CategoricalEncoding(
        with_level_metadata(encoded_df, collect_levels(levels, columns)), levels
    )


def apply_codes(
    df: DataFrame,
    columns: Sequence[str],
    levels: DataFrame,
    max_inline_levels: int = MAX_INLINE_LEVELS,
) -> DataFrame:
    """Encode ``columns`` using a materialized ``levels`` table. Unmatched values become null."""
    encoded_df = df.withColumns(
        {name: col(quoted(name)).cast("string") for name in columns}
    )
    level_rows = levels.limit(max_inline_levels + 1).collect()
    if len(level_rows) <= max_inline_levels:
        codes = defaultdict(dict)
        for row in level_rows:
            codes[row.column_name][row.level] = row.code
        lookups = {name: translate(name, codes[name]).cast("int") for name in columns}
        return encoded_df.withColumns(lookups)

    for name in columns:
        codes = levels.filter(col("column_name") == name).select(
            col("level").alias(name), col("code").alias("_code")
        )
        encoded_df = lookup_join(encoded_df, codes, name, "left").withColumn(
            name, col("_code")
        )
        encoded_df = encoded_df.drop("_code")
    return encoded_df
