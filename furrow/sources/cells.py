"""Unpivot typed extracts to one row per cell, giving a fixed schema for any delivered columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrow.operators.joins import union_sources
from furrow.sources.deliveries import TypedExtract
from furrow.workspace import create_small_df

VALUE_TYPES = ("bigint", "double", "date", "string")

_CELL_SCHEMA = "file_no long, record_no long, header_text string, extract_name string, column_type string"


def unpivot_extracts(
    spark: SparkSession, extracts: Mapping[str, TypedExtract]
) -> DataFrame:
    """Return one row per record and header in its file, with the value in ``<type>_value``."""
    schema = ", ".join(
        [_CELL_SCHEMA, *(f"{dtype}_value {dtype}" for dtype in VALUE_TYPES)]
    )
    return union_sources(
        create_small_df(spark, [], schema),
        *map(_unpivot_extract, extracts, extracts.values()),
    )


def _unpivot_extract(extract_name: str, extract: TypedExtract) -> DataFrame:
    fields, df = extract

    def build_cell_struct(index: int, field_type: str) -> str:
        source_exprs = dict.fromkeys(VALUE_TYPES, "NULL") | {field_type: f"c{index}"}
        value_exprs = (
            f"{dtype}({source_exprs[dtype]}) AS {dtype}_value" for dtype in VALUE_TYPES
        )
        return f"struct({', '.join(value_exprs)})"

    # Use positional names, since headers may differ only in case and Spark is case-insensitive.
    renamed_df = df.toDF(
        "file_no", "record_no", "has", *(f"c{i}" for i in range(len(fields)))
    )
    cell_structs = ", ".join(
        build_cell_struct(index, field.type) for index, field in enumerate(fields)
    )
    position = col("position")
    return (
        renamed_df.selectExpr(
            "*", f"posexplode(array({cell_structs})) AS (position, cell)"
        )
        .filter("has[position]")
        .select(
            "file_no",
            "record_no",
            lit([field.header for field in fields])[position].alias("header_text"),
            lit(extract_name).alias("extract_name"),
            lit([field.type for field in fields])[position].alias("column_type"),
            "cell.*",
        )
    )
