"""Audits of the join keys between extracts.

Each source is aggregated to counts per key before joining, so the audits stay cheap even for
keys that cause a row explosion in the panel itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from furrow.functions.pseudonyms import clear_text
from furrow.layout import EXTRACT_LAYOUT, FIRST_YEAR, HERD_EXTRACTS
from furrow.operators.columns import filter_min_year
from furrow.operators.identity import pseudonymize_key
from furrow.operators.joins import lookup_join, union_sources
from furrow.operators.sampling import distinct_groups
from furrow.plans.records import FARM_YEAR, dated_inspections
from furrow.sources.extracts import Extracts

YEARLY_EXTRACTS = tuple(name for name in EXTRACT_LAYOUT if name != "inspections")
UNIQUE_KEY_EXTRACTS = tuple(name for name in YEARLY_EXTRACTS if name != "crop_areas")


def _with_key_text(df: DataFrame, id_col: str) -> DataFrame:
    return pseudonymize_key(df, id_col, "survey_year", clear_text, out="key_text")


def _filter_recent_years(extracts: Extracts, name: str, first_year: int) -> DataFrame:
    recent_df = filter_min_year(extracts[name], "survey_year", first_year)
    return recent_df.withColumn("year", col("survey_year"))


def repeated_keys(extracts: Extracts) -> DataFrame:
    """Find duplicate keys in unique-key extracts. ``versions`` is 1 for exact duplicates."""

    def count_rows_per_version(name: str) -> DataFrame:
        columns = [field.name for field in EXTRACT_LAYOUT[name]]
        id_col = "farm_no" if "farm_no" in columns else "cantonal_id"
        version_counts = _with_key_text(
            extracts[name].groupBy(*columns).count(), id_col
        )
        return version_counts.select(lit(name).alias("table_name"), "key_text", "count")

    return (
        union_sources(*map(count_rows_per_version, UNIQUE_KEY_EXTRACTS))
        .groupBy("table_name", "key_text")
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_join_fanout(extracts: Extracts, first_year: int = FIRST_YEAR) -> DataFrame:
    """Find farm-years with more panel rows than inspections, with row counts per source."""
    structure_df, flows_df = (
        _with_key_text(_filter_recent_years(extracts, name, first_year), "cantonal_id")
        for name in ("farm_structure", "nutrient_flows")
    )
    bridge_counts = lookup_join(
        structure_df.groupBy(*FARM_YEAR, "key_text").agg(
            count("*").alias("structure_rows")
        ),
        flows_df.groupBy("key_text").agg(count("*").alias("matches")),
        "key_text",
        "left",
    ).selectExpr(
        *FARM_YEAR, "structure_rows", "structure_rows * nvl(matches, 1) AS bridged_rows"
    )

    def to_unit_counts(df: DataFrame, count_col: str) -> DataFrame:
        return df.select(*FARM_YEAR, lit(1).alias(count_col))

    source_counts = union_sources(
        to_unit_counts(
            dated_inspections(extracts["inspections"], first_year), "inspection_rows"
        ),
        bridge_counts,
        to_unit_counts(
            _filter_recent_years(extracts, "land_use", first_year), "area_rows"
        ),
        *(
            to_unit_counts(
                _filter_recent_years(extracts, name, first_year), "animal_rows"
            )
            for name in HERD_EXTRACTS
        ),
        fill_absent=True,
    )
    count_cols = [name for name in source_counts.columns if name not in FARM_YEAR]
    product_expr = " * ".join(
        f"greatest({name}, 1)" for name in count_cols if name != "structure_rows"
    )
    return (
        source_counts.groupBy(*FARM_YEAR)
        .agg(*(expr(f"nvl(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("panel_rows", expr(f"if(inspection_rows > 0, {product_expr}, 0)"))
        .filter("panel_rows > inspection_rows")
    )


def compute_source_coverage(
    extracts: Extracts, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Count the inspected and uninspected farms that each source covers, per year."""
    sources = {
        name: _filter_recent_years(extracts, name, first_year)
        for name in YEARLY_EXTRACTS
    }
    join_keys = ["cantonal_id", "year"]
    flow_keys_df = sources["nutrient_flows"].select(*join_keys).dropna().distinct()
    sources["nutrient_flows"] = lookup_join(
        sources["farm_structure"], flow_keys_df, join_keys, "left_semi"
    )
    sources["inspections"] = dated_inspections(extracts["inspections"], first_year)

    source_keys_df = union_sources(
        *(
            df.filter(isnotnull("farm_no")).select(
                *FARM_YEAR, lit(name).alias("source")
            )
            for name, df in sources.items()
        )
    )
    presence_flags = source_keys_df.groupBy(*FARM_YEAR).agg(
        *(expr(f"bool_or(source = '{name}') AS {name}") for name in sources)
    )
    return (
        presence_flags.unpivot(
            ["year", "inspections"], list(YEARLY_EXTRACTS), "table_name", "held"
        )
        .groupBy("year", "table_name")
        .agg(
            expr("count_if(inspections) AS inspected_farms"),
            expr("count_if(inspections AND held) AS matched_farms"),
            expr("count_if(NOT inspections AND held) AS unused_farms"),
        )
        .filter("inspected_farms > 0")
        .withColumn("coverage", expr("matched_farms / inspected_farms"))
    )


def find_bridge_key_issues(extracts: Extracts) -> DataFrame:
    """Find nutrient flow keys that match no farm (``orphan``) or multiple farms (``shared``)."""
    flows_df = _with_key_text(extracts["nutrient_flows"], "cantonal_id")
    register_df = _with_key_text(extracts["farm_structure"], "cantonal_id")
    farms_per_key = (
        distinct_groups(register_df, "farm_no", within=["key_text"])
        .groupBy("key_text")
        .agg(F.sum("row_count").alias("structure_rows"), count("*").alias("farms"))
    )
    return (
        flows_df.groupBy("key_text")
        .agg(count("*").alias("nutrient_rows"))
        .join(farms_per_key, "key_text", "left")
        .fillna(0)
        .filter("farms <> 1")
        .withColumn("problem", expr("if(farms = 0, 'orphan', 'shared')"))
        .select("key_text", "problem", "nutrient_rows", "structure_rows", "farms")
    )


def find_skewed_farm_keys(
    extracts: Extracts,
    table_names: Sequence[str] = ("crop_areas", "inspections", "milk_records"),
    min_percent: int = 1,
) -> DataFrame:
    """Find farm numbers with at least ``min_percent`` of an extract's non-null ``farm_no`` rows.

    Map-side aggregation combines hot keys before the shuffle, so exact counts cost little more
    than a sketch.
    """

    def find_hot_keys(name: str) -> DataFrame:
        df = extracts[name].filter(isnotnull("farm_no"))
        table_rows = df.agg(count("*")).scalar()
        return (
            distinct_groups(df, "farm_no")
            .select(
                lit(name).alias("table_name"),
                "farm_no",
                table_rows.alias("table_rows"),
                col("row_count").alias("estimated_rows"),
            )
            .filter(col("estimated_rows") * 100 >= col("table_rows") * min_percent)
        )

    return union_sources(*map(find_hot_keys, table_names))
