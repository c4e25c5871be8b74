"""Reports on the farm register and related annual records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    row_number,
    struct,
    when,
    zeroifnull,
)

from furrow.functions.values import finite
from furrow.operators.cleaning import parse_finite
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join
from furrow.operators.ranking import exact_median
from furrow.plans.records import FARM_YEAR, first_register_rows, cultivated_crops
from furrow.sources.extracts import Extracts
from furrow.workspace import materialize


def structure_spells(
    extracts: Extracts,
    attributes: Sequence[str] = ("farm_type", "legal_form", "organic"),
) -> DataFrame:
    """Return each run of consecutive years in which a farm's ``attributes`` are unchanged."""
    farm_window = Window.partitionBy("farm_no").orderBy("year")
    state = struct(*attributes)
    year_gap = col("year").cast("bigint") - lag("year").over(farm_window)
    start_reason = (
        when(year_gap.isNull(), "entry")
        .when(year_gap > 1, "return")
        .when(~state.eqNullSafe(lag(state).over(farm_window)), "change")
    )
    return (
        first_register_rows(extracts, attributes)
        .withColumn("began_by", start_reason)
        .withColumn("spell", count("began_by").over(farm_window))
        .groupBy("farm_no", "spell", *attributes)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("began_by").alias("began_by"),
        )
        .select("farm_no", "first_year", "last_year", *attributes, "began_by")
    )


def top_nitrogen_importers(extracts: Extracts, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` farms per canton and year by imported nitrogen per hectare.

    Spark applies the limit within each task before the shuffle, so large cantons do not cause skew.
    """
    join_keys = ["cantonal_id", "survey_year"]
    nitrogen = zeroifnull(finite("hof_ntot")) + zeroifnull(finite("rec_ntot"))
    imports = (
        extracts["nutrient_flows"]
        .filter(isnotnull("cantonal_id"))
        .groupBy(*join_keys)
        .agg(F.round(F.sum(nitrogen), 3).alias("nitrogen_kg"))
        .filter("nitrogen_kg > 0")
    )
    farms = (
        first_register_rows(extracts, ["cantonal_id", "canton", "ln_ha"])
        .withColumnRenamed("year", "survey_year")
        .transform(parse_finite, ["ln_ha"])
        .filter("canton IS NOT NULL AND ln_ha > 0")
    )
    rank_window = Window.partitionBy("canton", "survey_year").orderBy(
        desc("kg_per_ha"), "farm_no"
    )
    return (
        lookup_join(farms, imports, join_keys)
        .withColumn("kg_per_ha", expr("nitrogen_kg / ln_ha"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("canton", "survey_year", "place", "farm_no", "nitrogen_kg", "kg_per_ha")
    )


def stocking_density_outliers(
    extracts: Extracts, mad_multiplier: float = 5
) -> DataFrame:
    """Return farm-years with unusually high livestock per hectare for their zone and year.

    An outlier exceeds the median by more than ``mad_multiplier`` median absolute deviations (MAD).
    """
    peer_keys = ["farm_zone", "year"]
    densities = materialize(
        first_register_rows(extracts, ["farm_zone", "ln_ha", "gve"])
        .transform(parse_finite, ["ln_ha", "gve"])
        .filter("farm_zone IS NOT NULL AND ln_ha > 0 AND gve > 0")
        .selectExpr("farm_no", *peer_keys, "gve / ln_ha AS density"),
        "densities",
    )
    medians = exact_median(densities, peer_keys, "density")
    medians = materialize(medians.toDF(*peer_keys, "peer_median", "peers"), "medians")
    with_median = lookup_join(densities, medians, peer_keys)
    abs_deviations = with_median.withColumn(
        "distance", expr("abs(density - peer_median)")
    )
    peer_mads = exact_median(abs_deviations, peer_keys, "distance")
    threshold = col("peer_median") + mad_multiplier * col("peer_deviation")
    return (
        lookup_join(
            with_median,
            peer_mads.withColumnRenamed("median", "peer_deviation"),
            peer_keys,
        )
        .filter((col("peer_deviation") > 0) & (col("density") > threshold))
        .selectExpr(
            "farm_no",
            "year AS survey_year",
            "farm_zone",
            "peers",
            "density",
            "peer_median",
            "peer_deviation",
        )
    )


def regional_crop_trends(extracts: Extracts) -> DataFrame:
    """Compute crop hectares by canton and year, with each crop's share and previous-year area."""
    farm_crop_areas = (
        cultivated_crops(extracts)
        .withColumnRenamed("survey_year", "year")
        .groupBy(*FARM_YEAR, "crop_name")
        .agg(F.sum("ha").alias("ha"))
    )
    cantons = first_register_rows(extracts, ["canton"]).filter(isnotnull("canton"))
    canton_window = Window.partitionBy("canton", "survey_year")
    crop_window = Window.partitionBy("canton", "crop_name").orderBy(
        col("survey_year").cast("bigint")
    )
    return (
        lookup_join(farm_crop_areas, cantons, FARM_YEAR)
        .groupBy("canton", col("year").alias("survey_year"), "crop_name")
        .agg(count("*").alias("farms"), F.sum("ha").alias("hectares"))
        .withColumn(
            "share_percent",
            col("hectares") / F.sum("hectares").over(canton_window) * 100,
        )
        .withColumn(
            "previous_hectares",
            F.max("hectares").over(crop_window.rangeBetween(-1, -1)),
        )
    )


def link_farm_identities(extracts: Extracts) -> DataFrame:
    """Group farm numbers into connected components based on shared cantonal IDs.

    Each farm is linked only to the hub of a cantonal ID (its smallest farm number), so an ID shared
    by many farms adds one edge per farm rather than one per pair.
    """
    id_pairs = (
        extracts["farm_structure"]
        .filter(isnotnull("farm_no"))
        .select("farm_no", "cantonal_id")
    ).distinct()
    hubs = id_pairs.dropna().groupBy("cantonal_id").agg(F.min("farm_no").alias("hub"))
    edges = lookup_join(id_pairs, hubs, "cantonal_id", "left").select("farm_no", "hub")
    edges = materialize(edges, "holdings")
    components = connected_components(edges.toDF("a", "b")).toDF("farm_no", "component")

    # Count each cantonal ID only at its hub, so it is counted once per component.
    farms = edges.groupBy("farm_no").agg(expr("count_if(hub = farm_no) AS hub_of"))
    farms = lookup_join(farms, components, "farm_no", "left").withColumn(
        "component", coalesce("component", "farm_no")
    )
    component_stats = farms.groupBy("component").agg(
        F.min("farm_no").alias("group_no"),
        count("*").alias("group_farms"),
        F.sum("hub_of").alias("group_cantonal_ids"),
    )
    return lookup_join(farms, component_stats, "component").drop("component", "hub_of")
