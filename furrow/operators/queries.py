"""Queries that apply each generic operator to the relevant extract in a directory of tables.

Each query is one step of the panel build, exposed so that it can be inspected in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import layout
from furrow.functions.pseudonyms import DEMO_KEY, Pseudonymizer
from furrow.operators import categories, cleaning, columns, identity, joins, reshape
from furrow.operators.key_statistics import count_keys
from furrow.plans.records import dated_inspections
from furrow.session import bind_to_session, clone_session
from furrow.sources.extracts import read_crop_names, read_table
from furrow.workspace import run_concurrently, save_table, scratch_path

_FARM_KEY = ["farm_no", "survey_year"]
_CANTONAL_KEY = ["cantonal_id", "survey_year"]


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the nutrient extract's measures to their panel column names."""
    flows = read_table(spark, input_dir, "nutrient_flows")
    return columns.rename_columns(flows, layout.NUTRIENT_NAMES)


def select_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the register's location and size columns, deduplicating the overlapping lists."""
    location_cols = ["line_no", "canton", "farm_zone"]
    size_cols = ["line_no", "ln_ha", "sak", "gve"]
    return columns.select_columns(
        read_table(spark, input_dir, "farm_structure"), location_cols + size_cols
    )


def drop_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the farm identifier and location columns from the land use extract."""
    land_use = read_table(spark, input_dir, "land_use")
    return columns.drop_columns(land_use, ["farm_no", "canton", "farm_zone"])


def filter_min_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter crop records to the years covered by the panel."""
    crops = read_table(spark, input_dir, "crop_areas")
    return columns.filter_min_year(crops, "survey_year", layout.FIRST_YEAR)


def filter_equals(
    spark: SparkSession, input_dir: str, theme: str = "water"
) -> DataFrame:
    """Filter raw inspection results to a single theme."""
    inspections = read_table(spark, input_dir, "inspections").drop(
        "recorded_at", "remark"
    )
    return columns.filter_equals(inspections, "theme", theme)


def drop_incomplete_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop nutrient rows that contain any null or NaN."""
    return columns.drop_incomplete_rows(read_table(spark, input_dir, "nutrient_flows"))


def parse_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the register's area, labour and livestock columns as numbers."""
    register = read_table(spark, input_dir, "farm_structure")
    measures = register.select("line_no", *layout.REGISTER_MEASURES)
    return cleaning.parse_numeric(measures, layout.REGISTER_MEASURES)


def parse_integer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the register's birth and founding years as integers."""
    years = read_table(spark, input_dir, "farm_structure").select(
        "line_no", *layout.REGISTER_YEARS
    )
    return cleaning.parse_integer(years, layout.REGISTER_YEARS)


def sentinel_to_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the sentinel value 0 with null in the register's birth and founding years."""
    return cleaning.sentinel_to_null(
        parse_integer(spark, input_dir), layout.REGISTER_YEARS, 0
    )


def parse_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse inspection dates, returning null for unparseable values."""
    dates = read_table(spark, input_dir, "inspections").select(
        "line_no", "inspection_date"
    )
    return cleaning.parse_date(dates, "inspection_date")


def derive_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each inspection's date and calendar year."""
    return cleaning.derive_year(parse_date(spark, input_dir), "inspection_date")


def binarize_outcome(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round each inspection's failure rates up, so that any failed check yields 1."""
    inspections = read_table(spark, input_dir, "inspections")
    output_names = {"current_fail": "result", "previous_fail": "previous"}
    return cleaning.binarize_outcome(inspections, output_names).select(
        "line_no", *output_names.values()
    )


def label_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label inspection outcomes as Pass or Fail, or null if the failure rate is out of range."""
    codes = binarize_outcome(spark, input_dir)
    return cleaning.label_levels(codes, layout.OUTCOME_COLUMNS, layout.OUTCOME_LABELS)


def any_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag register rows that report structures on the farm or on its summer pastures."""
    register = read_table(spark, input_dir, "farm_structure")
    flags = ["has_structures", "has_summer_structures"]
    return cleaning.any_flag(register, flags, "structures").select(
        "line_no", "structures"
    )


def fill_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null and NaN measures in the nutrient extract with 0."""
    flows = read_table(spark, input_dir, "nutrient_flows")
    return cleaning.fill_missing(flows, layout.NUTRIENT_NAMES, 0)


def scale_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the seven land use shares to percentages."""
    shares = read_table(spark, input_dir, "land_use").select(
        *_FARM_KEY, *layout.AREA_NAMES
    )
    return cleaning.scale_columns(shares, layout.AREA_NAMES, 100)


def recode_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Translate crop labels using the lookup table; unmapped labels become null."""
    crops = read_table(spark, input_dir, "crop_areas")
    return cleaning.recode_values(
        crops, "crop_label", read_crop_names(spark, input_dir)
    )


def percent_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute available nitrogen as a percentage of total nitrogen in traded manure."""
    flows = read_table(spark, input_dir, "nutrient_flows")
    nitrogen = flows.select(*_CANTONAL_KEY, "hof_ntot", "hof_neff")
    return cleaning.percent_share(nitrogen, ["hof_neff"], "hof_ntot")


def pseudonymize_key(
    spark: SparkSession, input_dir: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the pseudonymized farm-year key of each milk record."""
    milk = read_table(spark, input_dir, "milk_records")
    return identity.pseudonymize_key(milk, *_FARM_KEY, key).select("line_no", "ID")


def pseudonymize_entity(
    spark: SparkSession, input_dir: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return each inspection's farm pseudonym, which is stable across years."""
    inspections = read_table(spark, input_dir, "inspections")
    return identity.pseudonymize_entity(inspections, "farm_no", key).select(
        "line_no", "farm"
    )


def left_enrich(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join land use to the register, keeping both cantons and zones and flagging conflicts."""
    shared_cols = [*_FARM_KEY, "canton", "farm_zone"]
    register = read_table(spark, input_dir, "farm_structure").select(
        "line_no", *shared_cols
    )
    land_use = read_table(spark, input_dir, "land_use").selectExpr(
        *shared_cols, "total_area", "1 AS matched"
    )
    return joins.left_enrich(register, land_use, _FARM_KEY).selectExpr(
        "line_no",
        *_FARM_KEY,
        "canton_x",
        "canton_y",
        "farm_zone_x",
        "farm_zone_y",
        "total_area",
        "matched IS NOT NULL AS matched",
        "(canton_x <> canton_y OR farm_zone_x <> farm_zone_y) IS TRUE AS conflict",
    )


def left_enrich_default(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join fertiliser deliveries to the register, defaulting to 0 where none are recorded."""
    register = read_table(spark, input_dir, "farm_structure").select(
        "line_no", *_CANTONAL_KEY
    )
    flows = read_table(spark, input_dir, "nutrient_flows")
    deliveries = flows.select(*_CANTONAL_KEY, "hof_deliv", "rec_deliv")
    return joins.left_enrich_default(register, deliveries, _CANTONAL_KEY, 0)


def bridge_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join recent inspections to nitrogen balances, using the register as a bridge table."""
    inspections = dated_inspections(read_table(spark, input_dir, "inspections"))
    return joins.bridge_join(
        inspections.selectExpr("line_no", "farm_no", "year AS survey_year"),
        read_table(spark, input_dir, "farm_structure").select(
            "farm_no", *_CANTONAL_KEY
        ),
        read_table(spark, input_dir, "nutrient_flows").select(
            *_CANTONAL_KEY, "hof_ntot", "rec_ntot"
        ),
        key=_FARM_KEY,
        bridge_key=_CANTONAL_KEY,
    )


def bridge_join_from_statistics(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Join crop records to their farm's nitrogen balances using persisted join key statistics."""
    output = output or scratch_path(spark, "statistics")
    crops = read_table(spark, input_dir, "crop_areas")
    register = read_table(spark, input_dir, "farm_structure").select(
        "farm_no", *_CANTONAL_KEY
    )
    flows = read_table(spark, input_dir, "nutrient_flows")[
        *_CANTONAL_KEY, "hof_ntot", "rec_ntot"
    ]
    key_stats = run_concurrently(
        lambda: count_keys(crops, _FARM_KEY, f"{output}/crops"),
        lambda: count_keys(register, _CANTONAL_KEY, f"{output}/register"),
        lambda: count_keys(flows, _CANTONAL_KEY, f"{output}/flows"),
    )
    join_keys = _FARM_KEY, _CANTONAL_KEY
    linked_stats = joins.bridge_statistics(
        register, key_stats[-1], *join_keys, f"{output}/linked"
    )
    statistics = joins.BridgeStatistics(*key_stats, linked_stats)
    return joins.bridge_join(crops, register, flows, *join_keys, statistics)


def partition_by_membership(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Flag crop records by whether their farm was inspected recently.

    Writes the partitions ``crop_areas/inspected=true`` and ``crop_areas/inspected=false``.
    """
    crops = read_table(spark, input_dir, "crop_areas")
    inspections = dated_inspections(read_table(spark, input_dir, "inspections"))
    membership = joins.partition_by_membership(
        crops, inspections, "farm_no", flag="inspected"
    )
    output = output or scratch_path(spark, "output")
    # Allow more concurrent writers than partition values so tasks can skip the pre-write sort.
    write_session = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    )
    saved_df = save_table(
        bind_to_session(membership.marked, write_session),
        output,
        "crop_areas",
        "inspected",
    )
    return bind_to_session(saved_df, spark)


def union_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the two herd extracts by column name."""
    return joins.union_sources(
        *(read_table(spark, input_dir, name) for name in layout.HERD_EXTRACTS)
    )


def dedupe_keep_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate raw milk records, keeping the first per farm-year."""
    milk = read_table(spark, input_dir, "milk_records")
    return reshape.dedupe_keep_first(milk, _FARM_KEY, ["line_no"])


def hectares_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each farm's crop hectares into one column per year found in the data."""
    crops = cleaning.parse_numeric(read_table(spark, input_dir, "crop_areas"), ["ha"])
    return reshape.pivot_sum(crops, ["farm_no"], "survey_year", "ha")


def pivot_sum(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write :func:`hectares_by_year` and return it unpivoted, so the result has a fixed schema."""
    output = output or scratch_path(spark, "output")
    wide_df = save_table(hectares_by_year(spark, input_dir), output, "hectares_by_year")
    return reshape.unpivot(wide_df, ["farm_no"], wide_df.columns[1:], "hectares")


def pivot_sum_sparse(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Sum hectares per farm-year and raw crop label, with no limit on the number of labels."""
    crops = cleaning.parse_numeric(read_table(spark, input_dir, "crop_areas"), ["ha"])
    sparse_df = reshape.pivot_sum_sparse(crops, _FARM_KEY, "crop_label", "ha")
    saved_df = save_table(
        sparse_df, output or scratch_path(spark, "output"), "hectares_by_label"
    )
    return saved_df.selectExpr(
        *_FARM_KEY, "size(cells) labels", "explode(cells) (label, hectares)"
    )


def as_categorical(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Integer-encode the register's nine categorical columns and write their ordered levels."""
    category_cols = list(layout.REGISTER_CATEGORIES)
    register = read_table(spark, input_dir, "farm_structure").select(
        "line_no", *category_cols
    )
    encoded_df, levels = categories.as_categorical(register, category_cols)
    save_table(levels, output or scratch_path(spark, "output"), "levels")
    return encoded_df
