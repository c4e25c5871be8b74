"""Clean each extract and add the farm-year join key ``ID``.

Every extract is projected to an explicit list of columns, so an unexpected column that might
identify a farm never reaches the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from furrow import layout
from furrow.functions.pseudonyms import KeyFunction, clear_text
from furrow.operators.cleaning import (
    any_flag,
    binarize_outcome,
    derive_year,
    fill_missing,
    label_levels,
    parse_date,
    parse_integer,
    parse_numeric,
    recode_values,
    scale_columns,
    sentinel_to_null,
)
from furrow.operators.columns import (
    drop_columns,
    filter_min_year,
    rename_columns,
    select_columns,
)
from furrow.operators.identity import (
    pseudonymize_columns,
    pseudonymize_entity,
    pseudonymize_key,
)
from furrow.operators.joins import (
    left_enrich_with_skew,
    find_skewed_keys,
    union_sources,
)
from furrow.operators.reshape import dedupe_keep_first, pivot_sum


def _with_id(extract: DataFrame, keyer: KeyFunction) -> DataFrame:
    return pseudonymize_key(extract, "farm_no", "survey_year", keyer)


def _with_cantonal_key(extract: DataFrame, keyer: KeyFunction) -> DataFrame:
    return pseudonymize_key(extract, "cantonal_id", "survey_year", keyer, out="KTID")


def _as_percent(shares: DataFrame, columns: Sequence[str]) -> DataFrame:
    return scale_columns(fill_missing(shares, columns, 0), columns, 100)


def parse_inspections(raw_df: DataFrame) -> DataFrame:
    """Add ``date``, ``year`` and the outcomes ``result`` and ``previous``, keeping all rows."""
    return (
        rename_columns(raw_df, {"inspection_date": "date"})
        .transform(parse_date, "date")
        .transform(derive_year, "date")
        .transform(
            binarize_outcome, {"current_fail": "result", "previous_fail": "previous"}
        )
        .transform(label_levels, layout.OUTCOME_COLUMNS, layout.OUTCOME_LABELS)
    )


def prepare_inspections(
    raw_df: DataFrame,
    keyer: KeyFunction,
    first_year: int = layout.FIRST_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return inspections from ``first_year`` on, with ``ID``, ``farm`` and Pass/Fail outcomes.

    The share of failed points is not comparable between inspections, so outcomes only record
    whether any point failed. ``keep`` lists raw columns to pass through.
    """
    return (
        parse_inspections(raw_df)
        .transform(filter_min_year, "year", first_year)
        .transform(rename_columns, {"inspection_type": "type"})
        .transform(pseudonymize_key, "farm_no", "year", keyer)
        .transform(pseudonymize_entity, "farm_no", keyer)
        .transform(select_columns, [*keep, *layout.INSPECTION_COLUMNS])
    )


def prepare_structure(
    raw_df: DataFrame, keyer: KeyFunction, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each register row with typed values, ``ID`` and the cantonal key ``KTID``."""
    rename_map = (
        layout.REGISTER_CATEGORIES | layout.REGISTER_MEASURES | layout.REGISTER_YEARS
    )
    return (
        rename_columns(raw_df, rename_map)
        .transform(_with_id, keyer)
        .transform(_with_cantonal_key, keyer)
        .transform(parse_numeric, layout.REGISTER_MEASURES.values())
        .transform(parse_integer, layout.REGISTER_YEARS.values())
        .transform(sentinel_to_null, layout.REGISTER_YEARS.values(), 0)
        .transform(any_flag, ["has_structures", "has_summer_structures"], "structures")
        .transform(select_columns, ["ID", "KTID", *keep, *layout.STRUCTURE_COLUMNS])
    )


def prepare_nutrients(
    raw_df: DataFrame, keyer: KeyFunction, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the twelve fertiliser measures of each nutrient row, keyed by ``KTID``."""
    return (
        rename_columns(raw_df, layout.NUTRIENT_NAMES)
        .transform(_with_cantonal_key, keyer)
        .transform(select_columns, ["KTID", *layout.NUTRIENT_COLUMNS, *keep])
    )


def attach_nutrients(
    raw_structure: DataFrame,
    raw_flows: DataFrame,
    keyer: KeyFunction,
    keep: Sequence[str] = (),
    keep_flows: Sequence[str] = (),
) -> DataFrame:
    """Prepare the register and join each farm's fertiliser balances to it.

    Balances are keyed by cantonal number, and only the register maps that number to a farm. A
    farm without a balance traded no fertiliser, so its measures are filled with 0.
    """
    structure = prepare_structure(raw_structure, clear_text, keep)
    flows = prepare_nutrients(raw_flows, clear_text, keep_flows)
    joined_df = join_nutrients(
        structure, flows, find_skewed_keys([structure, flows], "KTID")
    )
    return pseudonymize_columns(joined_df, ["ID"], keyer)


def join_nutrients(
    structure: DataFrame, flows: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Left join balances to the prepared register on ``KTID``, handling skew, then drop the key."""
    joined_df = left_enrich_with_skew(structure, flows, "KTID", skewed_keys)
    return drop_columns(
        fill_missing(joined_df, joined_df.columns[len(structure.columns) :], 0),
        ["KTID"],
    )


def prepare_milk(
    raw_df: DataFrame, keyer: KeyFunction, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return milk kilograms per farm-year, keeping the first record even if it is unparseable."""
    return (
        rename_columns(raw_df, {"milk_kg": "milk"})
        .transform(_with_id, clear_text)
        .transform(select_columns, ["ID", "milk", *order_by])
        .transform(dedupe_keep_first, ["ID"], order_by)
        .transform(select_columns, ["ID", "milk"])
        .transform(parse_numeric, ["milk"])
        .transform(pseudonymize_columns, ["ID"], keyer)
    )


def prepare_area(
    raw_df: DataFrame, keyer: KeyFunction, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the seven land-use shares of each row to percentages, filling nulls with 0.

    Numeric columns in ``keep`` are also treated as shares.
    """
    extra_share_columns = [
        name for name in keep if isinstance(raw_df.schema[name].dataType, NumericType)
    ]
    return (
        rename_columns(raw_df, layout.AREA_NAMES)
        .transform(_with_id, keyer)
        .transform(select_columns, ["ID", *layout.AREA_COLUMNS, *keep])
        .transform(_as_percent, [*layout.AREA_COLUMNS, *extra_share_columns])
    )


def prepare_crops(
    raw_df: DataFrame,
    keyer: KeyFunction,
    crop_names: Mapping[str, str] = layout.CROP_NAMES,
) -> DataFrame:
    """Pivot hectares to 22 crop groups per farm-year; a sum is null if any input is unparseable."""
    return (
        _with_id(raw_df, clear_text)
        .transform(parse_numeric, ["ha"])
        .transform(recode_values, "crop_label", crop_names)
        .transform(pivot_sum, ["ID"], "crop_label", "ha", layout.CROP_COLUMNS)
        .transform(pseudonymize_columns, ["ID"], keyer)
    )


def prepare_animals(raw_dfs: Sequence[DataFrame], keyer: KeyFunction) -> DataFrame:
    """Union the herd extracts and convert eleven animal groups to percentages, 0 if missing."""
    columns = ["farm_no", "survey_year", *layout.ANIMAL_COLUMNS]
    return (
        union_sources(*(select_columns(raw_df, columns) for raw_df in raw_dfs))
        .transform(_with_id, keyer)
        .transform(select_columns, ["ID", *layout.ANIMAL_COLUMNS])
        .transform(parse_numeric, layout.ANIMAL_COLUMNS)
        .transform(_as_percent, layout.ANIMAL_COLUMNS)
    )
