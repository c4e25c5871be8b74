"""Build the panel with optional pass-through columns from the sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from furrow.functions.pseudonyms import KeyFunction, clear_text
from furrow.functions.values import quoted
from furrow.layout import FIRST_YEAR, PANEL_COLUMNS, RAW_IDENTIFIERS
from furrow.operators.columns import rename_columns, require_columns, select_columns
from furrow.plans.panel import RawSources, assemble_panel
from furrow.plans.prepare import prepare_inspections
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PART

# Extract name -> {source column: output column in the panel}.
ExtraColumns = Mapping[str, Mapping[str, str]]

# Extracts that are joined to the panel without aggregation or deduplication.
_ROW_WISE_EXTRACTS = ("farm_structure", "nutrient_flows", "land_use")


def panel_with_extras(
    extracts: Extracts,
    keyer: KeyFunction,
    extra_columns: ExtraColumns,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Build the panel and append extra columns from the same source rows as its other values.

    Numeric extras are cleaned like the rest of their source: missing nutrient values become 0, and
    land-use values become percentages. Missing columns, name collisions and raw identifiers are
    rejected.
    """
    _validate_extra_columns(extracts, extra_columns)
    # Use temporary aliases so that extras cannot collide with other columns of their source.
    output_names = {}
    alias_exprs = {name: {} for name in extra_columns}
    for extract, column_map in extra_columns.items():
        for column, name in column_map.items():
            alias = f"_extra{len(output_names)}"
            output_names[alias], alias_exprs[extract][alias] = name, col(quoted(column))
    aliased_dfs = {
        name: extracts[name].withColumns(alias_exprs[name]) for name in alias_exprs
    }
    aliased_extracts = extracts.replace(**aliased_dfs)

    inspections = prepare_inspections(extracts["inspections"], clear_text, first_year)
    keep = {extract: list(aliases) for extract, aliases in alias_exprs.items()}
    sources = RawSources(aliased_extracts, col("survey_year") >= first_year, keep)
    panel_df = assemble_panel(inspections, sources, keyer)
    return rename_columns(
        select_columns(panel_df, [*PANEL_COLUMNS, *output_names]), output_names
    )


def _validate_extra_columns(extracts: Extracts, extra_columns: ExtraColumns) -> None:
    for extract, column_map in extra_columns.items():
        if extract not in _ROW_WISE_EXTRACTS:
            raise ValueError(f"Extra columns can come only from {_ROW_WISE_EXTRACTS}.")
        require_columns(extracts[extract], column_map, extract)
        if identifiers := sorted(RAW_IDENTIFIERS.intersection(column_map)):
            raise ValueError(f"{identifiers} would identify the farms.")
    new_names = [
        name for column_map in extra_columns.values() for name in column_map.values()
    ]
    name_counts = Counter(name.lower() for name in [*PANEL_COLUMNS, PART, *new_names])
    if collisions := [name for name in new_names if name_counts[name.lower()] > 1]:
        raise ValueError(f"The names {collisions} are taken.")
