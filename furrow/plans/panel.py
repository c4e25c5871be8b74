"""Build the panel: each recent inspection joined to its farm's attributes for that year.

Sources are joined on short cleartext keys, and only the inspections' keys are hashed. Duplicate
farm-years in a source cause join fan-out; ``furrow.audits.keys.find_join_fanout`` reports the
affected keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from furrow import layout
from furrow.functions.pseudonyms import KeyFunction, Pseudonymizer, clear_text
from furrow.operators.categories import observed_levels
from furrow.operators.cleaning import fill_missing, percent_share
from furrow.operators.columns import filter_equals
from furrow.operators.identity import (
    key_text,
    pseudonymize_columns,
    pseudonymize_entity,
)
from furrow.operators.joins import (
    BridgeSkewedKeys,
    left_join_sources,
    find_bridge_skewed_keys,
    union_sources,
)
from furrow.operators.key_filters import KeyFilter, bloom_filter
from furrow.plans import prepare
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.workspace import run_concurrently, create_small_df

SOURCE_NAMES = ("register", "milk", "area", "crops", "animals")
# Sources with one row per farm-year.
UNIQUE_SOURCES = ("milk", "crops")

_RAW_KEY = ("farm_no", "survey_year")
_CANTONAL_KEY = ("cantonal_id", "survey_year")

_COLUMN_BLOCKS = {
    "nutrients": layout.NUTRIENT_COLUMNS,
    "area": layout.AREA_COLUMNS,
    "crops": layout.CROP_COLUMNS,
    "animals": layout.ANIMAL_COLUMNS,
}


class Sources(Protocol):
    """Interface for attribute sources; see :class:`RawSources` and :mod:`furrow.plans.prepared`."""

    def widen(self, df: DataFrame) -> DataFrame:
        """Join all attributes to prepared inspections with cleartext keys."""


class RawSources(NamedTuple):
    """The five attribute sources with cleartext keys, filtered by ``years`` at scan time.

    ``years`` is a predicate on ``survey_year``. ``keep`` maps extract names to additional raw
    columns to pass through.
    """

    extracts: Extracts
    years: Column
    keep: Mapping[str, Sequence[str]] = {}
    identified_only: bool = False
    farm_years: KeyFilter | None = None

    def raw(self, name: str) -> DataFrame:
        df = self.extracts[name].filter(self.years)
        if name == "nutrient_flows":
            return df
        df = df.dropna(subset="farm_no") if self.identified_only else df
        return (
            df.filter(self.farm_years(key_text(df, *_RAW_KEY)))
            if self.farm_years
            else df
        )

    def only_for(self, df: DataFrame) -> RawSources:
        """Return the sources prefiltered to the farm-years in ``df``, allowing false positives.

        A Bloom filter drops other farm-years at scan time, so they are neither parsed nor shuffled.
        """
        return self._replace(farm_years=bloom_filter(df.select("ID")))

    def preparations(self) -> list[Callable[[], DataFrame]]:
        """Return one preparation task per source.

        Opening an extract lists its files and reads a footer, so the tasks should run concurrently.
        """
        read_raw = self.raw
        row_wise_extracts = ("farm_structure", "nutrient_flows", "land_use")
        *register_and_flow_extras, area_extras = (
            self.keep.get(name, ()) for name in row_wise_extracts
        )
        return [
            lambda: prepare.attach_nutrients(
                *self._register_and_flows(), clear_text, *register_and_flow_extras
            ),
            lambda: prepare.prepare_milk(read_raw("milk_records"), clear_text),
            lambda: prepare.prepare_area(read_raw("land_use"), clear_text, area_extras),
            lambda: prepare.prepare_crops(
                read_raw("crop_areas"), clear_text, self.extracts.crop_names
            ),
            lambda: prepare.prepare_animals(
                list(map(read_raw, layout.HERD_EXTRACTS)), clear_text
            ),
        ]

    def with_floods(
        self, *left_dfs: DataFrame
    ) -> tuple[list[DataFrame], DataFrame | None]:
        """Return the prepared sources and the skewed keys of their ``ID`` join to any ``left_dfs``.

        All keys are counted in a single pass, including the cantonal keys of the nutrient join.
        """
        self.extracts.open(
            name for name in layout.EXTRACT_LAYOUT if name != "inspections"
        )
        (register, skewed_keys), *activity_dfs = run_concurrently(
            lambda: self._linked_register(left_dfs), *self.preparations()[1:]
        )
        return [register, *activity_dfs], skewed_keys

    def widen(self, df: DataFrame) -> DataFrame:
        return with_attributes(df, *self.with_floods(df))

    def _linked_register(
        self, left_dfs: Sequence[DataFrame]
    ) -> tuple[DataFrame, DataFrame | None]:
        (register, flows), get_extra_columns = self._register_and_flows(), self.keep.get
        skewed_keys, structure, nutrients = run_concurrently(
            lambda: self._floods(left_dfs, register, flows),
            lambda: prepare.prepare_structure(
                register, clear_text, get_extra_columns("farm_structure", ())
            ),
            lambda: prepare.prepare_nutrients(
                flows, clear_text, get_extra_columns("nutrient_flows", ())
            ),
        )
        return (
            prepare.join_nutrients(structure, nutrients, skewed_keys.of_link),
            skewed_keys.of_joins,
        )

    def _floods(
        self, left_dfs: Sequence[DataFrame], register: DataFrame, flows: DataFrame
    ) -> BridgeSkewedKeys:
        area_keys, *herd_keys = (
            _select_join_keys(self.raw(name), "ID")
            for name in ("land_use", *layout.HERD_EXTRACTS)
        )
        # Milk and crops are unique per key, so their keys need no counting.
        tables = [
            *left_dfs,
            _select_join_keys(register, "ID", "KTID"),
            None,
            area_keys,
            None,
            union_sources(*herd_keys),
        ]
        return find_bridge_skewed_keys(
            tables, "ID", len(left_dfs), _select_join_keys(flows, "KTID"), "KTID"
        )

    def _register_and_flows(self) -> tuple[DataFrame, DataFrame]:
        register = self.raw("farm_structure")
        flows = self.raw("nutrient_flows")
        if self.farm_years is None:
            return register, flows
        # Flows have no farm number, so filter them by the cantonal keys of the filtered register.
        cantonal_key_filter = bloom_filter(_select_join_keys(register, "KTID"))
        return register, flows.filter(
            cantonal_key_filter(key_text(flows, *_CANTONAL_KEY))
        )


def _select_join_keys(raw_df: DataFrame, *key_names: str) -> DataFrame:
    key_columns = {"ID": _RAW_KEY, "KTID": _CANTONAL_KEY}
    return raw_df.select(
        *(key_text(raw_df, *key_columns[name]).alias(name) for name in key_names)
    )


def with_attributes(
    df: DataFrame, sources: Sequence[DataFrame], skewed_keys: DataFrame | None
) -> DataFrame:
    """Left join the prepared sources to ``df`` on ``ID`` and apply two post-join rules.

    Missing milk values become 0. Crop hectares become a percentage of the farm's area, so
    that farms with the same activities are comparable regardless of size.
    """
    joined_df = left_join_sources(df, sources, "ID", skewed_keys)
    return percent_share(
        fill_missing(joined_df, ["milk"], 0), layout.CROP_COLUMNS, "LN"
    )


def assemble_panel(
    inspections: DataFrame, sources: Sources, keyer: KeyFunction
) -> DataFrame:
    """Build panel rows from prepared inspections with cleartext keys.

    Keys are hashed after the joins to avoid shuffling the digests.
    """
    return pseudonymize_columns(
        sources.widen(inspections), layout.PSEUDONYM_COLUMNS, keyer
    )


def build_panel(
    extracts: Extracts,
    keyer: KeyFunction,
    first_year: int = layout.FIRST_YEAR,
    theme: str | None = None,
    sources: Sources | None = None,
) -> DataFrame:
    """Build the 76-column panel of inspections from ``first_year`` on, optionally for one theme.

    If prepared ``sources`` are given, only the inspections extract is read.
    """
    inspections = prepare.prepare_inspections(
        extracts["inspections"], clear_text, first_year
    )
    filtered_df = (
        inspections if theme is None else filter_equals(inspections, "theme", theme)
    )
    if sources is None:
        raw_sources = RawSources(extracts, col("survey_year") >= first_year)
        sources = raw_sources if theme is None else raw_sources.only_for(filtered_df)
    return assemble_panel(filtered_df, sources, keyer)


class PanelParts(NamedTuple):
    """The inspections and their farm-year attributes, with cleartext keys.

    Joining the two gives the panel, but some queries can be answered without that join.
    """

    inspections: DataFrame
    attributes: DataFrame


def build_panel_parts(
    extracts: Extracts, first_year: int = layout.FIRST_YEAR
) -> PanelParts:
    """Return the prepared inspections from ``first_year`` on and their farm-year attributes."""
    inspections = prepare.prepare_inspections(
        extracts["inspections"], clear_text, first_year
    )
    sources = RawSources(extracts, col("survey_year") >= first_year)
    return PanelParts(inspections, sources.widen(inspections.select("ID").distinct()))


def build_register_panel(
    extracts: Extracts, keyer: KeyFunction, first_year: int = layout.FIRST_YEAR
) -> DataFrame:
    """Build the panel's 68 attributes for every registered farm-year, inspected or not."""
    year_filter = col("survey_year") >= first_year
    sources = RawSources(
        extracts, year_filter, {"farm_structure": _RAW_KEY}, identified_only=True
    )
    (register, *activity_dfs), skewed_keys = sources.with_floods()
    farms_df = pseudonymize_entity(register, "farm_no", clear_text).selectExpr(
        "ID",
        "farm",
        "survey_year AS year",
        *layout.STRUCTURE_COLUMNS,
        *layout.NUTRIENT_COLUMNS,
    )
    panel_df = with_attributes(farms_df, activity_dfs, skewed_keys)
    return pseudonymize_columns(panel_df, layout.PSEUDONYM_COLUMNS, keyer)


def register_levels(raw_structure: DataFrame) -> DataFrame:
    """Return the :func:`static_levels` of the raw register, including uninspected farms."""
    return static_levels(prepare.prepare_structure(raw_structure, clear_text))


def static_levels(structure: DataFrame) -> DataFrame:
    """Return the register and outcome category levels, which do not depend on the inspections."""
    outcome_levels = list(
        product(layout.OUTCOME_COLUMNS, layout.OUTCOME_LABELS.values())
    )
    return union_sources(
        observed_levels(structure, layout.STRUCTURE_CATEGORIES),
        create_small_df(
            structure.sparkSession, outcome_levels, "column_name string, level string"
        ),
    )


def with_run_number(df: DataFrame, run_no: int | None) -> DataFrame:
    """Add a ``run_no`` column identifying the run that writes these rows, if runs are tracked."""
    return df if run_no is None else df.withColumn("run_no", lit(run_no))


def store_panel(
    extracts: Extracts,
    key: Pseudonymizer,
    output: str,
    first_year: int = layout.FIRST_YEAR,
    run_no: int | None = None,
    buckets: int = 1,
    sources: Sources | None = None,
) -> PanelStore:
    """Build the panel and write it with its levels to ``output``, overwriting any existing panel.

    Using more ``buckets`` per year adds a shuffle on write but makes small updates cheaper.
    """
    panel_df = with_run_number(
        build_panel(extracts, key, first_year, sources=sources), run_no
    )
    store = PanelStore(panel_df.sparkSession, output)
    store.write(panel_df, register_levels(extracts["farm_structure"]), key, buckets)
    return store


def pack_blocks(panel_df: DataFrame) -> DataFrame:
    """Pack the nutrient, area, crop and animal columns into one array each, preserving order."""
    array_exprs = {
        column: f"array({', '.join(columns)}) AS {block}"
        for block, columns in _COLUMN_BLOCKS.items()
        for column in columns
    }
    return panel_df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in panel_df.columns)
    )
