"""Panel jobs that run on a folder of extract tables.

``output`` is the job's output path and defaults to a scratch path. ``key`` defaults to the
public demo key, so pass your own for real data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from furrow.audits.drift import compute_category_drift
from furrow.files import write_json
from furrow.functions.pseudonyms import DEMO_KEY, SECOND_DEMO_KEY, Pseudonymizer
from furrow.layout import FIRST_YEAR, HERD_EXTRACTS, PANEL_PREDICTORS
from furrow.operators.imputation import impute
from furrow.plans import exports, extension, extras, panel, prepare, prepared, updates
from furrow.session import with_small_tasks
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.workspace import (
    materialize,
    run_concurrently,
    save_table,
    scratch_path,
    scratch_scope,
)

SPLIT_PREDICTORS = (
    "result",
    "previous",
    "type",
    "canton",
    "DZ",
    "organic",
    "LN",
    "GVE",
    "milk",
)
EXTRA_COLUMNS = {
    "farm_structure": {"line_no": "structure_line_no"},
    "nutrient_flows": {"canton": "nutrient_canton"},
    "land_use": {"other_elements": "other_elements", "total_area": "total_area"},
}


def prepare_inspections(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return recent inspections with dates, pseudonymized keys and Pass/Fail outcomes."""
    return prepare.prepare_inspections(
        Extracts.from_tables(spark, tables)["inspections"], key
    )


def prepare_structure(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the farm register with typed values and pseudonymized ``ID`` and ``KTID`` keys."""
    return prepare.prepare_structure(
        Extracts.from_tables(spark, tables)["farm_structure"], key
    )


def attach_nutrients(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Join fertiliser balances to the register on the cantonal key."""
    extracts = Extracts.from_tables(spark, tables)
    return prepare.attach_nutrients(
        extracts["farm_structure"], extracts["nutrient_flows"], key
    )


def prepare_milk(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the kilograms of milk from the first record of each farm-year."""
    return prepare.prepare_milk(
        Extracts.from_tables(spark, tables)["milk_records"], key
    )


def prepare_area(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the seven land-use shares as percentages, keyed by farm-year."""
    return prepare.prepare_area(Extracts.from_tables(spark, tables)["land_use"], key)


def prepare_crops(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the hectares of 22 crop groups for each farm-year."""
    extracts = Extracts.from_tables(spark, tables)
    return prepare.prepare_crops(extracts["crop_areas"], key, extracts.crop_names)


def prepare_animals(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the union of both herd extracts, with eleven animal groups as percentages."""
    extracts = Extracts.from_tables(spark, tables)
    return prepare.prepare_animals([extracts[name] for name in HERD_EXTRACTS], key)


def build_panel(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Build and store the 76-column panel, and return it with column blocks packed into arrays."""
    output = output or scratch_path(spark, "panel")
    store = panel.store_panel(
        Extracts.from_tables(spark, tables), key, output, first_year
    )
    return panel.pack_blocks(store.rows())


def panel_sink(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Store the panel, then report category levels and their usage from the stored data only."""
    output = output or scratch_path(spark, "panel")
    panel.store_panel(Extracts.from_tables(spark, tables), key, output)
    return PanelStore(spark, output).level_usage()


def panel_level_drift(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Store the panel, then compute yearly category drift from its level counts only."""
    output = output or scratch_path(spark, "panel")
    store = panel.store_panel(Extracts.from_tables(spark, tables), key, output)
    return compute_category_drift(store.yearly_level_counts())


def panel_extra_columns(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
    columns: extras.ExtraColumns = EXTRA_COLUMNS,
) -> DataFrame:
    """Build and store the panel with extra register, nutrient and land-use columns."""
    extracts = Extracts.from_tables(spark, tables)
    store = PanelStore(spark, output or scratch_path(spark, "panel"))
    levels = panel.register_levels(extracts["farm_structure"])
    store.write(extras.panel_with_extras(extracts, key, columns), levels, key)
    return panel.pack_blocks(store.rows())


def panel_from_prepared_sources(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Store the sources as bucketed tables, then build the panel shuffling only the inspections."""
    extracts = Extracts.from_tables(spark, tables)
    output = output or scratch_path(spark, "panel")
    sources = prepared.prepare_sources(extracts, f"{output}/sources")
    store = panel.store_panel(extracts, key, f"{output}/panel", sources=sources)
    return panel.pack_blocks(store.rows())


def theme_panel(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    theme: str = "water",
) -> DataFrame:
    """Build the panel for one theme, preparing and shuffling only that theme's farm-years."""
    extracts = Extracts.from_tables(spark, tables)
    return panel.pack_blocks(panel.build_panel(extracts, key, theme=theme))


def extend_stored_panel(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Store the panel, then add canton, zone and total area from land use without a rebuild."""
    extracts = Extracts.from_tables(spark, tables)
    output = output or scratch_path(spark, "panels")
    store = panel.store_panel(extracts, key, f"{output}/panel")
    extra_exprs = ["canton AS Kanton", "farm_zone AS Zone", "total_area AS Total"]
    source_df = extracts["land_use"].selectExpr("farm_no", "survey_year", *extra_exprs)
    extended_store = PanelStore(spark, f"{output}/extended")
    extension.extend_panel(store, extended_store, source_df, key)
    return panel.pack_blocks(extended_store.rows())


def export_canton_panels(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Store the panel, export one partition per canton, and report level usage per partition."""
    output = output or scratch_path(spark, "cantons")
    store = panel.store_panel(
        Extracts.from_tables(spark, tables), key, f"{output}/panel"
    )
    exports.export_partitions(store, output)
    return exports.exported_level_usage(spark, output)


def impute_panel(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Write the panel with missing predictors imputed from the typical value for their year."""
    output = output or scratch_path(spark, "imputed")
    with scratch_scope(spark):
        panel_df = panel.build_panel(Extracts.from_tables(spark, tables), key)
        materialized_df = materialize(with_small_tasks(panel_df), "panel", spark)
        imputed_df = save_table(
            impute(materialized_df, PANEL_PREDICTORS, by=["year"]),
            output,
            "filled_panel",
        )
    return panel.pack_blocks(imputed_df)


def _find_exited_farms(extracts: Extracts, left_before: int) -> DataFrame:
    last_year_df = (
        extracts["farm_structure"].groupBy("farm_no").agg(expr("max(survey_year) last"))
    )
    return last_year_df.filter(col("last") < left_before)


def find_farms(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
    left_before: int = 2023,
) -> DataFrame:
    """Store the panel, then return all its rows for farms that left the register."""
    extracts = Extracts.from_tables(spark, tables)
    output = output or scratch_path(spark, "panel")
    store = panel.store_panel(extracts, key, output)
    return panel.pack_blocks(
        updates.find_farms(store, _find_exited_farms(extracts, left_before), key)
    )


def erase_farms(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    output: str | None = None,
    left_before: int = 2023,
) -> DataFrame:
    """Store the panel, erase farms that left the register, and write counts to ``erasure.json``."""
    extracts = Extracts.from_tables(spark, tables)
    output = output or scratch_path(spark, "panel")
    store = panel.store_panel(extracts, key, output)
    erasure_stats = updates.erase_farms(
        store, _find_exited_farms(extracts, left_before), key
    )
    write_json(spark, f"{output}/erasure.json", erasure_stats._asdict())
    return panel.pack_blocks(store.rows())


def register_panel(
    spark: SparkSession, tables: str, key: Pseudonymizer = DEMO_KEY
) -> DataFrame:
    """Return the panel's attributes for every registered farm-year, for model scoring."""
    return panel.pack_blocks(
        panel.build_register_panel(Extracts.from_tables(spark, tables), key)
    )


def rotate_pseudonyms(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    new_key: Pseudonymizer = SECOND_DEMO_KEY,
) -> DataFrame:
    """Return the mapping from old to new pseudonyms for a key rotation.

    Create each key with :meth:`Pseudonymizer.resolve`, from a secret or, failing that, a key file.
    """
    inspections = Extracts.from_tables(spark, tables)["inspections"]
    return updates.pseudonym_mapping(inspections, key, new_key)


def rekey_panel(
    spark: SparkSession,
    tables: str,
    key: Pseudonymizer = DEMO_KEY,
    new_key: Pseudonymizer = SECOND_DEMO_KEY,
    output: str | None = None,
) -> DataFrame:
    """Rekey the panel in ``<output>/old`` into ``<output>/new``, building it first if missing."""
    extracts = Extracts.from_tables(spark, tables)
    output = output or scratch_path(spark, "panels")
    old_store, new_store = (
        PanelStore(spark, f"{output}/{name}") for name in ("old", "new")
    )
    if not old_store.exists():
        panel.store_panel(extracts, key, f"{output}/old")
    updates.rekey_panel(old_store, new_store, extracts["inspections"], key, new_key)
    return panel.pack_blocks(new_store.rows())
