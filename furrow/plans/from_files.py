"""Main entry point: build and store the panel from a folder of delivered files."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from furrow.files import empty_files
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.layout import CROP_NAMES, EXTRACT_LAYOUT, FIRST_YEAR, Layout
from furrow.plans.panel import store_panel
from furrow.sources.deliveries import Deliveries
from furrow.sources.panel_store import PanelStore
from furrow.workspace import materialize, run_concurrently, scratch_scope

log = logging.getLogger(__name__)


def build_panel_from_files(
    spark: SparkSession,
    input_folder: str,
    key_file: str,
    output: str,
    first_year: int = FIRST_YEAR,
    layout: Layout = EXTRACT_LAYOUT,
    crop_names: Mapping[str, str] = CROP_NAMES,
) -> PanelStore:
    """Validate, load, join and pseudonymize the files in ``input_folder``.

    The panel is written to ``<output>/panel`` and contains no raw identifiers. Rejected files and
    ragged records contain raw data, so they are stored separately in ``<output>/quarantine``.
    """
    key = Pseudonymizer.resolve(key_file=key_file)
    with scratch_scope(spark):
        deliveries = Deliveries.from_files(spark, input_folder, layout).parsed()
        extracts = deliveries.extracts(crop_names)
        store, _ = run_concurrently(
            lambda: store_panel(extracts, key, f"{output}/panel", first_year),
            lambda: _validate_deliveries(
                deliveries, empty_files(spark, input_folder), f"{output}/quarantine"
            ),
        )
    return store


def _validate_deliveries(
    deliveries: Deliveries, empty_files_df: DataFrame, quarantine_path: str
) -> None:
    validation_df = deliveries.validate(
        quarantine_path, materialize(empty_files_df, "empty-files")
    )
    rejected_count, ragged_count = validation_df.selectExpr(
        "count_if(NOT accepted)", "sum(if(accepted, ragged_records, 0))"
    ).first()
    if rejected_count or ragged_count:
        log.warning(
            "%d rejected files and %d ragged records: %s",
            rejected_count,
            ragged_count,
            quarantine_path,
        )
