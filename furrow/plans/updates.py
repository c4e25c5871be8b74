"""Incremental updates, farm erasure and key rotation for a stored panel.

A panel written with a ``run_no`` retains that column, which records the run that wrote each
row. Later updates to such a panel must also pass a ``run_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    raise_error,
    substring,
    unhex,
)

from furrow.functions.pseudonyms import KeyFunction, Pseudonymizer, clear_text
from furrow.layout import FIRST_YEAR, PSEUDONYM_COLUMNS
from furrow.operators.columns import select_columns
from furrow.operators.identity import pseudonymize_columns, pseudonymize_entity
from furrow.operators.joins import lookup_join, union_sources
from furrow.operators.key_filters import build_key_filter
from furrow.plans.panel import (
    RawSources,
    Sources,
    assemble_panel,
    register_levels,
    with_run_number,
)
from furrow.plans.prepare import prepare_inspections
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.workspace import materialize, scratch_scope

# A pseudonym prefix of this many hex digits (144 bits) is enough to identify a farm-year.
_ID_PREFIX_LENGTH = 36


def refresh_years(
    store: PanelStore,
    extracts: Extracts,
    key: Pseudonymizer,
    years: Sequence[int],
    first_year: int = FIRST_YEAR,
    run_no: int | None = None,
    sources: Sources | None = None,
) -> None:
    """Rebuild ``years`` from the current extracts, leaving all other years unchanged.

    Attributes come from prepared ``sources``, if given. New category levels in the register for
    these years are added; levels that no longer appear are retained but unused.
    """
    store.finish_update()
    year_filter = col("survey_year").isin(list(years))
    inspections_df = prepare_inspections(
        extracts["inspections"], clear_text, first_year
    )
    selected_df = inspections_df.filter(col("year").isin(list(years)))
    register_levels_df = register_levels(extracts["farm_structure"].filter(year_filter))
    levels_df = union_sources(store.declared_levels(), register_levels_df).distinct()
    with scratch_scope(selected_df.sparkSession):
        panel_df = assemble_panel(
            selected_df, sources or RawSources(extracts, year_filter), key
        )
        store.replace_years(with_run_number(panel_df, run_no), years, levels_df, key)


def merge_inspections(
    store: PanelStore,
    extracts: Extracts,
    key: Pseudonymizer,
    batch: DataFrame,
    first_year: int = FIRST_YEAR,
    run_no: int | None = None,
    sources: Sources | None = None,
) -> None:
    """Merge a ``batch`` of new or late-arriving inspections into the panel.

    ``extracts`` must already include the batch. Panel rows have no primary key, so each affected
    farm-year is rebuilt from all of its inspections, which makes the merge idempotent.

    The inspections are scanned once, filtered to the batch's farms. With prepared ``sources`` no
    other extract is read; otherwise, filters are pushed down to the extract scans.
    """
    batch_df = prepare_inspections(batch, clear_text, first_year, keep=["farm_no"])
    with scratch_scope(batch.sparkSession):
        batch_keys_df = materialize(
            batch_df.select("ID", "farm_no", "year").distinct(), "touched"
        )
        farm_filter = build_key_filter(
            batch_keys_df.select(expr("bigint(farm_no) AS farm_no"))
        )
        candidates_df = extracts["inspections"].filter(
            farm_filter(col("farm_no").cast("bigint"))
        )
        inspections_df = prepare_inspections(candidates_df, clear_text, first_year)
        affected_df = materialize(
            lookup_join(inspections_df, batch_keys_df, "ID", "left_semi"), "affected"
        )
        if sources is None:
            # Four-digit years are safe to collect, and listing them lets the source scans skip other years.
            years = [
                row.year for row in batch_keys_df.select("year").distinct().collect()
            ]
            sources = RawSources(extracts, col("survey_year").isin(years)).only_for(
                batch_keys_df
            )
        store.replace_farm_years(
            with_run_number(assemble_panel(affected_df, sources, key), run_no),
            None,
            key,
        )


def find_farms(
    store: PanelStore, farm_numbers_df: DataFrame, key: Pseudonymizer
) -> DataFrame:
    """Return all panel rows for the farms in ``farm_no``, e.g. for a data subject access request."""
    store.require_key(key)
    return store.rows_of_farms(_pseudonymize_farm_numbers(farm_numbers_df, key))


def _pseudonymize_farm_numbers(
    farm_numbers_df: DataFrame, key: Pseudonymizer
) -> DataFrame:
    farms_df = pseudonymize_entity(
        farm_numbers_df.select("farm_no").dropna().distinct(), "farm_no", key
    )
    return materialize(farms_df.select("farm"), "farms")


class ErasureResult(NamedTuple):
    """The number of farms and rows deleted by an erasure."""

    farms: int
    rows: int


def erase_farms(
    store: PanelStore, farm_numbers_df: DataFrame, key: Pseudonymizer
) -> ErasureResult:
    """Delete all rows for the farms in the ``farm_no`` column from the panel's files.

    Only partitions containing matching rows are rewritten, and category levels are unchanged.
    Duplicate or unmatched farms have no effect, so an interrupted erasure is safe to retry.
    Leftover files from an earlier interrupted write are also cleaned up.
    """
    store.require_key(key)
    store.finish_update()
    with scratch_scope(farm_numbers_df.sparkSession):
        farms_df = _pseudonymize_farm_numbers(farm_numbers_df, key)
        affected_df = store.rows_of_farms(farms_df)
        result = ErasureResult(
            *affected_df.agg(count_distinct("farm"), count("*")).first()
        )
        store.remove_farms(farms_df)
    return result


def pseudonym_mapping(
    raw_inspections_df: DataFrame,
    old_key: KeyFunction,
    new_key: KeyFunction,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Map old to new pseudonyms for every inspected farm-year, omitting the raw identifiers."""
    farm_years_df = prepare_inspections(
        raw_inspections_df, clear_text, first_year
    ).select("ID", "farm")
    id_col, farm_col = col("ID"), col("farm")
    return farm_years_df.distinct().select(
        old_key(id_col).alias("old_id"),
        new_key(id_col).alias("new_id"),
        old_key(farm_col).alias("old_farm"),
        new_key(farm_col).alias("new_farm"),
    )


def rekey_panel(
    source: PanelStore,
    target: PanelStore,
    raw_inspections_df: DataFrame,
    old_key: Pseudonymizer,
    new_key: Pseudonymizer,
    first_year: int = FIRST_YEAR,
) -> None:
    """Copy a panel to ``target``, pseudonymized with a new secret, without reading other extracts.

    Fails if the panel contains a farm-year that is missing from ``raw_inspections_df``.
    """
    source.require_key(old_key)
    stored_df = source.rows()

    def to_join_key(column_name: str) -> Column:
        return unhex(substring(column_name, 1, _ID_PREFIX_LENGTH)).alias("ID")

    # Digests do not compress, so shuffle only a prefix of the old ones and hash the new ones after the join.
    mapping_df = pseudonym_mapping(raw_inspections_df, old_key, clear_text, first_year)
    lookup_df = mapping_df.select(
        to_join_key("old_id"), expr("new_id AS _id"), expr("new_farm AS _farm")
    )
    joined_df = lookup_join(
        stored_df.withColumn("ID", to_join_key("ID")), lookup_df, "ID", "left"
    )
    unmapped_error = raise_error("The panel has a farm-year that the inspections lack.")
    plaintext_df = joined_df.withColumns(
        {"ID": coalesce("_id", unmapped_error), "farm": col("_farm")}
    )
    rekeyed_df = pseudonymize_columns(
        select_columns(plaintext_df, stored_df.columns), PSEUDONYM_COLUMNS, new_key
    )
    target.write(
        rekeyed_df, source.levels(), new_key, source.buckets, source.categories
    )
