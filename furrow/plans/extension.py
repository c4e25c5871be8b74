"""Enrich a stored panel with an additional source, using only that source and the secret."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from furrow.functions.pseudonyms import Pseudonymizer, clear_text
from furrow.functions.values import translate
from furrow.layout import RAW_IDENTIFIERS
from furrow.operators.columns import require_columns
from furrow.operators.identity import pseudonymize_columns, pseudonymize_key
from furrow.operators.joins import lookup_join, disambiguate_column_names
from furrow.operators.reshape import dedupe_keep_first
from furrow.sources.panel_store import LAYOUT_COLUMNS, PanelStore


def extend_panel(
    store: PanelStore,
    target_store: PanelStore,
    source_df: DataFrame,
    key: Pseudonymizer,
    farm_column: str = "farm_no",
    year_column: str = "survey_year",
) -> None:
    """Left join the non-key columns of ``source_df`` to the panel and write it to ``target_store``.

    ``target_store`` may be ``store`` itself, for an in-place update. The row count is preserved:
    the source is deduplicated by farm-year, keeping the first row ordered by its values, nulls
    last. Values are copied unchanged, and are null for unmatched rows.

    Column names that collide case-insensitively keep their spelling and get the suffix ``_x`` in
    the panel and ``_y`` in the source; level metadata is renamed to match. The panel's ``ID``,
    ``farm`` and ``year`` are never renamed, because the storage layout depends on them. Raises an
    error if the secret differs from the panel's, or if the source would add a farm or cantonal
    number.
    """
    store.require_key(key)
    require_columns(source_df, [farm_column, year_column], "The source")
    new_columns = [
        name for name in source_df.columns if name not in (farm_column, year_column)
    ]
    if not new_columns or any(name.lower() in RAW_IDENTIFIERS for name in new_columns):
        raise ValueError(
            "The source must add columns, and none that would identify the farms."
        )

    if target_store.exists():
        target_store.finish_update()
    panel_df = store.rows()
    panel_names, source_names = disambiguate_column_names(
        panel_df.columns, new_columns, LAYOUT_COLUMNS, ignore_case=True
    )
    lookup_df = pseudonymize_columns(
        _deduplicate_source(source_df, farm_column, year_column), ["ID"], key
    )
    extended_df = lookup_join(
        panel_df.toDF(*panel_names), lookup_df.toDF("ID", *source_names), "ID", "left"
    )

    rename_map = dict(zip(panel_df.columns, panel_names))
    levels = store.levels().withColumn(
        "column_name", translate("column_name", rename_map)
    )
    categories = {
        rename_map[name]: category for name, category in store.categories.items()
    }
    target_store.write(extended_df, levels, key, store.buckets, categories)


def _deduplicate_source(
    source_df: DataFrame, farm_column: str, year_column: str
) -> DataFrame:
    """Return one row per cleartext ``ID``, with values renamed by position to avoid collisions."""
    key_aliases = {farm_column: "farm_no", year_column: "year"}
    aliased_df = source_df.toDF(
        *(key_aliases.get(name, f"v{i}") for i, name in enumerate(source_df.columns))
    )
    value_columns = [
        name for name in aliased_df.columns if name not in key_aliases.values()
    ]
    nulls_last = struct(*(struct(isnull(name), name) for name in value_columns)).alias(
        "order"
    )
    keyed_df = pseudonymize_key(aliased_df, "farm_no", "year", clear_text)
    deduped_df = dedupe_keep_first(
        keyed_df.select("ID", *value_columns, nulls_last), ["ID"], ["order"]
    )
    return deduped_df.drop("order")
