"""Entry points that run the privacy jobs on a directory of extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.pseudonyms import clear_text
from furrow.plans.panel import build_panel, pack_blocks
from furrow.privacy import synthetic
from furrow.sources.extracts import Extracts
from furrow.workspace import scratch_path


def private_panel_release(
    spark: SparkSession, tables_path: str, output_path: str | None = None
) -> DataFrame:
    """Write a differentially private synthetic copy of the 76-column panel."""
    panel_df = build_panel(Extracts.from_tables(spark, tables_path), clear_text)
    output_path = output_path or scratch_path(spark, "private-panel")
    return pack_blocks(synthetic.private_panel_release(panel_df, output_path))
