"""Build the panel in checkpointed stages so that an interrupted run can be resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    count,
    count_distinct,
    lit,
    lower,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from furrow.files import read_json, write_json
from furrow.functions.pseudonyms import Pseudonymizer
from furrow.layout import FIRST_YEAR, HERD_EXTRACTS
from furrow.operators.joins import find_skewed_keys, union_sources
from furrow.operators.key_filters import bloom_filter
from furrow.plans import prepare
from furrow.plans.panel import static_levels, with_attributes
from furrow.session import with_small_tasks
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.workspace import run_concurrently

_PREPARATION_STAGES: dict[str, Callable[[Extracts, Pseudonymizer, int], DataFrame]] = {
    "prepare_inspections": lambda extracts, key, first_year: prepare.prepare_inspections(
        extracts["inspections"], key, first_year
    ),
    "attach_nutrients": lambda extracts, key, _: prepare.attach_nutrients(
        extracts["farm_structure"], extracts["nutrient_flows"], key
    ),
    "prepare_milk": lambda extracts, key, _: prepare.prepare_milk(
        extracts["milk_records"], key
    ),
    "prepare_area": lambda extracts, key, _: prepare.prepare_area(
        extracts["land_use"], key
    ),
    "prepare_crops": lambda extracts, key, _: prepare.prepare_crops(
        extracts["crop_areas"], key, extracts.crop_names
    ),
    "prepare_animals": lambda extracts, key, _: prepare.prepare_animals(
        [extracts[name] for name in HERD_EXTRACTS], key
    ),
}
PANEL_STAGE = "build_panel"
STAGES = (*_PREPARATION_STAGES, PANEL_STAGE)


def _short_id() -> Column:
    """Return the first 144 bits of ``ID``, enough to distinguish keyed hashes in a fifth of the bytes."""
    return base64(unhex(substring("ID", 1, 36)))


def _join_stages(
    inspections_df: DataFrame, source_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Join the pseudonymized stages into the panel without shuffling pseudonyms as hex strings."""
    id_prefix = substring("ID", 1, 16)
    is_inspected = bloom_filter(inspections_df.select(id_prefix))(id_prefix)
    source_dfs = [
        df.filter(is_inspected).withColumn("ID", _short_id()) for df in source_dfs
    ]
    binary_df = inspections_df.withColumns({"_id": unhex("ID"), "farm": unhex("farm")})
    keyed_df = binary_df.withColumn("ID", _short_id())
    panel_df = with_attributes(
        keyed_df, source_dfs, find_skewed_keys([keyed_df, *source_dfs], "ID")
    )
    hex_columns = {"ID": lower(F.hex("_id")), "farm": lower(F.hex("farm"))}
    return panel_df.withColumns(hex_columns).drop("_id")


class StagedBuild:
    """A resumable build that writes each pseudonymized stage to its own directory under ``base_path``.

    A stage is complete only once its receipt, a JSON commit marker, is written after its data.
    The receipt records the build settings, so a stage built with a different secret, first year
    or ``edition`` is rebuilt. Change ``edition`` whenever the extracts change.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        key: Pseudonymizer,
        first_year: int = FIRST_YEAR,
        edition: str = "",
    ):
        self._spark = spark
        self._folder = base_path
        self._key = key
        self._first_year = first_year
        self._settings = {
            "key": key.fingerprint,
            "first_year": first_year,
            "edition": edition,
        }
        self.panel = PanelStore(spark, self.path_of(PANEL_STAGE))

    def path_of(self, stage: str) -> str:
        return f"{self._folder}/{stage}"

    def run(self, extracts: Extracts, stages: Sequence[str] = STAGES) -> None:
        """Build any of ``stages`` that are incomplete, overwriting their partial output."""
        counter_path = f"{self._folder}/receipts/runs.json"
        run_no = (read_json(self._spark, counter_path) or {"runs": 0})["runs"] + 1
        write_json(self._spark, counter_path, {"runs": run_no})

        pending_stages = [stage for stage in stages if self._receipt(stage) is None]
        prep_stages = [stage for stage in pending_stages if stage != PANEL_STAGE]
        if prep_stages:
            self._write_receipt(PANEL_STAGE, {})
        run_concurrently(
            *(partial(self._prepare, stage, extracts, run_no) for stage in prep_stages)
        )
        if PANEL_STAGE in stages and self._receipt(PANEL_STAGE) is None:
            self._assemble(run_no)

    def rows(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        receipt = self._receipt(stage)
        if receipt is None:
            raise FileNotFoundError(f"The stage {stage} is not finished.")
        if stage == PANEL_STAGE:
            return self.panel.rows()
        reader = self._spark.read.schema(StructType.fromJson(receipt["schema"]))
        return reader.parquet(self.path_of(stage))

    def summary(self) -> DataFrame:
        """Return each stage's ``row_count``, ``id_count`` and the run that completed it."""

        def summarize_stage(stage: str) -> DataFrame:
            return self.rows(stage).agg(
                lit(stage).alias("stage"),
                count("*").alias("row_count"),
                count_distinct(_short_id()).alias("id_count"),
                lit(self._receipt(stage)["run_no"]).alias("run_no"),
            )

        return union_sources(*map(summarize_stage, STAGES))

    def _prepare(self, stage: str, extracts: Extracts, run_no: int) -> None:
        stage_df = _PREPARATION_STAGES[stage](extracts, self._key, self._first_year)
        self._write_receipt(stage, {})
        # Use zstd because the data is mostly hex digests, which the default codec cannot compress.
        with_small_tasks(stage_df).write.parquet(
            self.path_of(stage), "overwrite", compression="zstd"
        )
        self._finish(stage, run_no, schema=stage_df.schema.jsonValue())

    def _assemble(self, run_no: int) -> None:
        inspections_df, structure_df, *activity_dfs = map(
            self.rows, _PREPARATION_STAGES
        )
        panel_df = _join_stages(inspections_df, [structure_df, *activity_dfs])
        self.panel.write(panel_df, static_levels(structure_df), self._key)
        self._finish(PANEL_STAGE, run_no)

    def _finish(self, stage: str, run_no: int, **metadata: Any) -> None:
        self._write_receipt(
            stage, {"settings": self._settings, "run_no": run_no, **metadata}
        )

    def _write_receipt(self, stage: str, receipt: dict[str, Any]) -> None:
        write_json(self._spark, f"{self._folder}/receipts/{stage}.json", receipt)

    def _receipt(self, stage: str) -> dict[str, Any] | None:
        receipt = read_json(self._spark, f"{self._folder}/receipts/{stage}.json") or {}
        return receipt if receipt.get("settings") == self._settings else None
