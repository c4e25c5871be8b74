"""Structured Streaming jobs.

Results can arrive years late and must never be dropped, so watermarks cannot be used to evict
state. Only the monthly rates, whose state is small, use Spark's state store. Jobs whose state
grows with the number of farms store it as partial aggregates, which use no executor memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    flatten,
    isnotnull,
    lit,
    size,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from furrow.files import empty_files
from furrow.functions.pseudonyms import KeyFunction, Pseudonymizer, clear_text
from furrow.layout import CROP_NAMES, EXTRACT_LAYOUT, PANEL_COLUMNS, Layout
from furrow.operators.cleaning import parse_numeric, recode_values
from furrow.operators.identity import pseudonymize_entity, pseudonymize_key
from furrow.plans.panel import assemble_panel, register_levels
from furrow.plans.prepare import prepare_inspections
from furrow.plans.prepared import PreparedSources, is_prepared, prepare_sources
from furrow.plans.records import (
    inspections_with_result,
    result_label,
    with_failure_rate,
)
from furrow.session import with_codegen_method_limit
from furrow.sources.deliveries import Deliveries, build_empty_file_rejections
from furrow.sources.extracts import Extracts
from furrow.sources.panel_store import PanelStore
from furrow.streaming.base import DEFAULT_BUCKETS, KeyedUpsertJob, StreamingJob
from furrow.streaming.feeds import read_file_stream
from furrow.workspace import materialize, run_concurrently, save_table, scratch_scope

LATE_AFTER_DAYS = 30
CROP_FILE_GLOB = "*crop_areas.*"

_RAW_KEY = ("farm_no", "survey_year")


class PanelAppender(StreamingJob):
    """Cleans, enriches and pseudonymizes incoming inspections, and appends them to ``panel``.

    The panel in ``<output>/panel`` includes each inspection's ``line_no`` and can be read like
    any other panel. The rest of ``output`` contains raw farm numbers, so it needs the same
    access controls as the extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key: Pseudonymizer,
        buckets: int | None = None,
    ):
        super().__init__(spark, output, key)
        self.panel = PanelStore(spark, f"{output}/panel")
        self._buckets = buckets

    def start(
        self, inspections_df: DataFrame, extracts: Extracts, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. The first run prepares the other ``extracts`` in ``<output>/sources``.

        Between runs, use :func:`furrow.plans.prepared.prepare_years` to add a new year to them.
        """
        if is_prepared(self._spark, sources_dir := f"{self._output}/sources"):
            sources = PreparedSources.open(self._spark, sources_dir)
        else:
            sources = prepare_sources(extracts, sources_dir, self._buckets)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            levels = None if batch_id else register_levels(extracts["farm_structure"])
            with scratch_scope(self._spark):
                # Panel assembly scans its input several times, so materialize the batch first.
                materialized_df = with_codegen_method_limit(
                    materialize(batch_df, "batch", self._spark)
                )
                panel_df = assemble_panel(materialized_df, sources, self._keyer)
                self.panel.append(
                    panel_df["line_no", *PANEL_COLUMNS], levels, self._keyer, batch_id
                )

        prepared_df = prepare_inspections(inspections_df, clear_text, keep=["line_no"])
        return self._start(prepared_df.writeStream.foreachBatch(append_batch), interval)

    def rows(self) -> DataFrame:
        return self.panel.rows()


class MonthlyFailureRates(StreamingJob):
    """Computes failure rates per month and theme, including all late-arriving results.

    The state is small, so read the input stream with a session from
    :func:`furrow.streaming.feeds.create_stream_session`.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, clear_text)

    def start(
        self, inspections_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        is_late = datediff(col("recorded_at").cast("date"), "date") > LATE_AFTER_DAYS
        monthly_df = (
            inspections_with_result(inspections_df)
            .groupBy(trunc("date", "month").alias("month_start"), "theme")
            .agg(
                count("*").alias("inspection_count"),
                count_if("is_failure").alias("failed"),
                count_if(is_late).alias("late_count"),
            )
        )
        writer = monthly_df.writeStream.outputMode("complete")
        return self._start(writer.foreachBatch(self._store), interval)

    def _store(self, monthly_df: DataFrame, batch_id: int) -> None:
        save_table(monthly_df, self._output, "rows")

    def rows(self) -> DataFrame:
        return with_failure_rate(self._spark.read.parquet(f"{self._output}/rows"))


class FarmStatus(KeyedUpsertJob):
    """Tracks the latest result and the failures since the last pass, per farm and theme.

    Each partial aggregate stores only the dates of its open failures. That is enough to merge
    late results: the last pass date never decreases, so earlier failures cannot reopen.
    """

    KEY = "farm"
    SCHEMA = """farm string, theme string, last_date date, last_result string, last_pass date,
        open_failures bigint"""

    def start(
        self, inspections_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        required_cols = ["farm_no", "theme", "date", "line_no", "is_failure"]
        results_df = (
            inspections_with_result(inspections_df)
            .select(required_cols)
            .dropna(subset=["farm_no", "theme"])
        )
        return self._start(results_df.writeStream.foreachBatch(self._store), interval)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("farm_no", "theme", "date").agg(
            expr(
                "(date, max(line_no) AS line_no, max_by(is_failure, line_no) AS failed) last"
            ),
            expr("if(bool_and(is_failure), NULL, date) AS last_pass"),
            expr("if(bool_or(is_failure), array(date), array()) AS failures"),
        )
        statuses_df = pseudonymize_entity(
            _merge_statuses(daily_df, "farm_no"), "farm_no", self._keyer
        )
        self._merge(statuses_df.drop("farm_no"), batch_id)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return _merge_statuses(partials_df, "farm")

    def _finish(self, combined_df: DataFrame) -> DataFrame:
        return combined_df.select(
            "farm",
            "theme",
            col("last.date").alias("last_date"),
            result_label(col("last.failed")).alias("last_result"),
            "last_pass",
            size("failures").cast("bigint").alias("open_failures"),
        )


def _merge_statuses(statuses_df: DataFrame, farm_col: str) -> DataFrame:
    merged_df = statuses_df.groupBy(farm_col, "theme").agg(
        F.max("last").alias("last"),
        F.max("last_pass").alias("last_pass"),
        array_distinct(flatten(collect_list("failures"))).alias("failures"),
    )
    open_failures = expr(
        "filter(failures, day -> last_pass IS NULL OR day > last_pass)"
    )
    return merged_df.withColumn("failures", open_failures)


class FirstMilkRecords(KeyedUpsertJob):
    """Deduplicates milk records to the first per farm-year and counts conflicting duplicates.

    An earlier record can arrive at any time and change which records conflict, so the partial
    aggregates count records per farm-year and amount.
    """

    KEY = "ID"
    SCHEMA = "ID string, first_line_no bigint, milk double, dropped bigint, conflicting bigint"

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._start(records_df.writeStream.foreachBatch(self._store), interval)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_numeric(batch_df, ["milk_kg"]).withColumn("records", lit(1))
        counts_df = pseudonymize_key(
            _merge_milk_counts(records_df, *_RAW_KEY), *_RAW_KEY, self._keyer
        )
        self._merge(counts_df.drop(*_RAW_KEY), batch_id)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return _merge_milk_counts(partials_df, "ID")

    def _finish(self, combined_df: DataFrame) -> DataFrame:
        return combined_df.groupBy("ID").agg(
            expr("min(line_no) AS first_line_no"),
            expr("min_by(milk_kg, line_no) AS milk"),
            expr("sum(records) - 1 AS dropped"),
            expr("sum(records) - min_by(records, line_no) AS conflicting"),
        )


def _merge_milk_counts(records_df: DataFrame, *key: str) -> DataFrame:
    return records_df.groupBy(*key, "milk_kg").agg(
        F.min("line_no").alias("line_no"), F.sum("records").alias("records")
    )


class CropTotals(KeyedUpsertJob):
    """Maintains running hectare totals per farm-year and crop from incoming crop files."""

    KEY = "ID"
    SCHEMA = "ID string, crop_name string, records bigint, hectares double"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key_fn: KeyFunction,
        layout: Layout = EXTRACT_LAYOUT,
        crop_names: Mapping[str, str] = CROP_NAMES,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, output, key_fn, buckets)
        self._layout = layout
        self._crop_names = crop_names

    def start(
        self, input_dir: str, files_per_batch: int = 10_000, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest the crop files in ``input_dir``, writing rejects to ``quarantine/<batch_id>``.

        Each micro-batch holds at most ``files_per_batch`` paths. The files are parsed like any
        other delivery, each using its own header. Zero-byte files never appear in a batch, so
        every run first calls :meth:`quarantine_empty_files`.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            paths = [row.path for row in batch_df.collect()]
            quarantine_dir = f"{self._output}/quarantine"
            with scratch_scope(self._spark):
                deliveries = Deliveries.from_files(
                    self._spark, paths, self._layout
                ).parsed()
                run_concurrently(
                    lambda: deliveries.validate(f"{quarantine_dir}/{batch_id}"),
                    lambda: self._add(deliveries, batch_id),
                )

        self.quarantine_empty_files(input_dir)
        files_df = read_file_stream(
            self._spark, input_dir, CROP_FILE_GLOB, files_per_batch
        )
        return self._start(files_df.writeStream.foreachBatch(process_batch), interval)

    def quarantine_empty_files(self, input_dir: str) -> None:
        """List all of ``input_dir`` and record its zero-byte crop files in ``quarantine/empty``."""
        rejected_df = build_empty_file_rejections(
            empty_files(self._spark, input_dir, CROP_FILE_GLOB), self._layout
        )
        save_table(rejected_df, f"{self._output}/quarantine/empty", "rejected_files")

    def _add(self, deliveries: Deliveries, batch_id: int) -> None:
        records_df = (
            deliveries.records("crop_areas")
            .selectExpr(
                "*", "crop_label AS crop_name", "ha AS hectares", "1 AS records"
            )
            .transform(recode_values, "crop_name", self._crop_names)
            .transform(parse_numeric, ["hectares"])
        )
        totals_df = _merge_crop_totals(records_df, *_RAW_KEY).filter(
            isnotnull("crop_name")
        )
        self._merge(
            pseudonymize_key(totals_df, *_RAW_KEY, self._keyer).drop(*_RAW_KEY),
            batch_id,
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return _merge_crop_totals(partials_df, "ID")


def _merge_crop_totals(crops_df: DataFrame, *key: str) -> DataFrame:
    return crops_df.groupBy(*key, "crop_name").agg(
        F.sum("records").alias("records"),
        expr("if(count(hectares) = count(*), sum(hectares), NULL) AS hectares"),
    )
