"""Validate, quarantine and parse the extract files that the offices deliver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    try_url_decode,
    when,
)

from furrow.functions.values import translate
from furrow.layout import CROP_NAMES, EXTRACT_LAYOUT, HERD_EXTRACTS, Field, Layout
from furrow.operators.joins import union_sources
from furrow.sources import delimited
from furrow.sources.extracts import Extracts
from furrow.workspace import collect_bounded, materialize, run_concurrently, save_table

FILE_COLUMNS = ("file_no", "file_name", "extract_name")

_RECORD_COLUMNS = (*FILE_COLUMNS, "record_no", "delimiter")
# Per-record columns needed for validation. A file's last record is enough to get its record count.
_FINDING_EXPRESSIONS = {
    "is_finding": "ragged OR is_last",
    "headers": "if(ragged OR is_last, headers, NULL)",
    "record": "if(ragged, record, NULL)",
}
_FILE_NAME_PATTERN = r"\A(?:(-?[0-9]+)_)?(.*?)(?:\.[a-z]+)?\z"


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _parse_file_name(path_col: str) -> dict[str, Column]:
    """Parse the ``FILE_COLUMNS`` from the file name in a URL-encoded path."""
    file_name = _url_decode(substring_index(path_col, "/", -1))
    file_no, extract_name = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return dict(
        zip(
            FILE_COLUMNS,
            [file_no.try_cast("bigint"), file_name, _url_decode(extract_name)],
        )
    )


def _get_delimiter(extract_name: Column) -> Column:
    detected = when(extract_name.isin(*HERD_EXTRACTS), delimited.guess_delimiter())
    return detected.when(extract_name == "land_use", ";").otherwise(",")


def _describe_empty_files(files: DataFrame) -> DataFrame:
    defaults = [
        "cast(array() AS array<string>) AS headers",
        "0L AS records",
        "0L AS ragged_records",
    ]
    return files.withColumns(_parse_file_name("file_name")).selectExpr(
        *FILE_COLUMNS, *defaults
    )


def _assign_column_slots(fields: Sequence[Field]) -> dict[str, Field]:
    """Map fields to ``<type>_<ordinal>`` columns so that all extracts share one narrow schema."""
    slots, type_counts = {}, Counter()
    for field in fields:
        type_counts[field.type] += 1
        slots[f"{field.type}_{type_counts[field.type]}"] = field
    return slots


class TypedExtract(NamedTuple):
    """All delivered columns of an extract, named by header and preceded by three metadata columns.

    The metadata columns are ``_file_no``, ``_record_no`` and ``_has``, which flags for each field
    whether its header is present in the record's file.
    """

    fields: Sequence[Field]
    table: DataFrame


class Deliveries:
    """A set of delivered files.

    A file is *accepted* if the layout lists its extract and it has all of that extract's
    headers. A record is *ragged* if its field count differs from the header's. Only non-ragged
    records of accepted files are loaded, and only the fields listed in the layout.
    """

    def __init__(
        self, files: DataFrame, layout: Layout, parsed: DataFrame | None = None
    ):
        self._files = files
        self._layout = layout
        self._parsed = parsed

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str | list[str],
        layout: Layout = EXTRACT_LAYOUT,
        extracts: Sequence[str] | None = None,
    ) -> Deliveries:
        """Load a directory or a list of files, each named ``[<file_no>_]<extract_name>.csv``.

        ``file_no`` gives the arrival order. Characters that are invalid in a file name are
        percent-encoded. If ``extracts`` is given, files of other extracts are not opened.
        """
        file_cols = _parse_file_name("file_path")
        delimiter = _get_delimiter(file_cols["extract_name"])
        path_filter = (
            None if extracts is None else file_cols["extract_name"].isin(list(extracts))
        )
        return cls(
            delimited.open_files(spark, path, delimiter, path_filter).withColumns(
                file_cols
            ),
            layout,
        )

    @classmethod
    def from_texts(
        cls, files: DataFrame, layout: Layout = EXTRACT_LAYOUT
    ) -> Deliveries:
        """Load files stored as rows of ``file_no``, ``extract_name`` and ``file_text``."""
        named_files = files.withColumn(
            "file_name", concat_ws("_", "file_no", "extract_name")
        )
        texts = named_files.select(*FILE_COLUMNS, "file_text")
        delimiter = _get_delimiter(col("extract_name"))
        return cls(delimited.files_from_texts(texts, "file_text", delimiter), layout)

    def parsed(self) -> Deliveries:
        """Parse every file once into typed Parquet, which later reads and validation reuse."""
        slots_by_extract = {
            name: _assign_column_slots(fields) for name, fields in self._layout.items()
        }
        slot_types = {
            slot: field.type
            for slots in slots_by_extract.values()
            for slot, field in slots.items()
        }
        headers = {
            name: [slots[slot].header if slot in slots else None for slot in slot_types]
            for name, slots in slots_by_extract.items()
        }
        target_headers = translate("extract_name", headers)
        located_files = delimited.locate_fields(
            self._judge(self._files), target_headers
        )
        records = delimited.split_records(located_files, keep_empty=True).withColumns(
            {name: expr(sql) for name, sql in _FINDING_EXPRESSIONS.items()}
            | {"is_loaded": expr("accepted AND NOT ragged")}
        )
        slot_fields = [
            Field(slot, slot, type_name) for slot, type_name in slot_types.items()
        ]
        typed_df = delimited.cast_fields(
            records, slot_fields, [*_RECORD_COLUMNS, *_FINDING_EXPRESSIONS, "is_loaded"]
        )
        return Deliveries(
            self._files, self._layout, materialize(typed_df, "deliveries")
        )

    def records(self, extract_name: str) -> DataFrame:
        """Return an extract's valid records: file columns, ``record_no``, ``delimiter`` and fields.

        Unless all files are :meth:`parsed`, only the headers of other extracts are read.
        """
        fields = self._layout[extract_name]
        if self._parsed is None:
            records = self._loadable(extract_name, fields)
            return delimited.cast_fields(records, fields, _RECORD_COLUMNS)
        extract_df = self._parsed.filter(
            col("is_loaded") & (col("extract_name") == extract_name)
        )
        field_cols = (
            col(slot).alias(field.name)
            for slot, field in _assign_column_slots(fields).items()
        )
        return extract_df.select(*_RECORD_COLUMNS, *field_cols)

    def typed_extracts(
        self, type_overrides: Mapping[str, Mapping[str, str]] | None = None
    ) -> dict[str, TypedExtract]:
        """Return each delivered extract's valid records, including columns not in the layout.

        ``type_overrides`` gives SQL types by extract and header. The rest are inferred from all values.
        """
        accepted_files = self._judge(self._files).filter("accepted")
        types_df = delimited.infer_types(accepted_files, by=["extract_name"])
        inferred_types = sorted(
            collect_bounded(types_df, delimited.MAX_COLUMNS, "headers")
        )
        metadata_exprs = {"_file_no": "file_no", "_record_no": "record_no"}
        metadata_exprs["_has"] = "transform(positions, position -> position >= 0)"
        extracts = {}
        for name, columns in groupby(inferred_types, lambda row: row.extract_name):
            fields = delimited.build_fields(
                list(columns), (type_overrides or {}).get(name, {})
            )
            records = self._loadable(name, fields)
            records = records.withColumns(
                {alias: expr(sql) for alias, sql in metadata_exprs.items()}
            )
            table = delimited.cast_fields(records, fields, list(metadata_exprs))
            extracts[name] = TypedExtract(fields, table)
        return extracts

    def extracts(self, crop_names: Mapping[str, str] = CROP_NAMES) -> Extracts:
        """Return the eight extracts, with a ``line_no`` that sorts by arrival and file position."""

        def open_extract(name: str) -> DataFrame:
            line_no = struct("file_no", "file_name", "record_no").alias("line_no")
            return self.records(name).select(
                line_no, *(field.name for field in self._layout[name])
            )

        return Extracts(open_extract, lambda: crop_names)

    def infer_types(self) -> DataFrame:
        """Infer the type of each delivered column and flag whether the layout lists it."""
        accepted_files = self._judge(self._files).filter("accepted")
        types_df = delimited.infer_types(accepted_files, by=["extract_name"])
        is_listed = array_contains(self._required_headers(), col("header_text")).alias(
            "listed"
        )
        return types_df.select(
            "extract_name",
            "header_text",
            "inferred_type",
            is_listed,
            "value_count",
            "null_count",
        )

    def validate(
        self, quarantine_path: str, empty_files: DataFrame | None = None
    ) -> DataFrame:
        """Return a validation result per file, and write invalid data under ``quarantine_path``.

        ``rejected_files`` lists each rejected file's missing headers. ``ragged_records`` holds the
        ragged records of accepted files with their position. These are raw text, so protect the
        quarantine like the deliveries themselves. Scans skip zero-byte files; pass the result of
        :func:`furrow.files.empty_files` as ``empty_files`` to reject those too.
        """
        records = self._parsed
        if records is None:
            records = delimited.split_records(self._files, keep_empty=True)
            records = records.withColumns(
                {name: expr(sql) for name, sql in _FINDING_EXPRESSIONS.items()}
            )
        finding_cols = [*FILE_COLUMNS, "headers", "record_no", "record"]
        findings = records.filter("is_finding").select(finding_cols)
        findings = (
            materialize(findings, "findings") if self._parsed is None else findings
        )
        file_stats = findings.groupBy(*FILE_COLUMNS).agg(
            expr("any_value(headers) AS headers"),
            expr("coalesce(max(record_no), 0) AS records"),
            count("record").alias("ragged_records"),
        )
        if empty_files is not None:
            file_stats = union_sources(file_stats, _describe_empty_files(empty_files))
        results = self._judge(file_stats).drop("headers")
        rejected_files = results.filter("NOT accepted").select(
            *FILE_COLUMNS, "missing", "records"
        )
        ragged_records = self._judge(findings).filter("accepted AND record IS NOT NULL")
        ragged_records = ragged_records.select(*FILE_COLUMNS, "record_no", "record")
        run_concurrently(
            lambda: save_table(rejected_files, quarantine_path, "rejected_files"),
            lambda: save_table(ragged_records, quarantine_path, "ragged_records"),
        )
        return results

    def _loadable(self, extract_name: str, fields: Sequence[Field]) -> DataFrame:
        extract_files = self._files.filter(col("extract_name") == extract_name)
        required_headers = lit([field.header for field in self._layout[extract_name]])
        accepted_files = extract_files.filter(
            size(array_except(required_headers, "headers")) == 0
        )
        located_files = delimited.locate_fields(
            accepted_files, lit([field.header for field in fields])
        )
        return delimited.split_records(located_files).filter("NOT ragged")

    def _required_headers(self) -> Column:
        headers = {
            name: [f.header for f in fields] for name, fields in self._layout.items()
        }
        return translate("extract_name", headers)

    def _judge(self, files: DataFrame) -> DataFrame:
        """Validate headers, adding the ``missing`` and ``extra`` arrays and the ``accepted`` flag."""
        return (
            files.withColumn("required", self._required_headers())
            .selectExpr(
                "*",
                "array_except(coalesce(required, array()), headers) AS missing",
                "array_except(headers, coalesce(required, array())) AS extra",
            )
            .selectExpr("*", "required IS NOT NULL AND size(missing) = 0 AS accepted")
            .drop("required")
        )


def build_empty_file_rejections(
    empty_files: DataFrame, layout: Layout = EXTRACT_LAYOUT
) -> DataFrame:
    """Build the ``rejected_files`` rows that :meth:`Deliveries.validate` writes for zero-byte files."""
    files = _describe_empty_files(empty_files)
    return (
        Deliveries(files, layout)
        ._judge(files)
        .select(*FILE_COLUMNS, "missing", "records")
    )
