"""Read delimited text files whose column order and delimiter can vary from file to file.

Processing starts from a *files* DataFrame holding each file's ``delimiter`` and ``headers``, so
files can be validated and filtered before any record is read. Records then come from Spark's CSV
source or, for files stored as text in a table, from the ``records`` array in the same row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from furrow.functions.values import parse_as_type, read_date, parse_integer, read_number
from furrow.layout import Field
from furrow.operators.joins import union_sources
from furrow.session import clone_session
from furrow.sources.csv_files import scan_records
from furrow.sources.dialect import (
    FIRST_LINE,
    RECORD,
    UNFINISHED_LINE,
    split_fields,
    pattern_for_delimiter,
)
from furrow.workspace import collect_bounded, materialize

# Candidates for delimiter detection, in order of preference.
DELIMITER_NAMES = {";": "semicolon", ",": "comma", "\t": "tab", "|": "pipe"}

MAX_COLUMNS = 10_000

# The default open cost of 4 MB per file fits only a few small files per task, adding task overhead.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 2**16}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def files_from_texts(df: DataFrame, text_col: str, delimiter: Column) -> DataFrame:
    """Build a files DataFrame from rows that each hold a whole file in ``text_col``.

    ``delimiter`` may reference the other columns of ``df`` and the file's ``first_line``.
    """
    has_bom = col(text_col).startswith(_BYTE_ORDER_MARK)
    return (
        df.withColumn(
            text_col, when(has_bom, substr(text_col, lit(2))).otherwise(col(text_col))
        )
        .withColumn("first_line", regexp_substr(text_col, lit(FIRST_LINE)))
        .withColumn("delimiter", delimiter)
        .withColumn(
            "records",
            _pushdown_barrier(
                regexp_extract_all(text_col, pattern_for_delimiter(RECORD), 0)
            ),
        )
        .withColumn("header_text", get("records", 0))
        .withColumn(
            "headers", _pushdown_barrier(_trim_headers(split_fields("header_text")))
        )
        .withColumn("records", F.expr("slice(records, 2, size(records))"))
        .drop(text_col, "first_line", "header_text")
    )


def open_files(
    spark: SparkSession,
    path: str | list[str],
    delimiter: Column,
    path_filter: Column | None = None,
) -> DataFrame:
    """Return the headers and ``file_path`` of each non-empty UTF-8 file at ``path``.

    ``delimiter`` may reference ``file_path`` and the file's ``first_line``. Files whose path does
    not match ``path_filter`` are not opened.
    """
    reader = clone_session(spark, _SMALL_FILE_SETTINGS).read
    first_splits = reader.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    lines = first_splits.select("_metadata.file_path", "_metadata.file_size", "value")
    lines = lines if path_filter is None else lines.filter(path_filter)
    line_order = F.expr(
        "IF(value IN ('', chr(13)), NULL, monotonically_increasing_id())"
    )
    first_line = regexp_replace(make_valid_utf8(min_by("value", "place")), r"\r\z", "")
    headers_df = (
        lines.withColumn("place", line_order)
        .groupBy("file_path", "file_size")
        .agg(first_line.alias("first_line"))
        .withColumn("delimiter", delimiter)
        .withColumn("headers", _trim_headers(split_fields("first_line")))
        .withColumn(
            "goes_on", regexp_like("first_line", pattern_for_delimiter(UNFINISHED_LINE))
        )
    )
    headers_df = materialize(headers_df.drop("first_line"), "headers", spark)
    multiline, files = (
        headers_df.filter(f"goes_on IS {t}").drop("goes_on")
        for t in ("TRUE", "NOT TRUE")
    )
    if multiline.isEmpty():
        return files
    # Only the CSV source can tell where a header with quoted line breaks ends.
    header_rows = multiline.join(
        scan_records(multiline).filter("record_no = 0"), "file_path"
    )
    reparsed = header_rows.withColumn(
        "headers", _trim_headers(coalesce(split_fields("record"), "fields"))
    )
    return materialize(union_sources(files, reparsed.select(files.columns)), "headers")


def _trim_headers(fields: Column) -> Column:
    return transform(coalesce(fields, array()), lambda field: btrim(field, lit(" \t")))


def guess_delimiter() -> Column:
    """Return the most frequent candidate delimiter in a file's ``first_line``."""
    candidates = (
        struct(
            length(replace("first_line", lit(delimiter))).alias("length_without"),
            lit(preference).alias("preference"),
            lit(delimiter).alias("delimiter"),
        )
        for preference, delimiter in enumerate(DELIMITER_NAMES)
    )
    return least(*candidates)["delimiter"]


def _trim_field_sql(field: str) -> str:
    """Return SQL that trims spaces and tabs from a field."""
    return f"btrim({field}, ' ' || chr(9))"


def _value(text: str) -> str:
    """Return SQL that maps a trimmed field to null if it is empty or ``NA``."""
    return f"if({text} IN ('', 'NA'), NULL, {text})"


def _pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so Spark does not inline it into downstream filters."""
    return explode(array(value))


def split_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per data record with its ``record_no``, ``fields`` and ``ragged`` flag.

    Ragged records keep their raw text in ``record``, and ``is_last`` marks at least each file's
    last row. With ``keep_empty``, a file without records yields a row of nulls; other files may too.
    """
    if "records" not in files.columns:
        data_rows = scan_records(files).filter("record_no > 0")
        records = data_rows.withColumn("ragged", isnotnull("record")).join(
            files, "file_path"
        )
        placeholders = files.withColumn("is_last", lit(True))
        return (
            union_sources(records, placeholders, fill_absent=True)
            if keep_empty
            else records
        )
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return (
        files.selectExpr("*", "size(records) AS n_records", "size(headers) AS width")
        .selectExpr("*", f"{explode_fn}(records) AS (index, record)")
        .withColumn("fields", _pushdown_barrier(split_fields("record")))
        .selectExpr(
            "*",
            "index + 1L AS record_no",
            "array_size(fields) <> width AS ragged",
            "coalesce(index + 1, 0) = n_records AS is_last",
        )
        .drop("records", "index", "n_records", "width")
    )


def locate_fields(files: DataFrame, target_headers: Column) -> DataFrame:
    """Add the ``positions`` of the ``target_headers`` array, looked up once per file."""
    positions = transform(
        target_headers, lambda header: array_position("headers", header).cast("int") - 1
    )
    return files.withColumn("positions", positions)


def cast_fields(
    records: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast the fields at ``positions`` to typed columns. Empty values and ``NA`` become null."""
    text_cols = [f"text{index}" for index in range(len(fields))]
    raw_exprs = (f"get(fields, positions[{index}])" for index in range(len(fields)))
    typed_cols = (
        (
            F.expr(_value(name))
            if field.type in ("string", "empty")
            else parse_as_type(name, field.type)
        )
        for name, field in zip(text_cols, fields)
    )
    return (
        records.selectExpr(
            *keep_cols,
            *(
                f"{_trim_field_sql(expr)} AS {name}"
                for expr, name in zip(raw_exprs, text_cols)
            ),
        )
        .select(*keep_cols, *typed_cols)
        .toDF(*keep_cols, *(field.name for field in fields))
    )


def infer_types(
    files: DataFrame, by: Sequence[str] = (), with_ragged: bool = False
) -> DataFrame:
    """Infer the narrowest type that fits all values of each ``header_text``.

    The types are ``empty``, ``bigint``, ``double``, ``date`` and ``string``. Ragged records are
    skipped unless ``with_ragged`` is set. For duplicate headers, only the first is used.
    """
    deduplicated_headers = transform(
        "headers",
        lambda header, index: when(array_position("headers", header) > index, header),
    )
    files = files.withColumn("headers", deduplicated_headers)
    cells = (
        split_records(files)
        .filter(lit(with_ragged) | ~col("ragged"))
        .selectExpr(*by, "headers", "posexplode(fields) AS (position, field)")
        .selectExpr(
            *by,
            "get(headers, position) AS header_text",
            f"{_trim_field_sql('field')} AS text",
        )
        .selectExpr(*by, "header_text", f"{_value('text')} AS value")
    )
    value = col("value")
    value_type = (
        when(value.isNull(), "empty")
        .when(parse_integer("value").isNotNull(), "bigint")
        .when(~value.contains("'") & read_number("value").isNotNull(), "double")
        .when(read_date("value").cast("string") == value, "date")
        .otherwise("string")
    )
    header_positions = files.selectExpr(
        *by, "posexplode(headers) AS (position, header_text)"
    )
    return (
        union_sources(
            cells.withColumn("kind", value_type).drop("value"),
            header_positions,
            fill_absent=True,
        )
        .groupBy(*by, "header_text", "kind")
        .agg(count("kind").alias("cells"), F.min("position").alias("position"))
        .filter(isnotnull("header_text"))
        .groupBy(*by, "header_text")
        .agg(
            F.expr("array_remove(collect_set(kind), 'empty') AS kinds"),
            F.expr("sum(if(kind = 'empty', 0, cells)) AS value_count"),
            F.expr("sum(if(kind = 'empty', cells, 0)) AS null_count"),
            F.min("position").alias("position"),
        )
        .withColumn(
            "inferred_type",
            when(size("kinds") <= 1, coalesce(get("kinds", 0), lit("empty")))
            .when(sort_array("kinds") == lit(["bigint", "double"]), "double")
            .otherwise("string"),
        )
        .drop("kinds")
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str | None = ",",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited files into a DataFrame with one typed column per header.

    With ``delimiter=None`` the delimiter is detected per file. ``types`` maps headers to SQL
    types; the remaining types are inferred from all values. Missing fields are null.
    """
    delimiter_expr = guess_delimiter() if delimiter is None else lit(delimiter)
    files = open_files(spark, path, delimiter_expr)
    inferred_types = collect_bounded(
        infer_types(files, with_ragged=True), MAX_COLUMNS, "headers"
    )
    fields = build_fields(inferred_types, types or {})
    if unknown_headers := sorted(set(types or ()) - {field.header for field in fields}):
        raise ValueError(f"No file at {path} has the headers {unknown_headers}.")
    headers = lit([field.header for field in fields]).cast("array<string>")
    return cast_fields(split_records(locate_fields(files, headers)), fields)


def build_fields(
    inferred_types: Sequence[Row], type_overrides: Mapping[str, str]
) -> list[Field]:
    """Build one field per :func:`infer_types` row, named by its header, applying type overrides."""
    return [
        Field(
            row.header_text,
            row.header_text,
            type_overrides.get(row.header_text, row.inferred_type),
        )
        for row in sorted(
            inferred_types, key=lambda row: (row.position, row.header_text)
        )
    ]
