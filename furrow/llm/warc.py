"""Write web pages as WARC archives, and read archives back with segmented records reassembled.

I/O uses Spark's built-in text source and sink, which pass bytes through unchanged. As a result, any
file system works, task retries leave no partial files, and archives of any size are streamed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.functions.values import quoted
from furrow.llm.batches import CHUNK_BYTES, SMALL_BATCH_CONF, iter_chunks
from furrow.llm.tables import bind_to_session, store
from furrow.llm.warc_format import (
    BLANK_LINE,
    format_record,
    encode_chunked,
    extract_http_payload,
    split_records,
    parse_int64,
)
from furrow.session import clone_session

# The delimiter can also occur inside a payload. True record boundaries can only be found by
# following Content-Length from the start of the file, so Spark must not split a file across tasks.
_RECORD_DELIMITER = b"\nWARC/1."
_WHOLE_FILE_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Standard WARC profile for revisit records that duplicate an earlier payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_RECORD_METADATA_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "url": pa.string(),
    "page_id": pa.int64(),
    "declared_digest": pa.string(),
}
_RECORD_SCHEMA = pa.schema(
    {
        **_RECORD_METADATA_FIELDS,
        "is_http": pa.bool_(),
        "origin_id": pa.string(),
        "segment": pa.int64(),
        "total_length": pa.int64(),
        "problem": pa.string(),
        "payload": pa.binary(),
        "content": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` to gzipped WARC files in a new directory.

    The payload is the UTF-8 HTML in chunks of ``chunk_bytes``; null HTML is written as empty. A
    block longer than ``segment_bytes`` is split into continuation records. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: rows with the smallest id become responses and the
    rest revisits, with null ids ordered last. URLs are percent-encoded where a header requires it,
    and a null URL is written as ``about:blank``. Duplicate rows each get a record; other columns
    are ignored. Pages are never truncated, and empty input gives an archive with no records.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("Segments and chunks need one byte at least.")
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha2(payload, 256).alias("digest")
    captures = pages.select("page_id", "url", payload.alias("text"), digest)
    duplicates = (
        captures.where(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with_first_id = captures.join(
        store(duplicates, "payloads").join_side(112), "digest", "left"
    )
    is_revisit = expr("first_id IS NOT NULL AND NOT page_id <=> first_id AS is_revisit")
    record_writer = _RecordWriter(
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", segment_bytes, chunk_bytes
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            records = [
                record
                for page in chunk.to_pylist()
                for record in record_writer.records(**page)
            ]
            yield pa.record_batch({"record": records})

    records = with_first_id.select(*captures.columns, is_revisit).mapInArrow(
        serialize_pages, "record binary"
    )
    df_writer = records.select(col("record").cast("string")).write
    df_writer.option("zlib.compress.level", "BEST_SPEED").text(
        output_dir, "gzip", BLANK_LINE.decode()
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into one row per logical record.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, ``declared_digest``,
    ``n_segments``, ``payload`` and ``problem``. For HTTP records the payload is the body with
    transfer encoding removed; for other records it is the block. Segments may be spread across
    files in any order, and duplicate segments are counted once.

    A corrupt record is kept with a null payload and ``problem`` set to ``malformed``,
    ``truncated``, ``missing_segment``, ``wrong_total_length`` or ``bad_http``. Subsequent records
    are read normally. Each file is streamed once, by a single task. A logical record is held in one
    value, which limits it to 2 GB. A directory with no records gives an empty result.
    """
    scanned = _scan(
        clone_session(spark, _WHOLE_FILE_READ_CONF | SMALL_BATCH_CONF), path
    )
    records = bind_to_session(store(scanned, "records").rows, spark)
    unsegmented = records.where("origin_id IS NULL").selectExpr(
        *_RECORD_METADATA_FIELDS, "1 AS n_segments", "payload", "problem"
    )
    return unsegmented.unionByName(
        reassemble_segments(records.where("origin_id IS NOT NULL"))
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate the segments of each ``origin_id`` in order, then validate and decode them."""
    valid_segment = when(isnull("problem"), struct("segment", "content"))
    first_metadata = when(
        col("segment") == 1, struct(*_RECORD_METADATA_FIELDS, "is_http")
    )
    grouped = segments.groupBy("origin_id").agg(
        sort_array(collect_set(valid_segment)).alias("pieces"),
        F.max(first_metadata).alias("first"),
        F.max("total_length").alias("total_length"),
    )
    unique_segments = array_distinct("pieces")
    block = array_join(unique_segments["content"].cast("array<string>"), "").cast(
        "binary"
    )
    is_contiguous = unique_segments["segment"] == sequence(
        lit(1).cast("bigint"), size(unique_segments)
    )
    is_complete = is_contiguous & isnotnull("total_length")
    problem = when(~is_complete, "missing_segment").when(
        length("block") != col("total_length"), "wrong_total_length"
    )
    assembled = grouped.withColumn("block", block).withColumn("problem", problem)

    @arrow_udf("binary")
    def decode_payloads(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [extract_http_payload(block.as_py() or b"") for block in blocks],
            pa.binary(),
        )

    payload = when(col("first.is_http"), decode_payloads("block")).otherwise(
        col("block")
    )
    return assembled.withColumn("payload", when(isnull("problem"), payload)).select(
        col("origin_id").alias("record_id"),
        *(f"first.{name}" for name in _RECORD_METADATA_FIELDS if name != "record_id"),
        size(unique_segments).alias("n_segments"),
        "payload",
        coalesce("problem", when(isnull("payload"), "bad_http")).alias("problem"),
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the valid response with the same ``declared_digest``.

    Adds ``refers_to``, that response's ``page_id`` (the smallest, if several match). For an
    unmatched revisit, ``refers_to`` and ``columns`` are null. ``records`` is read twice.
    """
    columns = list(columns)
    responses = records.where("record_type = 'response' AND problem IS NULL")
    content = struct("page_id", *map(quoted, columns))
    originals = (
        responses.where("declared_digest IS NOT NULL")
        .groupBy("declared_digest")
        .agg(min_by(content, struct(isnull("page_id"), "page_id")).alias("content"))
    )
    is_revisit = col("own.record_type") == "revisit"
    join_condition = is_revisit & expr(
        "own.declared_digest <=> original.declared_digest"
    )

    def resolve_column(name: str) -> Column:
        current = col(f"own.{quoted(name)}")
        original = col("original.content")
        resolved = (
            when(is_revisit, original[name]).otherwise(current)
            if name in columns
            else current
        )
        return resolved.alias(name)

    joined = records.alias("own").join(
        originals.alias("original"), join_condition, "left"
    )
    refers_to = col("original.content.page_id").alias("refers_to")
    return joined.select(
        *(resolve_column(c) for c in records.columns if c != "refers_to"), refers_to
    )


@dataclass(frozen=True)
class _RecordWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def records(
        self,
        page_id: int | None,
        url: str | None,
        text: bytes,
        digest: str,
        is_revisit: bool,
    ) -> Iterator[bytes]:
        """Yield the serialized record for one page, split into segments if needed."""
        capture_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        }
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _new_record_id(),
            **capture_fields,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        block = (
            _HTTP_RESPONSE_HEADER
            if is_revisit
            else _HTTP_RESPONSE_HEADER + encode_chunked(text, self.chunk_bytes)
        )
        if len(block) <= self.segment_bytes:
            yield format_record(fields, block)
            return

        origin_id = fields["WARC-Record-ID"]
        for segment_number, start in enumerate(
            range(0, len(block), self.segment_bytes), 1
        ):
            end = start + self.segment_bytes
            fields["WARC-Segment-Number"] = segment_number
            fields["WARC-Segment-Total-Length"] = (
                len(block) if end >= len(block) else None
            )
            yield format_record(fields, block[start:end])
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _new_record_id(),
                **capture_fields,
                "WARC-Segment-Origin-ID": origin_id,
            }


def _new_record_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Parse WARC files into unsegmented records with ``payload`` and segments with ``content``."""
    raw_text = spark.read.text(
        path, lineSep=_RECORD_DELIMITER.decode(), recursiveFileLookup=True
    )
    fragments = raw_text.selectExpr("_metadata.file_path", "binary(value) AS text")

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches)
            for row in zip(*chunk.to_pydict().values())
        )
        parsed_rows, buffered_bytes = [], 0
        for _, file_rows in groupby(rows, itemgetter(0)):
            byte_stream = (
                _RECORD_DELIMITER + data if i else data
                for i, (_, data) in enumerate(file_rows)
            )
            for fields, block, problem in split_records(byte_stream):
                parsed_rows.append(_row(fields, block, problem))
                buffered_bytes += len(block) + 1_000
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(parsed_rows, _RECORD_SCHEMA)
                    parsed_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(parsed_rows, _RECORD_SCHEMA)

    return fragments.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))


def _origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of a segmented record's first segment, or None if it is not segmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id") or None


def _row(fields: dict[str, str], block: bytes, problem: str | None) -> dict:
    origin_id = _origin_id(fields)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    content = None if problem else block
    if content and is_http and origin_id is None:
        content = extract_http_payload(content)
        problem = "bad_http" if content is None else None
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get("page-id")),
        "declared_digest": fields.get("warc-payload-digest"),
        "is_http": is_http,
        "origin_id": origin_id,
        "segment": parse_int64(fields.get("warc-segment-number")),
        "total_length": parse_int64(fields.get("warc-segment-total-length")),
        "problem": problem,
        "payload" if origin_id is None else "content": content,
    }
