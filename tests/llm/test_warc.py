"""Test WARC round trips and hand-built archives. All pages and corrupt records are synthetic."""

import gzip
import random
import re
from itertools import cycle, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.warc import read_archives, resolve_revisits, write_archives
from furrow.llm.warc_format import (
    BLANK_LINE,
    format_record,
    encode_chunked,
    split_records,
    decode_chunked,
)
from furrow.workspace import create_small_df
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_same_rows, get_query_plan, collect_rows

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
EMBEDDED_WARC_TEXT = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\ny\nWARC/1."
)


def make_pages_df(spark, rows):
    pages = create_small_df(spark, rows, "page_id bigint, url string, html string")
    return pages.selectExpr("*", "1 AS digest", "2 AS text", "3 AS is_revisit")


def record(name, block, kind="response", **segment):
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    fields |= {
        f"WARC-Segment-{key.replace('_', '-')}": value for key, value in segment.items()
    }
    return format_record(fields, block) + BLANK_LINE


def make_segmented_records(name, block, total=None):
    continuation_kwargs = {"kind": "continuation", "Origin_ID": name}
    return [
        record(name, block[:20], Number=1),
        record(f"{name}-2", block[20:52], Number=2, **continuation_kwargs),
        record(
            f"{name}-3",
            block[52:],
            Number=3,
            Total_Length=total or len(block),
            **continuation_kwargs,
        ),
    ]


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert decode_chunked(encode_chunked(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"2;name=x\r\nab\r\nA \r\n0123\r\n6789\r\n0\r\nTrailer: y\r\n\r\n",
            b"ab0123\r\n6789",
        ),
        (b"5\r\nab\r\n0\r\n\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"-2\r\nab\r\n0\r\n\r\n", None),
        (b"f" * 40 + b"\r\nab\r\n", None),
    ],
)
def test_decode_chunked_handles_extensions_trailers_and_malformed_input(body, payload):
    assert decode_chunked(body) == payload


@pytest.mark.parametrize(
    "segment_bytes, long_text",
    [(61, LONG_TEXT[:9000]), (16_384, LONG_TEXT)],
    ids=["tiny", "usual"],
)
def test_round_trip(spark, tmp_path, segment_bytes, long_text):
    duplicate_html = "é" * 50
    originals = [
        (1, None),
        (2, ""),
        (3, "x" * 99),
        (4, "x" * 99),
        (5, EMBEDDED_WARC_TEXT),
    ]
    originals += [
        (6, "\ufeff\x00😀\r\n\r\n"),
        (-7, long_text),
        (8, duplicate_html),
        (8, duplicate_html),
    ]
    duplicates = [(9, duplicate_html), (9, duplicate_html), (None, duplicate_html)]
    rows = [
        (page_id, "http://a.example/ö\r\nx: y", html)
        for page_id, html in originals + duplicates
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_pages_df(spark, rows),
        archive_dir,
        segment_bytes=segment_bytes,
        chunk_bytes=997,
    )

    expected = [
        {
            "page_id": page_id,
            "url": "http://a.example/%C3%B6%0D%0Ax:%20y",
            "record_type": "revisit" if (page_id, html) in duplicates else "response",
            "refers_to": 8 if (page_id, html) in duplicates else None,
            "payload": (html or "").encode(),
            "problem": None,
        }
        for page_id, _, html in rows
    ]
    assert_same_rows(
        resolve_revisits(read_archives(spark, archive_dir)).select(*expected[0]),
        expected,
    )


def test_output_files_are_concatenated_warc_records(spark, tmp_path):
    write_archives(
        make_pages_df(spark, [(1, None, "x" * 40_000)]).coalesce(1),
        str(tmp_path / "out"),
    )
    remaining = gzip.decompress(next((tmp_path / "out").glob("part-*")).read_bytes())
    record_types = []
    while remaining:
        header, remaining = remaining.split(BLANK_LINE, 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        record_types += re.findall(rb"\AWARC/1.1\r\nWARC-Type: (\w+)", header)
        assert remaining[length : length + 4] == BLANK_LINE
        remaining = remaining[length + 4 :]
    assert record_types == [b"response", b"continuation", b"continuation"]


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    payload = bytes(range(256))
    message = CHUNKED_RESPONSE_HEADER + encode_chunked(payload, 100)
    first, second, third = make_segmented_records("scattered", message)
    records = [third, second, record("whole", b"HTTP/1.0 200 OK\r\n\r\n\xff\n")]
    records += [
        *make_segmented_records("gap", message)[::2],
        *make_segmented_records("headless", message)[1:],
    ]
    records += [
        *make_segmented_records("endless", message)[:2],
        *make_segmented_records("short", message, total=9),
    ]
    records += [
        *make_segmented_records("misframed", message[:-9]),
        record("bodiless", b"HTTP/1.1 200 OK"),
    ]
    records += [
        b"WARC/1.0\r\nWARC-Record-ID: unsized\r\n\r\n",
        record("cut", message)[:-50],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second) + gzip.compress(first))
    (tmp_path / "empty.warc").touch()

    actual = collect_rows(read_archives(spark, str(tmp_path)))
    assert sorted(
        (row["record_id"], row["problem"] or row["payload"]) for row in actual
    ) == [
        ("bodiless", "bad_http"),
        ("cut", "truncated"),
        ("endless", "missing_segment"),
        ("gap", "missing_segment"),
        ("headless", "missing_segment"),
        ("misframed", "bad_http"),
        ("scattered", payload),
        ("short", "wrong_total_length"),
        ("unsized", "malformed"),
        ("whole", b"\xff\n"),
    ]
    assert all((row["payload"] is None) == bool(row["problem"]) for row in actual)


def test_reads_uncompressed_archive_with_small_split_size(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    payloads = {f"r{n}": b"%d" % n * n for n in range(1, 90)} | {
        "q": EMBEDDED_WARC_TEXT.encode() * 999
    }
    blocks = {
        name: CHUNKED_RESPONSE_HEADER + encode_chunked(payload, 500)
        for name, payload in payloads.items()
    }
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, blocks, blocks.values())))
    actual = read_archives(spark, str(tmp_path)).select("record_id", "payload")
    expected = [
        {"record_id": name, "payload": payload} for name, payload in payloads.items()
    ]
    assert_same_rows(actual, expected)


def test_truncated_record_does_not_affect_subsequent_records(spark, tmp_path):
    valid_records = b"".join(
        record(f"r{n}", CHUNKED_RESPONSE_HEADER + encode_chunked(b"%d" % n, 9))
        for n in range(100)
    )
    (tmp_path / "a.warc").write_bytes(
        record("cut", b"x" * 9_000)[:-8_000] + valid_records
    )
    records = read_archives(spark, str(tmp_path))
    actual = {
        row["record_id"]: row["problem"] or row["payload"]
        for row in collect_rows(records)
    }
    assert actual == {"cut": "truncated"} | {f"r{n}": b"%d" % n for n in range(100)}
    assert "Text" not in get_query_plan(records)


@given(st.integers(10, 120), st.integers(1, 40))
def test_split_records_handles_any_truncation_offset_and_chunk_size(
    truncate_at, chunk_size
):
    data = (
        record("a", b"1")
        + record("cut", b"x" * 999)[:truncate_at]
        + record("b", b"2")
        + b"junk"
    )
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    actual = [problem or block for _, block, problem in split_records(chunks)]
    assert actual == [b"1", "truncated", b"2", "malformed"]


def test_shuffled_segments_match_reference_reassembly(spark, tmp_path):
    rng, segments, sizes = random.Random(5), [], {}
    for name in map(str, range(60)):
        blocks = [rng.randbytes(rng.randrange(40)) for _ in range(rng.randint(2, 14))]
        sizes[name] = len(blocks), sum(map(len, blocks))
        for number, block in enumerate(blocks, 1):
            segments += [(name, number, block)] * rng.choice([1] * 20 + [0, 2])
    rng.shuffle(segments)
    for filename, (name, number, block) in zip(cycle("abc"), segments):
        fields = {"WARC-Record-ID" if number == 1 else "WARC-Segment-Origin-ID": name}
        fields["WARC-Segment-Number"] = number
        fields["WARC-Segment-Total-Length"] = (
            sizes[name][1] if number == sizes[name][0] else None
        )
        with open(tmp_path / filename, "ab") as archive:
            archive.write(format_record(fields, block) + BLANK_LINE)

    expected = {}
    for name, record_segments in groupby(
        sorted(set(segments)), lambda segment: segment[0]
    ):
        blocks = [block for *_, block in record_segments]
        expected[name] = (
            b"".join(blocks) if len(blocks) == sizes[name][0] else "missing_segment"
        )
    actual = collect_rows(read_archives(spark, str(tmp_path)))
    assert {
        row["record_id"]: row["problem"] or row["payload"] for row in actual
    } == expected


def test_empty_input(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()
