"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_END = re.compile(BLANK_LINE)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record without its trailing blank line, omitting fields that are None."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block


def split_records(
    chunks: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(fields, block, problem)`` for each record in a stream of chunks of any size.

    A record must end with a blank line at the offset given by its Content-Length. Otherwise it is
    marked ``truncated`` and parsing resumes right after its header, so no later record is skipped.
    """
    buffer, problem = bytearray(), None

    def read_more() -> bool:
        buffer.extend((chunk := next(chunks, None)) or b"")
        return chunk is not None

    def find(pattern: re.Pattern, start: int = 0) -> int:
        while not (match := pattern.search(buffer, start)):
            start = max(len(buffer) - len(pattern.pattern), 0)
            if not read_more():
                return len(buffer)
        return match.start()

    while True:
        start = find(_VERSION_LINE)
        if buffer[:start].strip() and not problem:
            yield {}, b"", "malformed"
        del buffer[:start]
        if not buffer:
            return
        header = bytes(buffer[: find(_HEADER_END)])
        next_start = _find_next_header(header)
        body_start = len(header) + len(BLANK_LINE)
        fields = parse_fields(header[:next_start])
        length = parse_int64(fields.get("content-length"))
        if next_start or length is None or length < 0:
            problem = "truncated" if next_start else "malformed"
        else:
            end = body_start + length
            while len(buffer) < end + len(BLANK_LINE) and read_more():
                pass
            is_terminated = len(buffer) >= end and BLANK_LINE.startswith(
                buffer[end : end + len(BLANK_LINE)]
            )
            problem = None if is_terminated else "truncated"
        yield fields, b"" if problem else bytes(buffer[body_start:end]), problem
        del buffer[: next_start or (body_start if problem else end)]


def _find_next_header(header: bytes) -> int | None:
    """Return the offset of the next record inside a truncated header, or None if there is none."""
    for match in _VERSION_LINE.finditer(header, 1):
        if {"warc-type", "warc-record-id"} <= parse_fields(
            header[match.start() :]
        ).keys():
            return match.start()
    return None


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    _, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a 64-bit integer, or return None if it is invalid."""
    digits = (value or "").removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) < 20
    return int(value) if is_number and -(2**63) <= int(value) < 2**63 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to the payload."""
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        end = start + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[start:end])
        offset = end + len(CRLF)
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with chunked encoding removed, or None if it is malformed."""
    header, separator, body = message.partition(BLANK_LINE)
    if not separator:
        return None
    is_chunked = (
        parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    # Revisit records store only the response header, so the body may be empty.
    return decode_chunked(body) if is_chunked and body else body
