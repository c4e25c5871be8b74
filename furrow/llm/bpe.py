"""Byte-level BPE tokenization from a ranks file, backed by sentencepiece.

Byte-level BPE always merges the adjacent pair that forms the lowest-ranked token, while
sentencepiece's BPE merges the pair that forms the highest-scoring piece. A model whose pieces are
the tokens, with one placeholder character per byte and the negated rank as score, therefore yields
the same ids. It is serialized directly from the vocabulary, with no normalization or training.

Pre-tokenization uses the ``regex`` package, which may support a newer Unicode version than
tiktoken. To match tiktoken's ids, letters and numbers it does not support are split as unassigned.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from furrow.llm.batches import (
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    release_memory,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-task cache limits: the number of pre-tokens, and the length of each in characters.
CACHED_PRETOKENS, CACHED_LENGTH = 300_000, 40

# Byte b maps to the character U+0100 + b; none of these is special to sentencepiece.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
# U+FFFF is permanently unassigned, and Unicode has no letters or numbers beyond the fourth plane.
_UNASSIGNED, _END_OF_LETTERS = "\uffff", 0x40000


class Vocabulary(NamedTuple):
    """A mapping of tokens to ranks (their token ids), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
        ) as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of every row, without special tokens.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column. Null text is
    treated as empty and yields no ids. Duplicate rows and null ids are encoded like any other row,
    and columns other than ``doc_id`` and ``text`` are ignored. The vocabulary is broadcast, so
    executors do not need the ranks file. Texts are never truncated, and empty input gives no rows.
    """
    if any(bytes([byte]) not in vocabulary.ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    encoder_args = (
        vocabulary,
        serialize_model(vocabulary),
        _get_unsupported_characters(),
    )
    broadcast_args = docs.sparkSession.sparkContext.broadcast(encoder_args)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoding_table = _Encoder(
            *broadcast_args.value
        ), _build_decoding_table(broadcast_args.value[0])
        for chunk in iter_chunks(batches):
            texts = chunk["text"].fill_null("").to_pylist()
            ids = to_list_array([encoder.encode(text) for text in texts], np.int32)
            encoded = pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", _decode_token_ids(ids, decoding_table))
                if round_trip
                else encoded
            )
        del encoder
        release_memory()

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_chunks, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``, which may not be valid UTF-8.

    The result is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    broadcast_table = encoded.sparkSession.sparkContext.broadcast(
        _build_decoding_table(vocabulary)
    )

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, broadcast_table.value)

    return encoded.select("doc_id", decode_ids("ids").alias("decoded"))


def serialize_model(vocabulary: Vocabulary) -> bytes:
    """Serialize a sentencepiece model with one piece per token, in order, plus an unused ``<unk>``.

    The numeric literals are field numbers and enum values of sentencepiece's ``ModelProto``.
    """
    pieces = [
        _encode_protobuf_field(1, _token_to_piece(token).encode())
        + _encode_protobuf_field(2, float(-rank))
        for token, rank in vocabulary.ranks.items()
    ]
    unknown_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    model_type_bpe = _encode_protobuf_field(3, 2)
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    piece_fields = b"".join(
        _encode_protobuf_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        piece_fields
        + _encode_protobuf_field(2, model_type_bpe)
        + _encode_protobuf_field(3, normalizer_spec)
    )


@cache
def _get_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers that ``regex`` recognizes but tiktoken does not."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = regex.findall(
        pattern, "".join(map(chr, range(_END_OF_LETTERS))), concurrent=False
    )
    # A tiktoken encoding drops any text that its pattern does not match, so it acts as a filter.
    char_filter = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(regex_chars).difference(
        bytes(char_filter.encode_ordinary("".join(regex_chars))).decode()
    )


class _UnsupportedCharacterError(Exception):
    """A pre-token contains a character unsupported by tiktoken, so the text must be split again."""


class _Encoder(dict):
    """BPE encoder that caches packed token ids by pre-token and computes them on a cache miss."""

    def __init__(
        self, vocabulary: Vocabulary, model: bytes, unsupported_chars: frozenset[str]
    ):
        super().__init__()
        self.recent = unsupported_chars
        self.as_unassigned = dict.fromkeys(map(ord, unsupported_chars), _UNASSIGNED)
        self.ranks = vocabulary.ranks
        self.rank_of_piece = list(vocabulary.ranks.values())
        self.splitter = regex.compile(vocabulary.pattern)
        self.processor = SentencePieceProcessor(model_proto=model)

    def encode(self, text: str) -> np.ndarray:
        if self.splitter.groups:
            pretokens = [match[0] for match in self.splitter.finditer(text)]
        else:
            pretokens = self.splitter.findall(text, concurrent=False)
        try:
            packed_ids = b"".join(map(self.__getitem__, pretokens))
        except _UnsupportedCharacterError:
            matches = self.splitter.finditer(text.translate(self.as_unassigned))
            pretokens = (text[match.start() : match.end()] for match in matches)
            packed_ids = b"".join(
                self.get(pretoken) or self._ids(pretoken) for pretoken in pretokens
            )
        return np.frombuffer(packed_ids, np.int32)

    def __missing__(self, pretoken: str) -> bytes:
        # Pre-tokens with unsupported characters are never cached, so checking on a miss is enough.
        if not self.recent.isdisjoint(pretoken):
            raise _UnsupportedCharacterError
        packed_ids = self._ids(pretoken)
        if len(self) >= CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= CACHED_LENGTH:
            self[pretoken] = packed_ids
        return packed_ids

    def _ids(self, pretoken: str) -> bytes:
        pretoken_bytes = pretoken.encode()
        if pretoken_bytes in self.ranks:
            # A pre-token in the vocabulary is encoded as one token, even if no merges produce it.
            ids = [self.ranks[pretoken_bytes]]
        else:
            ids = [
                self.rank_of_piece[piece_id]
                for piece_id in self.processor.encode(_token_to_piece(pretoken_bytes))
            ]
        return struct.pack(f"{len(ids)}i", *ids)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _build_decoding_table(vocabulary: Vocabulary) -> pa.Array:
    """Return an array of tokens indexed by id, with nulls for unused ids."""
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode_token_ids(ids: pa.Array, decoding_table: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(decoding_table))
    )
    tokens = decoding_table.take(pc.if_else(in_range, flat_ids, None))
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
