"""Helpers for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from furrow.llm.tables import bind_to_session
from furrow.session import clone_session

# Tokenized text uses tens of times its raw size in memory, so tasks process it in small chunks.
CHUNK_BYTES = 2 * 2**20
# By default Spark sends batches of up to 64 MB and keeps several copies off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session with ``SMALL_BATCH_CONF``; derived DataFrames inherit it."""
    return bind_to_session(df, clone_session(df.sparkSession, SMALL_BATCH_CONF))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text`` each."""
    for batch in batches:
        release_memory()
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(lengths_to_offsets(text_sizes)[:-1] // CHUNK_BYTES)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Python workers are reused across tasks, so each allocator would otherwise stay at peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def flatten_list_array(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list array into a NumPy array, replacing null elements with 0."""
    return pc.list_flatten(list_array).fill_null(0).to_numpy()


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as base-128 varints, with one binary value per offset range."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 2**bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        pending_indices = np.flatnonzero(has_continuation)
        positions = positions[pending_indices] + 1
        values = values[pending_indices] >> 7
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into a flat integer array."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(encoded)], encoded), b""
    )[0]
    data = np.frombuffer(concatenated.as_buffer(), np.uint8)
    last_byte_positions = np.flatnonzero(data < 128)
    values = data[last_byte_positions].astype(np.int64)
    # Index -1 wraps around to the final byte, which never has its continuation bit set.
    pending_indices = np.flatnonzero(data[last_byte_positions - 1] > 127)
    positions = last_byte_positions[pending_indices] - 1
    while len(pending_indices):
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending_indices = pending_indices[remaining]
        positions = positions[remaining] - 1
    return values
