"""Count n-grams across a corpus and join the totals back to the documents that contain them.

A corpus has about as many n-grams as words, so one row per n-gram would shuffle many times the
size of the text. Instead, documents are shuffled in compressed chunks, and each chunk's distinct
keys are shuffled as packed arrays, one per key range:

1. Each chunk pre-aggregates its own keys, so even a hot key is emitted only once per chunk.
2. Each key range makes two passes over its arrays: one to sum the counts, and one to look up the
   totals for each array's keys. Keys are shuffled once, and no table of totals is stored or copied.
3. The lookup results are cogrouped with their chunk, giving it the total for each of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from furrow.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    encode_varints,
    release_memory,
    find_run_starts,
    decode_varints,
)
from furrow.llm.tables import MaterializedTable, store, materialize_at
from furrow.workspace import scratch_path, scratch_scope

KEYS_PER_RANGE = 500_000

CHUNK_ROW_SCHEMA = "documents binary, gaps binary, counts binary, n_keys bigint"

# Maps a chunk of documents to the payload needed for finalization and the chunk's key counts.
CountFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, "Tally"]]
# Maps a chunk's payload to results, given one row of totals per key, in key order.
FinalizeFn = Callable[[pa.RecordBatch, np.ndarray], pa.Table]


class Tally(NamedTuple):
    """Distinct keys in ascending order, with one row of counts per key."""

    keys: np.ndarray
    counts: np.ndarray


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Tally:
    """Sum the rows of ``counts`` that have the same key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    bounds = np.append(starts, len(keys))
    sums = [np.diff(lengths_to_offsets(column[order])[bounds]) for column in counts.T]
    return Tally(keys[order[starts]], np.column_stack(sums))


def map_with_totals(
    docs: DataFrame,
    count_fn: CountFn,
    finalize_fn: FinalizeFn,
    schema: str,
    key_bits: int,
) -> MaterializedTable:
    """Sum single-column counts across ``docs`` and materialize the output of ``finalize_fn``."""
    result_path = scratch_path(docs.sparkSession, "counted")
    with scratch_scope(docs.sparkSession):
        chunks = store(with_chunk_ids(count_chunks(docs, count_fn)), "chunks")
        return materialize_at(
            finalize_with_totals(chunks, finalize_fn, schema, key_bits), result_path
        )


def count_chunks(docs: DataFrame, count_fn: CountFn) -> DataFrame:
    """Count the keys in each chunk of ``docs``; return one :func:`serialize_chunk` row for each."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (serialize_chunk(*count_fn(chunk)) for chunk in iter_chunks(batches))

    return docs.mapInArrow(count_partition, CHUNK_ROW_SCHEMA)


def serialize_chunk(payload: pa.RecordBatch, key_counts: Tally) -> pa.RecordBatch:
    """Compress a chunk's payload and key counts into a single row of ``CHUNK_ROW_SCHEMA``."""
    key_deltas = pa.record_batch({"gap": np.diff(key_counts.keys, prepend=0)})
    counts = pa.record_batch({"count": key_counts.counts.ravel().astype(np.int32)})
    serialized = [[_serialize_batch(batch)] for batch in (payload, key_deltas, counts)]
    return pa.record_batch(
        [*serialized, [len(key_deltas)]], ["documents", "gaps", "counts", "n_keys"]
    )


def with_chunk_ids(chunk_rows: DataFrame) -> DataFrame:
    """Add a unique ``chunk`` id to each row. The ids are stable only once materialized."""
    return chunk_rows.withColumn("chunk", monotonically_increasing_id())


def finalize_with_totals(
    chunks: MaterializedTable,
    finalize_fn: FinalizeFn,
    schema: str,
    key_bits: int,
    columns: int = 1,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Apply ``finalize_fn`` to each chunk from :func:`with_chunk_ids` and the totals of its keys.

    Keys must be uniformly distributed below ``2 ** key_bits``, with ``columns`` counts each.
    ``extra`` holds additional chunk rows that contribute to the totals but produce no output.
    """
    range_width = 2**key_bits // (chunks.total("n_keys") // KEYS_PER_RANGE + 1) + 1
    all_chunks = chunks.rows if extra is None else chunks.rows.unionByName(extra, True)
    totals = store(
        _lookup_totals(_split_by_key_range(all_chunks, range_width), columns), "answers"
    ).rows

    def finalize_chunk(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        counts = decode_varints(
            chunk_totals.sort_by("key_range")["counts"].combine_chunks()
        )
        result = finalize_fn(
            _deserialize_batch(chunk["documents"][0]), counts.reshape(-1, columns)
        )
        release_memory()
        return result

    grouped_payloads = chunks.rows.select("chunk", "documents").groupBy("chunk")
    return grouped_payloads.cogroup(totals.groupBy("chunk")).applyInArrow(
        finalize_chunk, schema
    )


def _split_by_key_range(chunks: DataFrame, range_width: int) -> DataFrame:
    """Return one row per chunk and key range. ``gaps`` delta-encodes keys from the range start."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, serialized_deltas, serialized_counts in zip(*batch.columns):
                key_deltas = np.array(_deserialize_batch(serialized_deltas)["gap"])
                counts = _deserialize_batch(serialized_counts)["count"].to_numpy()
                keys = np.cumsum(key_deltas)
                starts = find_run_starts(keys // range_width)
                range_ids, key_deltas[starts] = np.divmod(keys[starts], range_width)
                offsets = np.append(starts, len(keys))
                arrays = {
                    "chunk": pa.repeat(chunk_id, len(starts)),
                    "key_range": range_ids,
                    "n_keys": np.diff(offsets),
                    "gaps": encode_varints(key_deltas, offsets),
                    "counts": encode_varints(
                        counts, offsets * len(counts) // len(keys)
                    ),
                }
                yield pa.record_batch(arrays)
            release_memory()

    schema = "chunk bigint, key_range bigint, n_keys bigint, gaps binary, counts binary"
    return (
        chunks.filter("n_keys > 0")
        .select("chunk", "gaps", "counts")
        .mapInArrow(split_chunks, schema)
    )


def _lookup_totals(partial_counts: DataFrame, columns: int) -> DataFrame:
    def iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(
                2 * batch["key_range"].to_numpy() + batch["asks"].to_numpy()
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def aggregate_and_lookup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(iter_runs(batches), lambda run: run["key_range"][0]):
            totals = Tally(np.empty(0, np.int64), np.empty((0, columns), np.int64))
            for run in runs:
                offsets = lengths_to_offsets(run["n_keys"])
                prefix_sums = lengths_to_offsets(decode_varints(run["gaps"]))
                keys = prefix_sums[1:] - np.repeat(
                    prefix_sums[offsets[:-1]], run["n_keys"]
                )
                if run["asks"][0].as_py():
                    counts = totals.counts.take(
                        np.searchsorted(totals.keys, keys), axis=0
                    ).ravel()
                    encoded_counts = encode_varints(counts, offsets * columns)
                    yield run.select(["chunk", "key_range"]).append_column(
                        "counts", encoded_counts
                    )
                else:
                    run_counts = keys, decode_varints(run["counts"]).reshape(
                        -1, columns
                    )
                    totals = sum_by_key(*map(np.concatenate, zip(totals, run_counts)))
            release_memory()

    # Duplicate the rows, one copy per pass, after the shuffle, where Spark's sort can spill them.
    duplicated = partial_counts.repartition("key_range").selectExpr(
        "chunk",
        "key_range",
        "n_keys",
        "gaps",
        "stack(2, 0, counts, 1, NULL) AS (asks, counts)",
    )
    sorted_df = duplicated.filter("asks = 0 OR chunk IS NOT NULL").sortWithinPartitions(
        "key_range", "asks"
    )
    return sorted_df.mapInArrow(
        aggregate_and_lookup, "chunk bigint, key_range bigint, counts binary"
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_py(), options=options).read_next_batch()
