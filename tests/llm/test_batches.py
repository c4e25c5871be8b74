"""Tests that texts reach Python workers in small Arrow batches, regardless of session config."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.batches import (
    CHUNK_BYTES,
    with_small_batches,
    encode_varints,
    decode_varints,
)
from tests.support import get_query_plan


def get_batch_bytes(df):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    return [
        row.bytes for row in df.mapInArrow(measure_batches, "bytes bigint").collect()
    ]


def test_limits_batch_size_without_modifying_caller_session(spark):
    texts_df = spark.range(1_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    batch_sizes = get_batch_bytes(with_small_batches(texts_df))
    assert max(batch_sizes) < 1.1 * CHUNK_BYTES and sum(batch_sizes) >= 10**7
    assert max(get_batch_bytes(texts_df)) >= 10**7


def test_preserves_rows_query_plan_and_other_config(odd_documents, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    result_df = with_small_batches(odd_documents)
    assert (
        result_df.schema == odd_documents.schema
        and result_df.collect() == odd_documents.collect()
    )
    assert "Union" not in get_query_plan(result_df)
    assert result_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1)))
def test_varints_round_trip_from_any_offset(numbers):
    offset = len(numbers) // 3
    encoded = encode_varints(
        np.array(numbers, np.int64), np.array([0, offset, offset, len(numbers)])
    )
    assert decode_varints(encoded).tolist() == numbers
    assert decode_varints(encoded[1:]).tolist() == numbers[offset:]
