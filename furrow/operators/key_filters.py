"""Runtime filters that drop rows with no join match at the scan, before any shuffle.

A filter may have false positives but never false negatives, so it does not change the result. Spark
injects such filters itself only for a plain column of a join side that it knows to be tiny, not for
keys that are computed or selected by a filter on a large table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    xxhash64,
)

# Maps a key column to a predicate. The key must have the type that the filter was built from.
KeyFilter = Callable[[Column], Column]

MAX_LISTED_KEYS = 200
# 16 MB: ample for 8 million keys. The false positive rate reaches about 50% at 60 million.
MAX_BLOOM_WORDS = 2**21
BITS_SET_PER_KEY, KEYS_PER_WORD = 4, 4


def any_key(key: Column) -> Column:
    """Accept every key (a no-op filter)."""
    return lit(True)


def collect_keys_if_small(keys: DataFrame) -> list | None:
    """Collect a single-column table's distinct values, or return None above ``MAX_LISTED_KEYS``."""
    rows = keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()
    return [key for (key,) in rows] if len(rows) <= MAX_LISTED_KEYS else None


def list_filter(values: list) -> KeyFilter:
    """Build an exact IN-list filter, which enables bucket pruning and Parquet row group skipping."""
    non_null_values = [value for value in values if value is not None]
    return lambda key: key.isin(non_null_values) | (key.isNull() & lit(None in values))


def exclusion_filter(values: list) -> KeyFilter:
    """Build the negation of :func:`list_filter` for non-null keys."""
    # NOT IN is pushed down to Parquet only for lists of at most ten values.
    chunks = [values[start : start + 10] for start in range(0, len(values), 10)]
    return lambda key: reduce(and_, (~key.isin(chunk) for chunk in chunks), lit(True))


def build_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a filter from a single-column table: an IN-list if small enough, else a Bloom filter."""
    values = collect_keys_if_small(keys)
    return bloom_filter(keys) if values is None else list_filter(values)


def bloom_filter(keys: DataFrame) -> KeyFilter:
    """Build a blocked Bloom filter from a single-column table, with about 0.5% false positives.

    All bits of a key lie in one word, so a lookup takes one memory access (Putze, Sanders and
    Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is built at its
    maximum size and then folded down to fit its keys, which avoids counting them first. If it is
    too saturated to be worth applying, :func:`any_key` is returned instead.
    """
    word_index, mask = _bloom_word_and_mask(keys[0], MAX_BLOOM_WORDS)
    nonzero_words = keys.groupBy(word_index.alias("word")).agg(bit_or(mask)).toArrow()
    word_indices, word_values = (column.to_numpy() for column in nonzero_words.columns)
    required_words = _count_set_bits(word_values) // BITS_SET_PER_KEY // KEYS_PER_WORD
    words = np.zeros(min(2 ** required_words.bit_length(), MAX_BLOOM_WORDS), np.int64)
    np.bitwise_or.at(words, word_indices % len(words), word_values)
    if (_count_set_bits(words) / (64 * len(words))) ** BITS_SET_PER_KEY > 0.5:
        return any_key

    filter_table = pa.table(
        {"bloom_filter": pa.ListArray.from_arrays([0, len(words)], words)}
    )
    filter_df = keys.sparkSession.createDataFrame(filter_table)

    def might_contain(key: Column) -> Column:
        word_index, mask = _bloom_word_and_mask(key, len(words))
        return bitwise_not(filter_df.scalar()[word_index]).bitwiseAND(mask) == 0

    return might_contain


def _count_set_bits(words: np.ndarray) -> int:
    return int.from_bytes(words.tobytes()).bit_count()


def _bloom_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    def hash_to_bit(seed: int) -> Column:
        # shiftleft uses only the lowest six bits of the shift amount, so no modulo is needed.
        return call_function("shiftleft", lit(1).cast("bigint"), F.hash(key, lit(seed)))

    word_index = pmod(xxhash64(key), lit(num_words)).cast("int")
    return word_index, reduce(
        lambda a, b: a.bitwiseOR(b), map(hash_to_bit, range(BITS_SET_PER_KEY))
    )
