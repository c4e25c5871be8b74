"""SimHash fingerprints of word sets and their pigeonhole blocks, using only DataFrame functions.

Each fingerprint bit is the majority value of that bit across the hashes of the distinct words, so
the Hamming distance between two fingerprints estimates the angle between the sets (Charikar,
"Similarity estimation techniques from rounding algorithms", 2002).
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

BITS, BLOCKS = 64, 4
# Each word sets one bit in one of this many bitmasks.
NUM_MASKS = 4

# Each 64-bit sum packs the counters for two bit positions, one in each 32-bit half.
_HALF, _BOTH_HALVES = 32, 2**32 + 1


def compute_simhashes(
    df: DataFrame, key: str, words: Column, with_masks: bool = False
) -> DataFrame:
    """Return the unique ``key``, ``simhash`` and ``voters`` for each row that has ``words``.

    ``voters`` is the number of distinct words. ``with_masks`` adds the bitmask columns required by
    :func:`count_missing_words`.
    """
    word_hashes = df.select(key, explode_outer(array_distinct(words)).alias("word"))
    word_hashes = word_hashes.dropna().select(key, xxhash64("word").alias("vote"))
    bit_sums = (
        expr(f"sum((vote >> {bit}) & {_BOTH_HALVES}) AS ones{bit}")
        for bit in range(_HALF)
    )
    word_bit = "shiftleft(1L, int(vote & 63))"
    mask_cols = [f"mask{n}" for n in range(NUM_MASKS * with_masks)]
    masks = (
        expr(f"bit_or(IF(pmod(vote >> 6, {NUM_MASKS}) = {n}, {word_bit}, 0)) AS {name}")
        for n, name in enumerate(mask_cols)
    )
    bit_counts = word_hashes.groupBy(key).agg(
        count("*").alias("voters"), *bit_sums, *masks
    )
    # With this bias added, a counter reaches 2 ** 30 if and only if its count is a majority.
    bias = expr(f"({2**30 - 1} - voters DIV 2) * {_BOTH_HALVES}")
    majority_bits = (
        f"((((ones{n} + head_start) >> 30) & {_BOTH_HALVES}) << {n})"
        for n in range(_HALF)
    )
    with_bias = bit_counts.withColumn("head_start", bias)
    return with_bias.selectExpr(
        key, f"{' | '.join(majority_bits)} AS simhash", "voters", *mask_cols
    )


def pigeonhole_blocks(simhash: str, seed: str) -> Column:
    """Return an array of ``BLOCKS`` blocking keys.

    For any seed, fingerprints that differ in fewer than ``BLOCKS`` bits share at least one key.
    """
    bit_positions = random.Random(0).sample(range(BITS), BITS)
    masks = [
        sum(1 << bit for bit in bit_positions[block::BLOCKS]) for block in range(BLOCKS)
    ]
    rotation = f"int(pmod({seed}, {BITS}))"
    rotated = expr(
        f"shiftleft({simhash}, {rotation}) | shiftrightunsigned({simhash}, -{rotation})"
    )
    signed_masks = (lit(mask - 2 * (mask & 2 ** (BITS - 1))) for mask in masks)
    return array(*(xxhash64(mask, rotated.bitwiseAND(mask)) for mask in signed_masks))


def count_missing_words(left: str, right: str) -> Column:
    """Return a lower bound on the number of words in ``left`` that are missing from ``right``.

    Both arguments name struct columns that contain the bitmask fields.
    """
    missing_counts = (
        f"bit_count({left}.mask{n} & ~{right}.mask{n})" for n in range(NUM_MASKS)
    )
    return expr(" + ".join(missing_counts))
