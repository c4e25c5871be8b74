"""Candidate blocking for edit-similar lines, using only DataFrame functions.

Any two lines that meet the similarity threshold share a bucket. Treated as circular, a line of n
words has n shingles of q words, and one edit changes at most q of them, so similar lines share a
known minimum fraction of their shingles. This allows prefix filtering: with shingles in one global
order, rarest first, similar lines share a shingle in their prefixes and are indexed under it
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).

Long shingles separate unrelated lines unless they contain the same boilerplate. When a shingle's
bucket is oversized, all its lines are indexed by single words instead, which requires a much
higher overlap.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    expr,
    size,
    xxhash64,
)

from furrow.llm.linking import LARGE_BUCKET_THRESHOLD
from furrow.llm.tables import NARROW_ROWS_PER_TASK, MaterializedTable, store
from furrow.operators.joins import union_sources

MAX_SHINGLE_LENGTH = 4

# Shuffle shingles in this many passes, so that only a fraction of them is on disk at a time.
_NUM_PASSES = 2
# Sample one in this many lines. The sample only balances tasks and does not affect the matches.
_PREVIEW_LENGTH = 128
# Minimum sample count for a shingle to be frequent, and the cap on the number of frequent shingles.
_COMMON_PREVIEWS, _MOST_COMMON_RUNS = 16, 100_000
# Sentinel count for frequent shingles, which are not counted. They sort last, and their bucket is
# always treated as oversized.
_INFINITE_COUNT = 2**62
# Size of the word-count sketch for oversized buckets: counters per line, capped at 16 MB in total.
_CELLS_PER_LINE, _MOST_CELLS = 128, 2**22


class Postings(NamedTuple):
    """Candidate near-duplicate ``lines``, with ``n_words``, and their ``buckets``.

    ``buckets`` has the columns ``node``, ``bucket`` and ``uses`` (the shingle or word frequency).
    """

    lines: DataFrame
    buckets: DataFrame


def build_line_postings(lines: DataFrame, min_similarity: float) -> Postings:
    """Assign each ``node`` to buckets by its ``line`` of ``n_words`` single-space-separated words."""
    threshold = Fraction(f"{min_similarity:.6f}")
    if not threshold:
        lines = store(lines, "suspects").rows
        return Postings(lines, lines.selectExpr("node", "0L AS bucket", "0L AS uses"))

    # In a circular line, e edits leave at most e unedited segments, so at least one segment
    # contains 1/e or more of the unedited words.
    length = (
        MAX_SHINGLE_LENGTH
        if threshold == 1
        else min(math.ceil(threshold / (1 - threshold)), MAX_SHINGLE_LENGTH)
    )
    shared = _find_shared_shingles(lines, length)
    # Most lines share only a shingle or two. Filter them out first so they never reach the driver.
    overlaps = shared.groupBy("node").agg(count("*").alias("n_shared"))
    overlaps = overlaps.join(lines.select("node", "n_words").hint("merge"), "node")
    eligible = overlaps.filter(
        _has_sufficient_overlap(col("n_shared"), length, threshold)
    ).drop("n_shared")
    word_counts = store(eligible, "sizes").join_side(64)
    candidates = store(lines.join(word_counts, "node", "left_semi"), "suspects").rows
    grouped = (
        shared.join(word_counts, "node")
        .repartition("node")
        .groupBy(*shared.columns, "n_words")
    )
    postings = store(
        _keep_rarest_buckets(grouped.agg(count("*").alias("own")), length, threshold),
        "by-runs",
    )
    return Postings(
        candidates, _rebucket_oversized_by_words(postings, candidates, threshold)
    )


def _explode_shingles(lines: DataFrame, length: int, *extra_cols: str) -> DataFrame:
    """Return one row per shingle: its hash ``run`` (always even), ``node`` and ``extra_cols``.

    Hash collisions only add candidates. Shingles are exploded before hashing because higher-order
    array functions do not support code generation.
    """
    tokenized = lines.selectExpr("node", *extra_cols, "split(line, ' ') AS words")
    circular_words = concat("words", F.slice("words", 1, length))
    tokenized = tokenized.withColumns({"ring": circular_words, "n": size("words")})
    rotations = ", ".join(f"slice(ring, {start + 1}, n)" for start in range(length))
    shingles = tokenized.selectExpr(
        "node", *extra_cols, f"inline_outer(arrays_zip({rotations}))"
    )
    shingle_hash = xxhash64(*shingles.columns[-length:]).bitwiseAND(-(2**16))
    return shingles.select(shingle_hash.alias("run"), "node", *extra_cols)


def _find_shared_shingles(lines: DataFrame, length: int) -> DataFrame:
    """Return ``node``, ``bucket`` and ``uses`` for each shingle that may occur in another line.

    Shingles with the same first line, last line and frequency share a bucket, so two
    near-duplicates are paired once or twice rather than once per word.
    """
    sample = _explode_shingles(
        lines.filter(f"pmod(hash(node), {_PREVIEW_LENGTH}) = 0"), length
    )
    sample_counts = store(sample.groupBy("run").count(), "preview")
    sample_size = sample_counts.total("count")
    is_frequent = col("count") >= max(_COMMON_PREVIEWS, sample_size / _MOST_COMMON_RUNS)
    frequent_shingles = broadcast(sample_counts.rows.filter(is_frequent))
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        sample_size * _PREVIEW_LENGTH // _NUM_PASSES // NARROW_ROWS_PER_TASK,
    )

    def process_pass(pass_index: int) -> DataFrame:
        shingles = _explode_shingles(lines, length).filter(
            f"pmod(run >> 16, {_NUM_PASSES}) <=> {pass_index}"
        )
        # Avoid partition skew by giving frequent shingles an odd key derived from their line.
        salted_key = "IF(count IS NULL, run, xxhash64(node) | 1) AS run"
        shingles = shingles.join(frequent_shingles, "run", "left").selectExpr(
            salted_key, "node"
        )
        return store(
            _assign_buckets(shingles.repartition(num_partitions, "run")), "shared-runs"
        ).rows

    return union_sources(*map(process_pass, range(_NUM_PASSES)))


def _assign_buckets(shingles: DataFrame) -> DataFrame:
    """Assign a ``bucket`` and ``uses`` count to shared or frequent shingles and drop the rest.

    Nearly all shingles are unique, so they are counted after the shuffle, which the join reuses.
    """
    buckets = (
        shingles.groupBy("run")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            count("*").alias("uses"),
        )
        .filter("first < last OR run & 1 = 1")
        .selectExpr(
            "run",
            "IF(run & 1 = 1, 0, xxhash64(first, last, uses)) AS bucket",
            f"IF(run & 1 = 1, {_INFINITE_COUNT}, uses) AS uses",
        )
    )
    return shingles.join(buckets.hint("shuffle_hash"), "run").drop("run")


def _has_sufficient_overlap(
    overlap: Column, length: int, threshold: Fraction
) -> Column:
    """Check whether ``overlap`` shared shingles could let a line of ``n_words`` meet the threshold."""
    min_fraction = 1 - length * (1 - threshold)
    return (
        overlap * min_fraction.denominator
        >= col("n_words").cast("bigint") * min_fraction.numerator
    )


def _keep_rarest_buckets(
    shared: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Drop each line's most frequent buckets while their combined overlap is too small to match."""
    frequency_window = Window.partitionBy("node").orderBy(desc("uses"), desc("bucket"))
    running_total = F.sum("own").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix = shared.withColumn("so_far", running_total).filter(
        _has_sufficient_overlap(col("so_far"), length, threshold)
    )
    return prefix.select("node", "bucket", "uses")


def _rebucket_oversized_by_words(
    postings: MaterializedTable, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace oversized shingle buckets with buckets keyed by their lines' rarest words."""
    is_oversized = f"count > {max(LARGE_BUCKET_THRESHOLD, math.isqrt(postings.count))} OR uses = {_INFINITE_COUNT}"
    oversized_buckets = (
        postings.rows.groupBy("bucket", "uses").count().filter(is_oversized)
    )
    oversized_buckets = store(oversized_buckets.select("bucket"), "crowds")
    if not oversized_buckets.count:
        return postings.rows
    oversized_postings, regular_postings = (
        postings.rows.join(oversized_buckets.join_side(16), "bucket", how)
        for how in ("left_semi", "left_anti")
    )
    nodes = store(oversized_postings.select("node").distinct(), "crowded")
    affected_lines = lines.join(nodes.join_side(16), "node").repartition("node")
    words = _explode_shingles(affected_lines, 1, "n_words").groupBy(
        "node", "n_words", col("run").alias("bucket")
    )
    words = words.agg(count("*").alias("own"))
    frequency = _word_count_upper_bound(
        words, min(nodes.count * _CELLS_PER_LINE, _MOST_CELLS)
    )
    return _keep_rarest_buckets(
        words.withColumn("uses", frequency).filter("uses > 1"), 1, threshold
    ).unionByName(regular_postings)


def _word_count_upper_bound(words: DataFrame, num_counters: int) -> Column:
    """Estimate the frequency of each row's ``bucket`` with a sketch of ``num_counters`` counters.

    Every task receives all counts, so a line's words stay in one partition without a shuffle.
    Collisions overestimate frequencies, but no match is lost because all lines use the same order.
    """
    counter_index = expr(f"int(pmod(bucket >> 16, {num_counters}))")
    indices, frequencies = (
        c.to_numpy() for c in words.groupBy(counter_index).count().toArrow().columns
    )
    counts = np.zeros(num_counters, np.int32)
    counts[indices] = frequencies.clip(max=2**31 - 1)
    sketch = pa.table({"counts": pa.ListArray.from_arrays([0, num_counters], counts)})
    return (
        words.sparkSession.createDataFrame(sketch)
        .scalar()[counter_index]
        .cast("bigint")
    )
