"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that overlap in ``t`` shingles share
at least ``m`` among the first ``size - t + m`` of each. A larger ``m`` reads more postings but
leaves fewer pairs to verify. Each document selects its own ``m`` by estimated cost (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012), and a pair uses the smaller of the two values.
A document whose shortest prefix contains only shingles unique to it cannot match any other, so
most documents are pruned before the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from xxhash import xxh3_128_digest

from furrow.llm.batches import (
    hash_words,
    with_small_batches,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    get_utf8_texts,
)
from furrow.llm.counting import Tally, map_with_totals
from furrow.llm.linking import link_groups
from furrow.llm.tables import (
    DOCUMENT_KEY,
    join_on_document_key,
    bind_to_session,
    select_keyed_texts,
    with_shuffle_cleanup,
    store,
    materialize_at,
)
from furrow.operators.joins import lookup_join
from furrow.workspace import scratch_path, scratch_scope

# Upper bound on the number of shared prefix shingles a document can require.
MAX_MATCHES = 8
# Joining one posting costs about as much as verifying this many shingles.
POSTING_COST = 16

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, "
    "n_own bigint, matches bigint, centrality double, shingles array<bigint>"
)


def find_similarity_groups(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ID in its connected component) and ``group_size`` (the number of rows in that component).

    A text with fewer than ``shingle_size`` words yields one shingle. A null or blank text yields
    none and forms a singleton group. Repeated rows count as duplicates of each other. Rows with a
    null ID are included, but ``component_id`` is null only if every ID in the group is null. Texts
    are never truncated, empty input returns no rows, and columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    groups = _compute_groups(docs, shingle_size, threshold)
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return groups.select("doc_id", "n_shingles", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per group from :func:`find_similarity_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls last and ties broken by text hash. Among rows
    with the same ID and text, an arbitrary one is kept. Rows without words are always kept.
    """
    is_first = "first.doc_id <=> doc_id AND first.text_hash = text_hash AS stays"
    duplicates = _compute_groups(docs, shingle_size, threshold).filter("group_size > 1")
    keep_flags = store(
        duplicates.selectExpr(*DOCUMENT_KEY, is_first).distinct(), "verdicts"
    )
    flagged_docs = join_on_document_key(docs, keep_flags.join_side())
    representatives = flagged_docs.filter("found.stays").select(
        "found.doc_id", "found.text_hash", struct("doc.*").alias("row")
    )
    singletons = flagged_docs.filter("found.stays IS NULL").select("doc.*")
    return singletons.union(
        representatives.dropDuplicates(list(DOCUMENT_KEY)).select("row.*")
    )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct hashes of the text's shingles in ascending order."""
    word_hashes = hash_words(text.lower().split())
    width = min(shingle_size, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = shingles * _GOLDEN_RATIO
        shingles ^= shingles >> np.uint64(32)
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[find_run_starts(shingles)]


def choose_required_matches(other_doc_counts: np.ndarray, min_overlap: int) -> int:
    """Return the required number of shared prefix shingles that minimizes estimated cost.

    ``other_doc_counts`` holds the number of other documents containing each of this document's
    shingles, in ascending order.
    """
    min_prefix_len = len(other_doc_counts) - min_overlap + 1
    posting_counts = np.cumsum(other_doc_counts[: min_prefix_len + MAX_MATCHES - 1])[
        min_prefix_len - 1 :
    ].tolist()

    def estimate_cost(matches: int) -> float:
        # A candidate in ``matches`` posting lists is in at least ``n`` lists of the ``n``-match prefix.
        max_candidates = min(posting_counts[n - 1] / n for n in range(1, matches + 1))
        return POSTING_COST * posting_counts[matches - 1] + max_candidates * len(
            other_doc_counts
        )

    return min(range(1, len(posting_counts) + 1), key=estimate_cost)


@dataclass(frozen=True)
class _ShingleProfiler:
    """Count shingles by their leading hash bits and build per-document join profiles.

    Key collisions only overestimate a shingle's frequency.
    """

    words: int
    threshold: Fraction
    key_bits: int

    def count(self, chunk: pa.RecordBatch) -> tuple[pa.RecordBatch, Tally]:
        keys = np.sort(self._sets_and_keys(chunk)[1])
        run_starts = find_run_starts(keys)
        return chunk, Tally(
            keys[run_starts], np.diff(run_starts, append=len(keys))[:, None]
        )

    def profile(self, chunk: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        sets, keys = self._sets_and_keys(chunk)
        sizes = [len(shingles) for shingles in sets]
        frequencies = totals[np.unique(keys, return_inverse=True)[1], 0]
        other_doc_counts = np.split(
            np.maximum(frequencies - 1, 0), lengths_to_offsets(sizes)[1:-1]
        )
        digests, n_unique, matches, centrality, sorted_shingles = zip(
            *map(self._describe, sets, other_doc_counts)
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "text_hash": chunk["text_hash"],
                "n_shingles": sizes,
                "set_digest": pa.array(digests, pa.binary()),
                "n_own": n_unique,
                "matches": matches,
                "centrality": centrality,
                "shingles": to_list_array(sorted_shingles, np.int64),
            }
        )

    def _sets_and_keys(
        self, chunk: pa.RecordBatch
    ) -> tuple[list[np.ndarray], np.ndarray]:
        sets = [hash_shingles(text, self.words) for text in get_utf8_texts(chunk)]
        return sets, (np.concatenate(sets) >> np.uint64(64 - self.key_bits)).astype(
            np.int64
        )

    def _describe(self, shingles: np.ndarray, other_doc_counts: np.ndarray) -> tuple:
        """Return a set's profile fields. The digest is None if too few shingles are shared."""
        n_shared = int(np.count_nonzero(other_doc_counts))
        if not n_shared or n_shared < self.threshold * len(shingles):
            return None, 0, 0, 0.0, shingles[:0]
        order = np.argsort(other_doc_counts, kind="stable")
        # The cost estimate assumes equal-sized sets, which holds for most near-duplicates.
        typical_overlap = math.ceil(
            2 * self.threshold / (1 + self.threshold) * len(shingles)
        )
        return (
            xxh3_128_digest(shingles.tobytes()),
            len(shingles) - n_shared,
            choose_required_matches(other_doc_counts[order], typical_overlap),
            float(np.log1p(other_doc_counts).mean()),
            shingles[order],
        )


def _compute_groups(docs: DataFrame, shingle_size: int, threshold: float) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``group_size`` and its group's ``first`` row key."""
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be in (0, 1]."
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    spark = docs.sparkSession
    result_path = scratch_path(spark, "similar")
    with scratch_scope(spark):
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        profiler = _ShingleProfiler(
            shingle_size, ratio, key_bits=text_bytes.bit_length() + 2
        )
        texts = with_shuffle_cleanup(with_small_batches(select_keyed_texts(docs)))
        profiles = map_with_totals(
            texts, profiler.count, profiler.profile, _PROFILE_SCHEMA, profiler.key_bits
        ).rows
        candidate_profiles = profiles.filter("set_digest IS NOT NULL")

        distinct_sets = candidate_profiles.drop(*DOCUMENT_KEY).dropDuplicates(
            ["set_digest"]
        )
        sets = store(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
        ).rows
        postings = store(_build_prefix_postings(sets, ratio), "prefixes")
        labels = link_groups(
            postings,
            lambda pairs: _verified(_find_candidate_pairs(pairs, ratio), sets, ratio),
        )

        labelled_sets = sets.join(labels.join_side(), "node", "left")
        components = labelled_sets.selectExpr(
            "set_digest", "coalesce(component, node) AS component"
        )
        members = candidate_profiles.select(
            *DOCUMENT_KEY, "n_shingles", "set_digest"
        ).join(components, "set_digest")
        group_stats = members.groupBy("component").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"),
            F.count("*").alias("group_size"),
        )
        grouped = lookup_join(members, group_stats, "component").drop(
            "set_digest", "component"
        )
        singletons = profiles.filter("set_digest IS NULL").selectExpr(
            *DOCUMENT_KEY, "n_shingles", "1L AS group_size"
        )
        result = materialize_at(
            grouped.unionByName(singletons, allowMissingColumns=True), result_path
        )
    return bind_to_session(result.rows, spark)


def _min_overlap_sql(size: str, other_size: str, ratio: Fraction) -> str:
    """Return SQL for the minimum overlap at which sets of these sizes meet the threshold."""
    divisor = ratio.numerator + ratio.denominator
    return (
        f"((({size} + {other_size}) * {ratio.numerator} + {divisor - 1}) DIV {divisor})"
    )


def _build_prefix_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Emit a posting for each shared shingle in each set's prefix.

    The prefix is long enough to cover the smallest set that could meet the threshold.
    """
    min_overlap = f"((n_shingles * {ratio.numerator} - 1) DIV {ratio.denominator} + 1)"
    prefix_length = f"n_shingles - {min_overlap} + matches"
    shared_prefix = f"slice(shingles, int(n_own + 1), int({prefix_length} - n_own))"
    profile_cols = ["node", "centrality", "n_shingles", "n_own", "matches"]
    exploded = sets.selectExpr(
        *profile_cols, f"posexplode({shared_prefix}) AS (step, bucket)"
    )
    return exploded.selectExpr("bucket", *profile_cols, "n_own + step AS position")


def _find_candidate_pairs(posting_pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Return pairs whose shared prefix shingles reach the smaller of their two ``matches`` values.

    Non-exhaustive comparisons against a bucket's hub do not reveal the shared shingle count, so
    only the size filter applies to them.
    """
    filtered = posting_pairs.selectExpr(
        "*",
        "IF(exhaustive, least(one.matches, other.matches), 1) AS matches",
        f"{_min_overlap_sql('one.n_shingles', 'other.n_shingles', ratio)} AS overlap",
    )
    for side in ("one", "other"):
        # Shingles unique to a set can never match, so they count toward its unmatched limit.
        max_unmatched = f"{side}.n_shingles - overlap"
        in_prefix = f"{side}.position < {max_unmatched} + matches OR NOT exhaustive"
        filtered = filtered.filter(f"{side}.n_own <= {max_unmatched} AND ({in_prefix})")
    pairs = filtered.selectExpr(
        "least(one.node, other.node) AS a",
        "greatest(one.node, other.node) AS b",
        "matches",
    )
    return (
        pairs.groupBy("a", "b", "matches")
        .count()
        .filter("count >= matches")
        .select("a", "b")
    )


def _verified(candidates: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    for node_col in ("a", "b"):
        node_shingles = sets.selectExpr(
            f"node AS {node_col}", f"shingles AS of_{node_col}"
        )
        candidates = candidates.join(node_shingles, node_col)
    min_overlap = _min_overlap_sql("bigint(size(of_a))", "size(of_b)", ratio)
    return candidates.filter(
        f"size(array_intersect(of_a, of_b)) >= {min_overlap}"
    ).select("a", "b")
