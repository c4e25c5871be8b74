"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

Each line is normalized to its lowercased words. Two lines are linked if their word-level edit
similarity meets the threshold, and each connected component keeps its first occurrence. Every link
is verified against the actual words, so there are no false positives.

There are no false negatives either:
1. Lines are assigned to buckets so that any two similar lines share one: see :mod:`.line_postings`.
2. Each line in a bucket is compared with a single hub line, which merges near-duplicate clusters.
   If many lines remain, those that share a SimHash pigeonhole block are compared next.
3. All remaining pairs that share a bucket but are in different components are verified, unless
   their lengths or words already rule out a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
    zip_with,
)

from furrow.functions.values import quoted
from furrow.llm.line_postings import build_line_postings
from furrow.llm.linking import link_groups
from furrow.llm.simhash import pigeonhole_blocks, compute_simhashes, count_missing_words
from furrow.llm.tables import (
    DOCUMENT_KEY,
    MaterializedTable,
    join_on_document_key,
    select_keyed_texts,
    with_shuffle_cleanup,
    store,
    materialize_at,
)
from furrow.llm.word_edits import max_removable_words, within_edit_distance
from furrow.operators.joins import lookup_join
from furrow.workspace import scratch_path, scratch_scope

# Letters, digits and combining marks.
WORD_PATTERN = r"[\p{LD}\p{M}]+"
NUM_ANCHORS = 8

_NON_WORD_PATTERN = r"[^\p{LD}\p{M}]"
# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR_PATTERN = f"{_NON_WORD_PATTERN}(?:{_NON_WORD_PATTERN}++|(?<! ))"
_FAST_CODEC = "snappy"
# Number of a line's preceding buckets stored on each posting, to skip most duplicate pairs.
_EARLIER_BUCKETS = 4
# Leading words checked to decide if counting a line's repeats is worthwhile. Only affects speed.
_PREFIX_WORDS = 16
_LINE_KEY = ["line_hash", "second_hash"]
_LINE_POSITION_KEY = [*DOCUMENT_KEY, "line_no"]


def dedupe_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, anchors: int | None = NUM_ANCHORS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Edit similarity is
    ``1 - word-level edit distance / word count of the longer line``. The first occurrence is kept,
    ordered by ``doc_id`` (nulls last, ties broken by text hash) and then line number.

    The result matches an all-pairs comparison. ``anchors`` only affects performance: it sets how
    many of a line's rarest buckets (None for all) are first searched by SimHash for near-duplicates.

    Lines without words are always kept, a null text stays null with 0 lines, and a text becomes
    empty if all its lines are removed. Rows with the same ID and text are treated as one document
    and get the same result. Lines are never truncated, empty input returns no rows, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return _join_removed_lines(docs, min_similarity, anchors).select(
        "doc.doc_id",
        _text_without_removed_lines().alias("text"),
        coalesce(array_size(_split_lines("doc.text")), lit(0))
        .cast("bigint")
        .alias("n_lines"),
        coalesce("found.removed", array().cast("array<int>")).alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, anchors: int | None = NUM_ANCHORS
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedupe_lines` and drop rows that lose all their words."""
    columns = [
        (
            _text_without_removed_lines().alias(name)
            if name == "text"
            else col(f"doc.{quoted(name)}")
        )
        for name in docs.columns
    ]
    has_words_left = isnull("found.removed") | _text_without_removed_lines().rlike(
        WORD_PATTERN
    )
    return (
        _join_removed_lines(docs, min_similarity, anchors)
        .filter(has_words_left)
        .select(*columns)
    )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the document key, ``line_no``, normalized ``line`` and two hashes for each line."""
    return (
        _deduplicate_texts(docs)
        .select(
            *DOCUMENT_KEY,
            posexplode_outer(_split_lines("text")).alias("line_no", "text"),
        )
        .withColumn(
            "line",
            trim(regexp_replace(lower("text"), _IRREGULAR_SEPARATOR_PATTERN, " ")),
        )
        .selectExpr(
            *_LINE_POSITION_KEY,
            "line",
            "xxhash64(line) AS line_hash",
            "hash(line) AS second_hash",
        )
        .withColumn("has_words", col("line") != "")
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one text per document key, shuffling only the texts that have duplicate IDs."""
    texts = select_keyed_texts(docs)
    duplicate_ids = store(
        texts.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    if not duplicate_ids.count:
        return texts
    id_lookup = duplicate_ids.join_side()
    deduplicated = lookup_join(texts, id_lookup, "doc_id", "left_semi").dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return lookup_join(texts, id_lookup, "doc_id", "left_anti").union(deduplicated)


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _split_words(line_col: str) -> Column:
    return split(line_col, " ")


def _text_without_removed_lines() -> Column:
    lines = _split_lines("doc.text")
    masked_lines = zip_with(
        lines,
        "found.is_removed",
        lambda line, is_removed: when(isnull(is_removed), line),
    )
    return when(isnull("found.removed"), col("doc.text")).otherwise(
        array_join(masked_lines, "\n")
    )


def _join_removed_lines(
    docs: DataFrame, min_similarity: float, anchors: int | None
) -> DataFrame:
    """Join each document with the line numbers to remove from it."""
    if not 0 <= min_similarity <= 1 or (anchors is not None and anchors < 1):
        raise ValueError(
            "The similarity must be in [0, 1], and a line needs one anchor at least."
        )
    spark = docs.sparkSession
    result_path = scratch_path(spark, "removed-lines")
    with scratch_scope(spark):
        lines = fingerprint_lines(with_shuffle_cleanup(docs.select("doc_id", "text")))
        n_words = expr("octet_length(line) - octet_length(replace(line, ' ')) + 1")
        lines = lines.withColumns(
            {"node": monotonically_increasing_id(), "n_words": n_words}
        )
        # Filter after materializing; filtering first would normalize each line twice.
        lines = store(lines, "lines", _FAST_CODEC).rows.filter("has_words")
        duplicate_stats = lines.groupBy(_LINE_KEY).agg(
            _first_occurrence(), count("*").alias("copies")
        )
        duplicate_stats = store(duplicate_stats.filter("copies > 1"), "copied")
        counted_lines = lines.join(
            duplicate_stats.join_side(96), _LINE_KEY, "left"
        ).fillna({"copies": 1})
        is_duplicate = isnotnull("first") & (_place() != col("first"))

        distinct_lines = counted_lines.filter(~is_duplicate)
        distinct_lines = distinct_lines.selectExpr(
            "node", "line", "n_words", "copies AS centrality"
        )
        components = _cluster_similar_lines(distinct_lines, min_similarity, anchors)
        members = lines.join(components.join_side(), "node").select(
            "component", *_LINE_POSITION_KEY
        )
        members = store(members, "members").rows
        first_occurrences = members.groupBy("component").agg(_first_occurrence())
        near_duplicates = lookup_join(members, first_occurrences, "component").filter(
            is_duplicate
        )
        removed_lines = (
            counted_lines.filter(is_duplicate)
            .select(_LINE_POSITION_KEY)
            .union(near_duplicates.select(_LINE_POSITION_KEY))
        )
        line_numbers = sort_array(collect_list("line_no")).alias("removed")
        removals = materialize_at(
            _with_removal_mask(removed_lines.groupBy(*DOCUMENT_KEY).agg(line_numbers)),
            result_path,
        )
    row_bytes = 80 + 4 * size("removed") + 2 * size("is_removed")
    return join_on_document_key(docs, removals.join_side(row_bytes))


def _place() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *_LINE_POSITION_KEY)


def _first_occurrence() -> Column:
    return F.min(_place()).alias("first")


def _with_removal_mask(removals: DataFrame) -> DataFrame:
    """Add an ``is_removed`` mask (true for removed lines, else null) for linear-time filtering."""
    gap = "line_no - coalesce(get(removed, i - 1), -1) - 1"
    mask_segment = f"array_append(array_repeat(boolean(NULL), {gap}), true)"
    mask = f"flatten(transform(removed, (line_no, i) -> {mask_segment}))"
    return removals.withColumn("is_removed", expr(mask))


def _cluster_similar_lines(
    lines: DataFrame, min_similarity: float, anchors: int | None
) -> MaterializedTable:
    """Return ``node`` and ``component`` for each distinct line that has a near-duplicate."""
    candidate_lines, line_postings = build_line_postings(lines, min_similarity)

    def max_edits(n_words_sql: str) -> Column:
        return expr(f"int({n_words_sql} * (1 - {min_similarity:.6f}))")

    def verify_pairs(posting_pairs: DataFrame) -> DataFrame:
        max_length = "greatest(one.n_words, other.n_words)"
        pairs = posting_pairs.withColumn("edits", max_edits(max_length))
        for side, other_side in (("one", "other"), ("other", "one")):
            # Each word missing from the other line costs one edit, as does each word of extra length.
            max_missing = expr(
                f"least(edits - ({max_length} - {side}.n_words), {side}.expendable)"
            )
            pairs = pairs.filter(count_missing_words(side, other_side) <= max_missing)
        # All lines use the same bucket order, so a pair is always kept in its first shared bucket.
        pairs = pairs.filter(
            "NOT (exhaustive AND arrays_overlap(one.earlier, other.earlier))"
        )
        node_exprs = [
            "least(one.node, other.node) AS a",
            "greatest(one.node, other.node) AS b",
        ]
        pairs = store(pairs.selectExpr(*node_exprs, "edits").distinct(), "pairs").rows
        paired_nodes = store(
            pairs.selectExpr("stack(2, a, b) AS node").distinct(), "wanted"
        )
        texts = candidate_lines.select("node", "line").join(
            paired_nodes.join_side(16), "node", "left_semi"
        )
        texts = store(texts, "texts").rows
        for node_col in ("a", "b"):
            pairs = pairs.join(
                texts.toDF(node_col, f"of_{node_col}").hint("merge"), node_col
            )
        is_similar = within_edit_distance(
            _split_words("of_a"), _split_words("of_b"), col("edits")
        )
        return pairs.filter(is_similar).select("a", "b")

    rarity_window = Window.partitionBy("node").orderBy("uses", "bucket")
    is_anchor = row_number().over(rarity_window) <= anchors if anchors else lit(True)
    earlier_buckets = collect_list("bucket").over(
        rarity_window.rowsBetween(-_EARLIER_BUCKETS, -1)
    )
    line_postings = line_postings.withColumns(
        {"is_anchor": is_anchor, "earlier": earlier_buckets}
    )
    fingerprints = compute_simhashes(
        candidate_lines, "node", _split_words("line"), with_masks=True
    )
    prefix_words = split(substring_index("line", " ", _PREFIX_WORDS), " ")
    is_repetitive = 2 * size(array_distinct(prefix_words)) <= size(prefix_words)
    max_removable = when(
        is_repetitive, max_removable_words(_split_words("line"), max_edits("n_words"))
    )
    line_stats = candidate_lines.withColumn("expendable", max_removable).drop("line")
    line_features = fingerprints.drop("voters").join(line_stats, "node")
    postings = store(line_postings.drop("uses").join(line_features, "node"), "postings")
    blocks = pigeonhole_blocks("posting.simhash", seed="bucket")
    return link_groups(postings, verify_pairs, when(col("posting.is_anchor"), blocks))
