"""Detect benchmark passages in training documents by winnowing, using only DataFrame functions.

Every word k-gram is hashed, and the minimum hash in each window is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
The selection depends only on the words in the window, so a document and a benchmark item that
share a full window also share its fingerprint. Only documents with such seed matches are read
again, to extend each seed to the windows that contain it. These are joined to the benchmark
windows on their text, so a phrase common to many items and documents produces no item-document
pairs unless a full window matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from furrow.llm.tables import (
    DOCUMENT_KEY,
    MaterializedTable,
    ascii_lower,
    join_on_document_key,
    select_keyed_texts,
    store,
    materialize_at,
)
from furrow.workspace import scratch_path, scratch_scope

# Matches digits, letters and non-ASCII characters. Java tests listed characters faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# A mark packs a fingerprint with its position in this many low bits, so ties go to the leftmost.
POSITION_BITS = 30


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every match of ``window`` consecutive words of a benchmark item in the documents.

    Shorter items must match in full, and items without words never match. ``gram`` is the number of
    words per fingerprint; it affects performance but not the result. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), ``spans`` (maximal runs of those
    words, as zero-based ``start`` and ``stop``) and the sorted ``item_ids`` that matched.

    A null text has no words. Duplicate rows and null ids are processed like any other row. An item
    with a null id contributes matches but is omitted from ``item_ids``. Only the id and ``text``
    columns of each table are read, and texts are never truncated. Empty ``docs`` returns no rows,
    and an empty ``benchmark`` produces no matches.
    """
    contaminated = _find_contaminated_spans(docs, benchmark, window, gram)
    item_ids_bytes = octet_length(col("item_ids").cast("string"))
    join_side = contaminated.join_side(
        96 + 32 * size("spans") + 16 * size("item_ids") + item_ids_bytes
    )
    spans = coalesce("found.spans", array())
    n_hit = aggregate(spans, lit(0), lambda acc, span: acc + span.stop - span.start)
    n_words = coalesce(regexp_count("doc.text", lit(WORD_PATTERN)), lit(0))
    return join_on_document_key(docs, join_side).select(
        "doc.doc_id",
        n_words.cast("bigint").alias("n_words"),
        n_hit.cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        coalesce("found.item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated_keys = MaterializedTable(
        _find_contaminated_spans(docs, benchmark, window, gram).rows.select(
            *DOCUMENT_KEY
        )
    )
    return join_on_document_key(docs, contaminated_keys.join_side(), "left_anti")


def winnow(texts: DataFrame, gram: int) -> DataFrame:
    """Fingerprint ``words`` into ``marks``, with at least one per window of ``guarantee`` words."""
    k = f"least({gram}, guarantee)"
    mark = (
        f"(xxhash64(guarantee, slice(words, i + 1, {k})) & {-(2**POSITION_BITS)}L) | i"
    )
    hashed = texts.selectExpr(
        "*",
        f"guarantee - {k} + 1 AS width",
        f"transform(words, (word, i) -> {mark}) AS hashes",
    )
    starts = (
        "IF(size(hashes) >= guarantee, sequence(1, size(hashes) - guarantee + 1), NULL)"
    )
    min_hashes = f"transform({starts}, start -> array_min(slice(hashes, start, width)))"
    return hashed.selectExpr(*texts.columns, f"array_distinct({min_hashes}) AS marks")


def _explode_with_context(fingerprinted: DataFrame, context_size: int) -> DataFrame:
    """Explode ``marks``, adding up to ``context_size`` words ``ahead`` and ``behind`` (reversed).

    Contexts are sliced before exploding, so that the full word array is not copied to every row.
    """
    position = f"int(mark & {2**POSITION_BITS - 1})"
    left_context = f"slice(words, greatest({position} - {context_size}, 0) + 1, least({position}, {context_size}))"
    context = f"""named_struct(
        'fingerprint', mark >> {POSITION_BITS}, 'position', {position},
        'ahead', slice(words, {position} + 1, {context_size}), 'behind', reverse({left_context}))"""
    passthrough_cols = [
        name for name in fingerprinted.columns if name not in ("words", "marks")
    ]
    return fingerprinted.selectExpr(
        *passthrough_cols, f"inline(transform(marks, mark -> {context}))"
    )


def _extend_seeds(seeds: DataFrame, gram: int) -> DataFrame:
    """Return one row per window (``run``) of ``needed`` words, ``lead`` words before a seed."""
    lead_offsets = expr(f"explode(sequence(0, greatest(needed - {gram}, 0)))")
    words = "reverse(slice(behind, 1, lead)) || slice(ahead, 1, needed - lead)"
    return (
        seeds.withColumn("lead", lead_offsets)
        .filter("size(behind) >= lead AND size(ahead) >= needed - lead")
        .withColumn("run", expr(f"array_join({words}, ' ')"))
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> MaterializedTable:
    """Return the document key, ``spans`` and ``item_ids`` of each contaminated document."""
    if window < 1 or gram < 1:
        raise ValueError("The window and the gram need one word at least.")
    spark = docs.sparkSession
    result_path = scratch_path(spark, "contamination")
    with scratch_scope(spark):
        passages = store(_fingerprint_benchmark(benchmark, window, gram), "passages")
        match_lengths = store(
            passages.rows.select("fingerprint", "needed").distinct(), "lengths"
        )
        item_windows = store(
            _extend_seeds(passages.rows, gram).select("run", "item_id").distinct(),
            "runs",
        )
        seeds = _explode_with_context(
            _find_candidate_documents(docs, passages, gram), window
        )
        doc_windows = _extend_seeds(
            seeds.join(match_lengths.join_side(), "fingerprint"), gram
        ).selectExpr(
            *DOCUMENT_KEY,
            "run",
            "position - lead AS start",
            "position - lead + needed AS stop",
        )
        matches = doc_windows.join(
            item_windows.join_side(96 + octet_length("run")), "run"
        )
        matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_set(struct("start", "stop"))).alias("pieces"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return materialize_at(_merge_spans(matches_by_doc), result_path)


def _find_candidate_documents(
    docs: DataFrame, passages: MaterializedTable, gram: int
) -> DataFrame:
    """Return the key, matching ``marks`` and ``words`` of documents with a passage fingerprint."""
    guarantees = lit(passages.rows.agg(collect_set("guarantee")).first()[0]).cast(
        "array<int>"
    )
    texts = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _extract_words("text").alias("words")
    )
    winnowed = winnow(texts.withColumn("guarantee", explode(guarantees)), gram)
    # With a plain explode, Spark would evaluate the marks two more times to filter out empty arrays.
    marks = winnowed.select(*DOCUMENT_KEY, explode_outer("marks").alias("mark"))
    item_fingerprints = MaterializedTable(
        passages.rows.select("fingerprint")
    ).join_side(16)
    seeds = marks.join(
        item_fingerprints, expr(f"mark >> {POSITION_BITS} = fingerprint"), "left_semi"
    )
    seeds = store(
        seeds.groupBy(*DOCUMENT_KEY).agg(collect_set("mark").alias("marks")), "seeds"
    )
    candidates = join_on_document_key(
        docs, seeds.join_side(64 + 8 * size("marks")), "inner"
    )
    return candidates.select("found.*", _extract_words("doc.text").alias("words"))


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(
        ascii_lower(coalesce(text_col, lit(""))), lit(WORD_PATTERN), 0
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's fingerprints with their context and required match length (``needed``).

    Short items need denser fingerprints. Their guarantee thresholds are successive halvings of the
    window, so documents are winnowed only a few times regardless of how many item lengths exist.
    """
    thresholds = lit([window >> shift for shift in range(window.bit_length())])
    items = benchmark.select("item_id", _extract_words("text").alias("words"))
    items = items.withColumn("needed", least(size("words"), lit(window))).filter(
        "needed > 0"
    )
    guarantee = array_max(F.filter(thresholds, lambda length: length <= col("needed")))
    fingerprinted = winnow(items.withColumn("guarantee", guarantee), gram)
    return _explode_with_context(fingerprinted, window).drop("position").distinct()


def _merge_spans(matches_by_doc: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent intervals in ``pieces`` into ``spans``.

    With starts and stops sorted independently, a gap occurs where a start exceeds the previous stop.
    """
    endpoints = matches_by_doc.selectExpr(
        "*", "pieces.start AS starts", "sort_array(pieces.stop) AS stops"
    )
    span_starts = (
        "filter(starts, (start, i) -> (start <= get(stops, i - 1)) IS NOT TRUE)"
    )
    span_stops = "filter(stops, (stop, i) -> (get(starts, i + 1) <= stop) IS NOT TRUE)"
    span = "named_struct('start', start, 'stop', stop)"
    spans = f"zip_with({span_starts}, {span_stops}, (start, stop) -> {span}) AS spans"
    return endpoints.selectExpr(*DOCUMENT_KEY, spans, "item_ids")
