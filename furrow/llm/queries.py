"""Queries that run the corpus operators on a directory of tables. Each takes ``(spark, tables)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from furrow.llm import bpe, warc
from furrow.llm.chat_format import format_conversations
from furrow.llm.conversation_repair import repair_conversations
from furrow.llm.cross_entropy import compute_cross_entropy_difference
from furrow.llm.decontamination import find_contamination
from furrow.llm.hard_negatives import mine_hard_negatives, quantize_labelled
from furrow.llm.jaccard import find_similarity_groups
from furrow.llm.language_id import fit_language_model, identify_languages
from furrow.llm.license_notices import BASE_NOTICES
from furrow.llm.licenses import scan_licenses
from furrow.llm.line_dedup import dedupe_lines
from furrow.llm.reply_trees import turns_to_threads
from furrow.llm.tables import store
from furrow.llm.top_k import quantize, top_k
from furrow.llm.url_filter import (
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from furrow.sources.extracts import read_table
from furrow.workspace import scratch_path, create_small_df

# Site-level allow and block rules for the crawl, as (verdict, host, path).
SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# URL patterns for pages without prose content, applied when no site rule matches.
BLOCKED_PATTERNS = (
    "/wp-admin/",
    "/login^",
    "/cart^",
    "/checkout^",
    "/ads/*.js^",
    "/search?*q=",
    "^sessionid=",
    "^replytocom=",
    ".exe^",
)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for each id divisible by 100."""
    vectors = quantize(read_table(spark, tables, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    high_quality = read_table(spark, tables, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return compute_cross_entropy_difference(
        read_table(spark, tables, "documents"), high_quality
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or fallback ``pattern`` that matched."""
    sites = create_small_df(spark, SITES, "verdict string, host string, path string")
    pattern_rows = [("block", pattern) for pattern in BLOCKED_PATTERNS]
    patterns = create_small_df(spark, pattern_rows, "verdict string, pattern string")
    rules = compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))
    return classify_urls(read_table(spark, tables, "pages"), rules).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "IF(kind = 'pattern', rule, NULL) AS pattern",
    )


def license_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's licence labels, highest match score and base phrase positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_NOTICES)
    )
    return scan_licenses(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_similarity_groups(read_table(spark, tables, "documents"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedupe_lines(read_table(spark, tables, "documents"))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", "text", "n_lines", n_removed)


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each payload's size and digest."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, tables, "pages"), archive_dir)
    payload_metrics = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_metrics)
        .drop("payload")
    )
    resolved = warc.resolve_revisits(store(records, "records").rows, payload_metrics)
    return resolved.select("page_id", *payload_metrics, "record_type", "refers_to")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    docs = read_table(spark, tables, "documents")
    return bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, tables, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def conversation_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Return the minimum-cost edits that make each conversation valid, and the repaired turns."""
    return repair_conversations(read_table(spark, tables, "conversations"))


def chat_training_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Format each conversation as one training text, with the spans that contribute to the loss."""
    threads = turns_to_threads(read_table(spark, tables, "conversations"))
    return format_conversations(threads).select("conv_id", "formatted", "loss_spans")


def training_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Return positives and their hard negatives, using each id divisible by 100 as an anchor."""
    vectors = quantize_labelled(read_table(spark, tables, "embeddings"))
    return mine_hard_negatives(vectors, "vec_id % 100 = 0")
