"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return their input columns.
Every stage accepts empty input and null or duplicate ids. Null or empty texts are filtered out by
the first stage and pass through the others unchanged. Texts are never truncated, and extra
columns, regardless of name, are preserved until the last stage.

Stages that run Python code use a separate session configured with a small batch size, which
bounds executor memory overhead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from furrow.llm import bpe
from furrow.llm.batches import with_small_batches
from furrow.llm.decontamination import drop_contaminated
from furrow.llm.jaccard import drop_near_duplicates
from furrow.llm.language_id import drop_unidentified, fit_language_model
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.sources.extracts import read_table
from furrow.workspace import scratch_path, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on rows with a ``lang``; drop ambiguous texts and those without letters."""
    docs = with_small_batches(docs)
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents that lose all their words."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(with_small_batches(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the SHA-256 hash of the decoded text."""
    return bpe.encode(
        with_small_batches(docs), bpe.Vocabulary.load(), round_trip=True
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
