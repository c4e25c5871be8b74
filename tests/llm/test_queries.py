"""Test the corpus queries on the sample tables against reference SQL and check their query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from furrow.llm import queries, sql
from furrow.llm.__main__ import main
from tests.support import (
    area_under_curve,
    assert_same_rows,
    run_reference_sql,
    job_name,
    get_query_plan,
    collect_rows,
)

REFERENCE_SQL = {
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.archive_round_trip: sql.ARCHIVED_PAYLOADS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=job_name)
def test_query_matches_reference_sql(spark, sample_tables, job):
    assert_same_rows(
        job(spark, sample_tables), run_reference_sql(sample_tables, REFERENCE_SQL[job])
    )


def test_cli_writes_result(spark, sample_tables, tmp_path):
    main(["nearest_embeddings", f"--tables={sample_tables}", f"--output={tmp_path}"])
    expected = run_reference_sql(sample_tables, sql.NEAREST_EMBEDDINGS)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_repaired_conversations_alternate_roles(spark, sample_tables):
    edits = (
        queries.conversation_edits(spark, sample_tables).where("edit <> 'D'").toPandas()
    )
    roles = edits.sort_values("place").groupby("conv_id").role.agg(" ".join)
    assert (
        roles.str.fullmatch("(system )?(user assistant ?)+").all() and len(roles) > 50
    )


def test_training_triples_have_score_ratios_within_bounds(spark, sample_tables):
    triples = queries.training_triples(spark, sample_tables).toPandas()
    assert (triples.negative_score / triples.positive_score).between(0.3, 0.9).all()
    assert set(triples.groupby(["anchor_id", "positive_id"]).size()) == {10}


def test_site_rules_match_reference_sql(spark, sample_tables):
    verdicts = queries.url_verdicts(spark, sample_tables).selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(verdicts, run_reference_sql(sample_tables, sql.SITE_RULE_MATCHES))


def test_base_license_phrases_match_reference_sql_and_keep_their_labels(
    spark, sample_tables
):
    summary = queries.license_summary(spark, sample_tables)
    expected = run_reference_sql(sample_tables, sql.BASE_LICENSE_PHRASES)
    assert_same_rows(summary.drop("labels", "score"), expected)
    rows = collect_rows(summary)
    for row in rows:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row["labels"] for row in rows
    }


def test_quality_scores_separate_low_quality_documents(spark, sample_tables):
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    scored = (
        queries.quality_scores(spark, sample_tables).join(labels, "doc_id").toPandas()
    )
    assert area_under_curve(scored.quality == 0, scored.score) > 0.6


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    held_out = queries.predicted_languages(spark, sample_tables).where("held_out")
    predictions = held_out.join(docs, "doc_id").toPandas()
    assert 200 < len(predictions) < 300 and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred).mean() > 0.98


NATIVE_QUERIES = [
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.chat_training_texts,
]


@pytest.mark.parametrize("job", NATIVE_QUERIES, ids=job_name)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_tables, monkeypatch, job
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(get_query_plan(job(spark, sample_tables)))
    assert len(plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
