"""End-to-end pipeline tests on synthetic documents, one of which each filter stage must remove."""

import pytest

import corpus_pipeline
from furrow.llm import bpe
from furrow.workspace import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, edited, random_words
from tests.llm.test_language_id import LANGUAGES, generate_text
from tests.support import collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = " ".join(random_words("question", 12))


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_small_df(spark, [(1, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    text_a, text_b, text_c = (" ".join(random_words(seed, 60)) for seed in range(3))
    texts = {
        1: f"{text_a}\nShare this page",
        2: "12345 !?",
        3: f"share this page!\n{text_b}",
        4: text_a,
        5: text_a.replace(" w", "\nw", 30),
        6: f"{text_c} {QUESTION}",
    }
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    docs = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_small_df(spark, [], DOCUMENT_SCHEMA).dtypes
        assert docs.filter("n_chars <> length(text)").isEmpty()
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert list(ids_by_stage.values()) == [
        [1, 3, 4, 5, 6],
        [1, 3, 5, 6],
        [1, 3, 6],
        [1, 3],
        [1, 3],
    ]
    decoded = collect_rows(bpe.decode(docs, bpe.Vocabulary.load()).orderBy("doc_id"))
    assert [row["decoded"].decode() for row in decoded] == [texts[1], text_b]


def test_near_duplicate_with_edits_in_every_line_is_not_tokenized(spark, folder):
    lines = [random_words(("line", n), 10 + 5 * n) for n in range(12)]
    edited_lines = [edited(words, n, 1 + n % 2) for n, words in enumerate(lines)]
    texts = ["\n".join(map(" ".join, text)) for text in (lines, edited_lines)]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    create_small_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    decoded = collect_rows(
        bpe.decode(corpus_pipeline.run(spark, folder), bpe.Vocabulary.load())
    )
    assert [row["decoded"].decode() for row in decoded] == texts[:1]


def test_language_stage_keeps_clean_multilingual_texts_among_edge_case_rows(
    spark, folder
):
    doc_languages = enumerate(LANGUAGES[:3] * 30, 100)
    rows = [
        (n, generate_text(lang, n), lang if n % 5 else None, "web", 0)
        for n, lang in doc_languages
    ]
    docs = create_small_df(
        spark,
        rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        DOCUMENT_SCHEMA,
    )
    actual = corpus_pipeline.keep_identified_languages(spark, docs, folder).collect()
    assert sorted(row for row in actual if row.source) == rows
    assert all(any(map(str.isalpha, row.text)) for row in actual)


@pytest.mark.parametrize(
    "rows, kept",
    [([], []), (EDGE_CASE_ROWS, [-(2**63), 5, 6, 6, 2**63 - 1])],
    ids=["empty", "odd"],
)
def test_run_on_edge_case_and_empty_tables(spark, folder, rows, kept):
    docs = create_small_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs.selectExpr("*", "1 AS text_hash", "2 AS ids").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert (
        sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect())
        == kept
    )
