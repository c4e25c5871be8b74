"""Test the load that corpus operators put on the Spark driver, using synthetic texts."""

import numpy as np

from furrow.llm import language_id, linking
from furrow.llm.line_dedup import dedupe_lines
from furrow.llm.tables import MaterializedTable
from furrow.workspace import create_small_df
from tests.llm.corpora import documents, random_words


def test_collected_examples_use_under_three_bytes_per_feature(spark):
    rows = [("en", n, " ".join(random_words(n, 600))) for n in range(30)]
    sample_df = create_small_df(spark, rows, "lang string, draw bigint, text string")
    collected = (
        language_id._build_training_examples(sample_df).filter("excerpt = 0").toArrow()
    )
    n_features = sum(
        len(language_id.extract_ngram_features(text)[0]) for *_, text in rows
    )
    assert collected.nbytes < 3 * n_features


def test_feature_encoding_round_trips():
    texts = ["a", "", "Grüße, 世界", "ab " * 50_000, " ".join(random_words(1, 20_000))]
    for text, decoded in zip(
        texts,
        language_id._decode_features(language_id._encode_features(texts)),
        strict=True,
    ):
        assert all(
            map(np.array_equal, decoded, language_id.extract_ngram_features(text))
        )


def test_lines_with_too_few_shared_ngrams_are_not_broadcast(spark, monkeypatch):
    def spy_join_side(table, *args):
        row_counts.append(table.count)
        return original_join_side(table, *args)

    row_counts = []
    original_join_side = MaterializedTable.join_side
    monkeypatch.setattr(MaterializedTable, "join_side", spy_join_side)
    lines = [
        random_words(("own", n), 30, 10**6) + random_words(("phrase", n // 2), 4, 10**6)
        for n in range(400)
    ]
    lines.append([*lines[0][:-1], "changed"])
    deduped_df = dedupe_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert [
        row.doc_id for row in deduped_df.filter("size(removed_lines) > 0").collect()
    ] == [400]
    assert max(row_counts) < 10


def test_connected_components_skips_count_when_size_is_known(spark, monkeypatch):
    def spy_count(df):
        counted_columns.append(df.columns)
        return original_count(df)

    edges_df = spark.range(30).selectExpr("id AS a", "id + 1 AS b")
    counted_columns = []
    original_count = type(edges_df).count
    monkeypatch.setattr(type(edges_df), "count", spy_count)
    labels = linking.connected_components(edges_df)
    assert labels.count == original_count(labels.rows) == 31
    assert ["node", "component"] not in counted_columns
