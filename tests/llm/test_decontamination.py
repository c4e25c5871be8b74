"""Compare winnowing with a brute-force lookup of every window, using synthetic documents and items."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, lit

from furrow.llm.decontamination import (
    POSITION_BITS,
    drop_contaminated,
    find_contamination,
    winnow,
)
from furrow.workspace import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    documents,
    random_words,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def make_benchmark_df(spark, items):
    return create_small_df(
        spark, list(items), "item_id bigint, text string"
    ).selectExpr("*", "1 words")


def brute_force(rows, items, window=10):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        width = min(window, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            items_by_ngram[tuple(words[start : start + width])].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = words_of(text), set(), set()
        for width in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in items_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= items_by_ngram[ngram]
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "spans": [
                {"start": start, "stop": stop} for start, stop in zip(starts, stops)
            ],
            "item_ids": sorted(matched_ids - {None}),
        }


def test_detects_injected_spans_of_ten_words_but_not_nine(spark):
    rng = random.Random(1)
    items = [(n, " ".join(random_words(("item", n), 40))) for n in range(20)]
    rows = []
    for doc_id in range(300):
        words = random_words(doc_id, 30)
        offset = rng.randint(0, 30)
        length = 9 + doc_id % 4
        start = rng.randint(0, 40 - length)
        words[offset:offset] = (
            rng.choice(items)[1].upper().split()[start : start + length]
        )
        rows.append((doc_id, ",\n".join(words)))
    actual = collect_rows(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    )
    assert_same_rows(actual, list(brute_force(rows, items)))
    assert all((row["n_hit"] > 0) == (row["doc_id"] % 4 > 0) for row in actual)


@pytest.mark.parametrize("window, gram", [(10, 5), (7, 2), (4, 9)])
def test_tied_hashes_and_short_items(spark, no_broadcasts, window, gram):
    items = [
        (n, " ".join(random_words(("item", n), n, 2 if n > 6 else 9)))
        for n in range(1, 25)
    ]
    items.append((99, "w0 " * 30))
    rows = [(n, " ".join(random_words(n, n * 2, 2 + n % 2 * 7))) for n in range(60)] + [
        (60, "w0 " * 50)
    ]
    actual_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window, gram
    )
    assert_same_rows(actual_df, list(brute_force(rows, items, window)))


def test_shared_question_stem_does_not_cause_join_explosion(spark, monkeypatch):
    def spy_join(*args, **kwargs):
        join_sizes.append((joined_df := original_join(*args, **kwargs)).count())
        return joined_df

    stem = random_words("stem", 9)
    join_sizes = []
    original_join = type(spark.range(0)).join
    texts = [" ".join([f"a{n}", *stem, f"z{n}"]) for n in range(1_000)]
    rows = list(enumerate(texts[:501]))
    items = list(enumerate(texts[500:]))
    monkeypatch.setattr(type(spark.range(0)), "join", spy_join)
    actual_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(actual_df, list(brute_force(rows, items)))
    assert max(join_sizes) < 5 * len(rows)


def test_edge_case_rows(spark, odd_documents):
    items = [
        (1, None),
        (2, "..."),
        (None, REPEATED_TEXT),
        (3, "ÖL öl"),
        (3, "ÖL öl"),
        (4, "öl öl"),
    ]
    items.append((5, LONG_TEXT[-200:]))
    benchmark_df = make_benchmark_df(spark, items)
    expected = list(brute_force(EDGE_CASE_ROWS, items))
    assert_same_rows(find_contamination(odd_documents, benchmark_df), expected)
    clean_rows = [
        row
        for row, result in zip(collect_rows(odd_documents), expected)
        if not result["n_hit"]
    ]
    assert_same_rows(drop_contaminated(odd_documents, benchmark_df), clean_rows)


def test_empty_tables(spark, no_documents):
    assert find_contamination(
        no_documents, make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_winnowing_selects_two_in_seven_hashes_and_covers_every_window(spark):
    words_df = create_small_df(
        spark, [(random_words(1, 7_000),)], "words array<string>"
    )
    fingerprints_df = winnow(words_df.withColumn("guarantee", lit(10)), gram=5)
    positions = (
        fingerprints_df.select(explode("marks")).toPandas().col % 2**POSITION_BITS
    )
    assert (
        1_900 < len(positions) < 2_100 and positions.diff().dropna().between(1, 6).all()
    )
