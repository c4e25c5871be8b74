"""Test line deduplication against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate, combinations
from math import comb

import pytest
from pyspark.sql.functions import arrays_overlap, col, isnotnull, isnull, lit

from furrow.llm.line_dedup import dedupe_lines, drop_repeated_lines, fingerprint_lines
from furrow.llm.linking import link_groups
from furrow.llm.simhash import BLOCKS, pigeonhole_blocks, compute_simhashes
from furrow.llm.tables import store
from furrow.llm.word_edits import max_removable_words, within_edit_distance
from furrow.workspace import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    connected_components,
    documents,
    edited,
    random_words,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            substitution_cost = prev_costs[column] + (left_word != right_word)
            costs.append(
                min(costs[-1] + 1, prev_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


def brute_force(rows, percent=80):
    lines = [
        (doc_id, line_no, words)
        for doc_id, text in sorted(rows)
        for line_no, words in enumerate(map(words_of, text.split("\n")))
        if words
    ]

    def is_similar(a, b):
        (*_, left), (*_, right) = lines[a], lines[b]
        threshold = (100 - percent) * max(len(left), len(right))
        return left == right or 100 * edit_distance(left, right) <= threshold

    components = connected_components(
        len(lines), (p for p in combinations(range(len(lines)), 2) if is_similar(*p))
    )
    duplicates = {
        line[:2] for index, line in enumerate(lines) if components[index] != index
    }
    for doc_id, text in rows:
        doc_lines = list(enumerate(text.split("\n")))
        yield {
            "doc_id": doc_id,
            "text": "\n".join(
                line for n, line in doc_lines if (doc_id, n) not in duplicates
            ),
            "n_lines": len(doc_lines),
            "removed_lines": [n for n, _ in doc_lines if (doc_id, n) in duplicates],
        }


def removed_lines(docs, **options):
    return dict(
        dedupe_lines(docs, **options).select("doc_id", "removed_lines").collect()
    )


def generate_corpus():
    for n in range(120):
        lines = [
            " ".join(random_words(("own", n), 12)),
            " ".join(edited(random_words(("family", n % 2), 40), n, n % 3)),
            "" if n % 2 else "-----",
            "All Rights, reserved!" if n % 5 else "all rights reserved\r",
            " ".join(
                random.Random(n % 4).sample(
                    random_words("same words in four orders", 20), 20
                )
            ),
        ]
        yield n, "\n".join(lines + lines[:1] * (n == 7))


def test_keeps_first_line_of_each_connected_component(spark):
    rows = list(generate_corpus())
    actual = collect_rows(dedupe_lines(documents(spark, rows)))
    assert_same_rows(actual, list(brute_force(rows)))
    edited_and_removed = [
        r for r in actual if r["doc_id"] % 3 and 1 in r["removed_lines"]
    ]
    assert len(edited_and_removed) == 79
    assert sum(4 not in row["removed_lines"] for row in actual) == 4


def test_custom_threshold_without_broadcast_joins(spark, no_broadcasts):
    rows = list(generate_corpus())[:50]
    actual = dedupe_lines(documents(spark, rows), min_similarity=0.95)
    assert_same_rows(actual, list(brute_force(rows, 95)))


def test_removes_lines_at_threshold_and_keeps_lines_below_it(spark):
    def add_prefix(words, positions, prefix):
        return [
            f"{prefix}{word}" if n in positions else word
            for n, word in enumerate(words)
        ]

    originals = [random_words(("spread", length), length) for length in range(5, 120)]
    # Evenly spaced edits break the most word n-grams.
    at_threshold = [
        add_prefix(words, range(4, len(words), 5), "x") for words in originals
    ]
    below_threshold = [
        add_prefix(words, [0, *range(4, len(words), 5)], "y") for words in originals
    ]
    rows = enumerate(
        "\n".join(map(" ".join, lines))
        for lines in (originals, at_threshold, below_threshold)
    )
    docs = documents(spark, rows)
    assert removed_lines(docs, anchors=None) == {
        0: [],
        1: list(range(len(at_threshold))),
        2: [],
    }
    sampled = removed_lines(docs)
    assert sampled[0] == sampled[2] == [] and len(sampled[1]) > 0.75 * len(at_threshold)


def test_eight_anchors_give_high_recall_at_threshold(spark):
    originals = [random_words(("recall", n), 5 + n % 200) for n in range(2_000)]
    variants = [list(words) for words in originals]
    for n, words in enumerate(variants):
        for position in random.Random(n).sample(range(len(words)), len(words) // 5):
            words[position] += "x"
    rows = enumerate("\n".join(map(" ".join, lines)) for lines in (originals, variants))
    actual = removed_lines(documents(spark, rows))
    assert actual[0] == [] and len(actual[1]) > 0.95 * len(variants)


def test_keeps_distinct_single_word_lines(spark):
    rows = [
        (n, "\n".join(f"sku{100 * k + n}" for k in range(1_000))) for n in range(100)
    ]
    assert not any(removed_lines(documents(spark, rows)).values())


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def link_groups_spy(postings, verify, further_keys):
        def verify_spy(candidates):
            candidate_counts.append(candidates.count())
            return verify(candidates)

        return link_groups(postings, verify_spy, further_keys)

    candidate_counts = []
    monkeypatch.setattr("furrow.llm.line_dedup.link_groups", link_groups_spy)
    lines = [
        random_words(("own", n), 25) + random_words("stock passage", 50)
        for n in range(4_000)
    ]
    lines += [edited(words, n, 2) for n, words in enumerate(lines[:200])]
    actual = removed_lines(documents(spark, enumerate(map(" ".join, lines))))
    removed_ids = [doc_id for doc_id, line_numbers in actual.items() if line_numbers]
    assert min(removed_ids) >= 4_000 and len(removed_ids) > 190
    assert sum(candidate_counts) < comb(len(lines), 2) / 10


@pytest.mark.parametrize("passage, count", [(0, 300), (30, 300), (30, 2_500)])
def test_finds_all_evenly_edited_lines_with_or_without_boilerplate(
    spark, passage, count
):
    boilerplate = random_words("stock passage", passage)
    originals = [
        random_words(("own", n), 25 + n % 9, 10**6) + boilerplate for n in range(count)
    ]
    variants = [
        [word + "x" * (n % 5 == 4) for n, word in enumerate(words)]
        for words in originals
    ]
    rows = enumerate("\n".join(map(" ".join, lines)) for lines in (originals, variants))
    assert removed_lines(documents(spark, rows)) == {0: [], 1: list(range(count))}


def test_pair_is_linked_in_only_one_shared_bucket(spark, monkeypatch):
    def link_groups_spy(postings, verify, further_keys):
        long_lines = postings.rows.filter("n_words = 100").selectExpr(
            "bucket", "struct(*)"
        )
        candidates = long_lines.toDF("bucket", "one").join(
            long_lines.toDF("bucket", "other"), "bucket"
        )
        candidates = candidates.filter("one.node < other.node").withColumn(
            "exhaustive", lit(True)
        )
        for (bucket,) in candidates.select("bucket").collect():
            link_counts.append(
                verify(candidates.filter(col("bucket") == bucket)).count()
            )
        return link_groups(postings, verify, further_keys)

    link_counts = []
    words = random_words("original", 100, 10**6)
    monkeypatch.setattr("furrow.llm.line_dedup.link_groups", link_groups_spy)
    # Each excerpt adds another bucket shared by the two long lines.
    lines = [words, [*words[:-1], "changed"], words[:30], words[30:60], words[60:90]]
    actual = removed_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert actual == {0: [], 1: [0], 2: [], 3: [], 4: []}
    assert len(link_counts) > 2 and sum(link_counts) == 1


def test_removes_very_long_near_duplicates(spark):
    words = random_words("long", 100_000)
    variant = [word + "x" * (n % 50 == 0) for n, word in enumerate(words)]
    rows = enumerate(map(" ".join, [words, words, variant]))
    assert removed_lines(documents(spark, rows)) == {0: [], 1: [0], 2: [0]}


def test_edit_distance_matches_reference(spark):
    rows = []
    for n in range(300):
        words = random_words(n, 8 + n % 17, (2, 9, 5_000)[n % 3])
        variant = edited(words, n, n % 8) if n % 5 else words[n % 7 :] + words[:2]
        distance = edit_distance(words, variant)
        rows += [
            (words, variant, distance, True),
            (variant, words, distance - 1, False),
        ]
    pairs = create_small_df(
        spark, rows, "a array<string>, b array<string>, edits int, is_near boolean"
    )
    assert pairs.filter(
        within_edit_distance(pairs.a, pairs.b, pairs.edits) != pairs.is_near
    ).isEmpty()


def test_prunes_candidate_pairs_of_repetitive_lines_sharing_one_word(
    spark, monkeypatch
):
    def store_spy(rows, label, *options):
        table = store(rows, label, *options)
        row_counts[label] += table.count if label == "pairs" else 0
        return table

    row_counts = Counter()
    monkeypatch.setattr("furrow.llm.line_dedup.store", store_spy)
    lines = [sorted(["and", f"b{n}", f"c{n}", f"d{n}"] * 10) for n in range(25)]
    rows = list(
        enumerate(map(" ".join, [*lines, [*lines[0][:-8], *random_words("end", 8)]]))
    )
    assert_same_rows(dedupe_lines(documents(spark, rows)), list(brute_force(rows)))
    assert 0 < row_counts["pairs"] < len(rows)


def test_max_removable_words_counts_rarest_words_within_edit_budget(spark):
    rows = []
    for n in range(200):
        words, edits = random_words(n, 1 + n % 60, (2, 9, 5_000)[n % 3]), n % 13
        frequencies = sorted(Counter(words).values())
        rows.append(
            (words, edits, sum(cost <= edits for cost in accumulate(frequencies)))
        )
    lines = create_small_df(spark, rows, "words array<string>, edits int, wanted int")
    actual = max_removable_words(lines.words, lines.edits)
    assert lines.filter(~actual.eqNullSafe(lines.wanted)).isEmpty()


def test_simhash_is_bitwise_majority_and_close_hashes_share_a_block(spark):
    rows = [(n, random_words(n, n**3)) for n in range(1, 20)]
    texts = create_small_df(spark, rows, "n int, w array<string>")
    hashes = dict(
        texts.selectExpr("n", "transform(w, word -> xxhash64(word))").collect()
    )
    for n, simhash, n_features in compute_simhashes(texts, "n", texts.w).collect():
        bit_counts = [
            sum(word_hash >> bit & 1 for word_hash in set(hashes[n]))
            for bit in range(64)
        ]
        assert [simhash >> bit & 1 for bit in range(64)] == [
            2 * count > n_features for count in bit_counts
        ]

    bit_flips = " ^ ".join(f"shiftleft(1L, hash(id, {n}))" for n in range(BLOCKS - 1))
    pairs = spark.range(5_000).selectExpr(
        "id", "xxhash64(id) AS a", f"xxhash64(id) ^ {bit_flips} AS b"
    )
    assert pairs.filter(
        ~arrays_overlap(*(pigeonhole_blocks(x, "id") for x in "ab"))
    ).isEmpty()


@pytest.mark.parametrize("percent", [0, 40, 60, 80, 100])
def test_finds_all_similar_pairs_among_short_and_repetitive_lines(spark, percent):
    rows = []
    for n in range(90):
        words = random_words(("pair", n), 4 + n % 23, (3, 30, 5_000)[n % 3])
        variant = edited(words, n, 1 + len(words) * (n % 4) // 8)
        rows += [(n, " ".join(words)), (-1 - n, " ".join(variant))]
    actual = dedupe_lines(documents(spark, rows), min_similarity=percent / 100)
    assert_same_rows(actual, list(brute_force(rows, percent)))


def test_fingerprints_cover_all_words_of_a_very_long_line(spark):
    line = " ".join(random_words(1, 150_000, 10**9))
    docs = documents(spark, enumerate([line, line.upper(), f"{line}x"]))
    lower, upper, changed = sorted(fingerprint_lines(docs).collect())
    assert lower.line_hash == upper.line_hash != changed.line_hash
    assert line == lower.line == upper.line != changed.line


def test_duplicate_rows_are_fingerprinted_once(spark):
    (fingerprint,) = fingerprint_lines(
        documents(spark, [(None, REPEATED_TEXT)] * 5_000)
    ).collect()
    assert (
        fingerprint
        == fingerprint_lines(documents(spark, [(None, REPEATED_TEXT)])).first()
    )


def test_edge_case_rows(odd_documents):
    expected = [
        {"doc_id": doc_id, "text": text, "n_lines": 0, "removed_lines": []}
        | ({} if text is None else {"n_lines": text.count("\n") + 1})
        | (
            {"text": "", "removed_lines": [0]}
            if (doc_id, text) == (None, REPEATED_TEXT)
            else {}
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(dedupe_lines(odd_documents), expected)
    is_emptied = isnull("doc_id") & isnotnull("text")
    assert_same_rows(
        drop_repeated_lines(odd_documents),
        collect_rows(odd_documents.filter(~is_emptied)),
    )


def test_empty_input(no_documents):
    assert dedupe_lines(no_documents).isEmpty()
