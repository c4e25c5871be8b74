"""Test license scanning on synthetic texts."""

import random
from difflib import SequenceMatcher

from hypothesis import given
from hypothesis import strategies as st

from furrow.llm.batches import plain_words
from furrow.llm.license_notices import BASE_NOTICES, NOTICES
from furrow.llm.licenses import (
    LicenseTemplate,
    TemplateIndex,
    compute_document_frequencies,
    scan_licenses,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, random_words, words_of
from tests.support import assert_same_rows, collect_rows

MIT_NOTICE = next(
    notice_text for _, notice_text in NOTICES if "hereby granted, free" in notice_text
)


def build_template_index(notices=NOTICES, frequencies=None):
    return TemplateIndex(
        [LicenseTemplate.parse(*notice) for notice in notices], frequencies or {}, 0.8
    )


def match_labels(text, frequencies=None):
    matches = build_template_index(NOTICES, frequencies).find(
        plain_words(text.encode())
    )
    return [match.label for match in matches]


@given(
    st.lists(
        st.sampled_from("cc by all rights reserved general public license x".split())
    )
)
def test_finds_every_occurrence_of_base_phrases(words):
    phrases = [words_of(notice_text) for _, notice_text in BASE_NOTICES]
    expected = [
        (start, template_id)
        for start in range(len(words))
        for template_id, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]
    matches = build_template_index(BASE_NOTICES).find([word.encode() for word in words])
    assert [(match.start, match.template) for match in matches] == expected


def test_every_notice_matches_its_own_template():
    for template_id, (label, notice_text) in enumerate(NOTICES):
        matches = build_template_index().find(
            plain_words(f"two words {notice_text} more".encode())
        )
        assert (label, template_id, 2, 2 + len(words_of(notice_text)), 1.0) in matches


def test_only_rarest_words_are_indexed():
    frequencies = {b"all": 900, b"rights": 5, b"reserved": 9}
    assert set(build_template_index(BASE_NOTICES[2:], frequencies).postings) == {
        b"rights",
        b"reserved",
    }


@given(st.permutations(sorted(set(plain_words(MIT_NOTICE.encode())))))
def test_reworded_notice_matches_regardless_of_word_frequencies(words_by_frequency):
    reworded = MIT_NOTICE.replace("any person", "anyone at all who is").replace(
        "associated ", ""
    )
    assert match_labels(
        reworded, {word: rank for rank, word in enumerate(words_by_frequency)}
    ) == ["mit"]


def brute_force_best_scores(words, insert_factor):
    """Return each template's best score over all offsets, allowing ``insert_factor * slack`` insertions."""
    best_scores = {}
    for template_id, (_, template_words, phrases) in enumerate(
        LicenseTemplate.parse(*notice) for notice in NOTICES
    ):
        slack = len(template_words) // 5
        max_inserts = len(template_words) // 5 * insert_factor
        for start in range(len(words)):
            window = words[start : start + len(template_words) + max_inserts]
            if all(phrase in b" %b " % b" ".join(window) for phrase in phrases):
                blocks = SequenceMatcher(
                    None, window, template_words, autojunk=False
                ).get_matching_blocks()
                hits = [
                    pos
                    for block in blocks
                    for pos in range(block.a, block.a + block.size)
                ]
                if (
                    len(hits) >= len(template_words) - slack
                    and hits[-1] - hits[0] < len(hits) + max_inserts
                ):
                    best_scores[template_id] = max(
                        best_scores.get(template_id, 0), len(hits) / len(template_words)
                    )
    return best_scores


def test_edited_notice_scores_are_within_brute_force_bounds(spark):
    rng, texts = random.Random(6), []
    for n in range(200):
        words = words_of(rng.choice(NOTICES)[1])
        notice = edited(words, n, rng.randint(0, len(words) // 5))
        texts.append(
            " ".join(
                [*random_words(n, n % 9), *notice, *rng.sample(words, len(words) // 2)]
            )
        )
    actual = collect_rows(scan_licenses(documents(spark, enumerate(texts))))
    assert sum(match["score"] < 1 for row in actual for match in row["matches"]) > 10
    for row in actual:
        scores = dict(
            sorted((match["template"], match["score"]) for match in row["matches"])
        )
        words = plain_words(texts[row["doc_id"]].encode())
        lower_bounds, upper_bounds = (
            brute_force_best_scores(words, insert_factor) for insert_factor in (1, 3)
        )
        assert all(
            scores[template_id] >= score for template_id, score in lower_bounds.items()
        )
        assert all(
            upper_bounds[template_id] >= score for template_id, score in scores.items()
        )


def test_key_phrases_are_necessary_but_not_sufficient():
    assert (
        match_labels(MIT_NOTICE.replace("without restriction", "with restriction"))
        == []
    )
    assert (
        match_labels(
            "Permission is hereby granted, free of charge, without restriction"
        )
        == []
    )
    gpl_v2_notice = "licensed under the GNU General Public License, version 2"
    assert match_labels(gpl_v2_notice) == ["gpl-2.0", "gpl"]


def test_single_word_template():
    matches = build_template_index([("spdx", "SPDX")]).find([b"a", b"spdx", b"spdx"])
    assert [match.start for match in matches] == [1, 2]


def test_finds_notice_at_end_of_long_text(spark):
    docs_df = documents(
        spark, [(1, "all " * 300_000 + "ALL\nRights-reserved"), (2, "rights, rights")]
    )
    match = {
        "label": "reserved",
        "template": 2,
        "start": 300_000,
        "stop": 300_003,
        "score": 1.0,
    }
    assert [row["matches"] for row in collect_rows(scan_licenses(docs_df))] == [
        [match],
        [],
    ]
    frequencies = compute_document_frequencies(
        docs_df, frozenset([b"all", b"rights", b"x"])
    )
    assert frequencies == {b"all": 1, b"rights": 2}


def test_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        {"doc_id": n, "n_words": len(words_of(text)), "matches": []}
        for n, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(odd_documents), expected)
    assert scan_licenses(no_documents).isEmpty()
