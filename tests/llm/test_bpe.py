"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import random
import unicodedata

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from furrow.llm import bpe
from furrow.workspace import create_small_df
from tests.llm.corpora import documents
from tests.support import assert_same_rows, collect_rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def assert_matches_tiktoken(docs_df, vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    texts = [(row["doc_id"], row["text"] or "") for row in collect_rows(docs_df)]
    expected = [
        {
            "doc_id": doc_id,
            "ids": reference_encoding.encode_ordinary(text),
            "decoded": text.encode(),
        }
        for doc_id, text in texts
    ]
    assert_same_rows(bpe.encode(docs_df, vocabulary, round_trip=True), expected)


def test_sample_documents(spark, sample_tables, vocabulary):
    assert_matches_tiktoken(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), vocabulary
    )


def test_edge_cases_and_empty_input(odd_documents, no_documents, vocabulary):
    assert_matches_tiktoken(odd_documents, vocabulary)
    assert_matches_tiktoken(no_documents, vocabulary)


def test_whitespace_special_tokens_and_long_runs(spark, vocabulary):
    rng = random.Random(1)
    fragments = [*" \t\n\r\x0b\x1c\x1f\x85\xa0 　﻿▁Āé٣²'sA1."]
    fragments += ["'ll", "<unk>", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += ["a" * 20_001, " " * 5_000 + "x", "=" * 3_333, "日本" * 2_000]
    assert_matches_tiktoken(documents(spark, enumerate(texts)), vocabulary)


def test_assigned_code_points_match_tiktoken(spark, vocabulary):
    characters = map(chr, range(0x34000))
    characters = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "'s".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert_matches_tiktoken(documents(spark, enumerate(texts)), vocabulary)


def test_code_points_from_newer_unicode_versions_match_tiktoken(spark, vocabulary):
    unassigned = [
        char for char in map(chr, range(0x40000)) if unicodedata.category(char) == "Cn"
    ]
    texts = [
        "'s".join(unassigned[start : start + 500])
        for start in range(0, len(unassigned), 500)
    ]
    texts += ["\u0558's", "ab\u0558cd 1\u05582 \u0558!", "ab cd's", "\u0558's"]
    assert_matches_tiktoken(documents(spark, enumerate(texts)), vocabulary)


def test_rank_gaps_unreachable_tokens_and_capture_groups(spark):
    vocabulary = bpe.Vocabulary(
        {b"bc": 300, b"ab": 400, b"xyz": 500, **BYTE_VOCABULARY}, r"(\w)\w*|\W"
    )
    assert_matches_tiktoken(documents(spark, [(1, "abc ab xyz xyzx")]), vocabulary)


def test_model_scores_pieces_by_negative_rank(vocabulary):
    model = SentencePieceProcessor(model_proto=bpe.serialize_model(vocabulary))
    assert [model.get_score(piece_id) for piece_id in (0, 262, 50_255)] == [
        0,
        -262,
        -50_255,
    ]
    assert model.unk_id() == len(vocabulary.ranks)


def test_decodes_edge_case_token_ids(spark):
    ids = [[104, 300], [255], [], None, [None], [-1], [299], [301]]
    encoded_df = create_small_df(
        spark, list(enumerate(ids)), "doc_id bigint, ids array<int>"
    ).coalesce(1)
    decoded_rows = collect_rows(
        bpe.decode(encoded_df, bpe.Vocabulary({**BYTE_VOCABULARY, b"ello": 300}))
    )
    assert [row["decoded"] for row in decoded_rows] == [
        b"hello",
        b"\xff",
        b"",
        *[None] * 5,
    ]


def test_rejects_vocabulary_with_missing_bytes(no_documents):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(no_documents, bpe.Vocabulary({b"a": 0}))
