"""Synthetic test corpora and pure-Python reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from furrow.workspace import create_small_df


def random_words(seed: object, length: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def edited(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = [f"new{rng.randrange(10**6)}"] * num_added
    return words


REPEATED_TEXT = " ".join(random_words("repeated", 30))
LONG_TEXT = "\n".join(
    " ".join(random_words(("long", line), 50_000)) for line in range(8)
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "?! ... --"),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (None, REPEATED_TEXT),
    (None, None),
    (6, "Öl ÖL öl İ Σ ς \x00 😀 日本語"),
    (6, "same id, another text"),
    (-(2**63), "one"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, list(rows), "doc_id bigint, text string").coalesce(3)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def connected_components(size: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node from 0 to ``size - 1`` with the smallest node in its connected component."""
    parent = list(range(size))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(size)]
