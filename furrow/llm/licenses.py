"""Detect license notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each template word. Each template then indexes
only its highest-IDF words and their positions: just enough that two remain even if a match omits
the maximum number of words allowed. The second pass looks up each document's words in the index.
Postings that agree on the template's start position produce a candidate, which is verified against
the template's required key phrases and the fraction of its words that appear there in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.batches import iter_chunks, plain_words, get_utf8_texts
from furrow.llm.license_notices import NOTICES

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class LicenseTemplate(NamedTuple):
    label: str
    words: list[bytes]
    key_phrases: list[bytes]

    @classmethod
    def parse(cls, label: str, template_text: str) -> LicenseTemplate:
        """Parse a notice template whose required phrases are enclosed in braces."""
        words = plain_words(template_text.encode())
        if not words:
            raise ValueError(f"A template for {label!r} has no words.")
        phrases = re.findall(r"\{(.*?)\}", template_text, re.DOTALL)
        return cls(
            label,
            words,
            [_join_with_padding(plain_words(phrase.encode())) for phrase in phrases],
        )


class LicenseMatch(NamedTuple):
    label: str
    template: int
    start: int
    stop: int
    score: float


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_score: float = 0.8,
) -> DataFrame:
    """Scan each row for ``notices`` and return ``doc_id``, ``n_words`` and ``matches``.

    Each match has a ``label``, a ``template`` index into ``notices``, zero-based ``start`` and
    ``stop`` word offsets, and a ``score``: the fraction of template words matched, which is at
    least ``min_score``. Matches are sorted by start offset and may overlap. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lowercased. A null text has no words.
    Duplicate rows and null IDs get no special handling, and columns other than ``doc_id`` and
    ``text`` are ignored. Texts are never truncated, and empty input returns no rows.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be in (0, 1].")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    templates = [LicenseTemplate.parse(*notice) for notice in notices]
    vocabulary = frozenset(word for template in templates for word in template.words)
    index = TemplateIndex(
        templates, compute_document_frequencies(texts, vocabulary), min_score
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokenized_texts = map(plain_words, get_utf8_texts(chunk))
            results = [(len(words), index.find(words)) for words in tokenized_texts]
            yield pa.record_batch(
                [chunk["doc_id"], *zip(*results)], schema=_SCAN_SCHEMA
            )

    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def compute_document_frequencies(
    texts: DataFrame, vocabulary: frozenset[bytes]
) -> dict[bytes, int]:
    """Count the rows containing each word in ``vocabulary``, omitting words that never occur."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = Counter()
        for chunk in iter_chunks(batches):
            for text in get_utf8_texts(chunk):
                doc_counts.update(vocabulary.intersection(plain_words(text)))
        if doc_counts:
            yield pa.record_batch(
                {"word": list(doc_counts), "documents": list(doc_counts.values())}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, documents bigint"
    )
    return {
        bytes(word): total
        for word, total in partial_counts.groupBy("word").sum().collect()
    }


class TemplateIndex:
    """Inverted index from rare words to their positions in the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        frequencies: Mapping[bytes, int],
        min_score: float,
    ):
        self.templates = templates
        self.needed = [math.ceil(round(min_score * len(t.words), 9)) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_idx, (_, words, _) in enumerate(templates):
            rarest_first = sorted(
                enumerate(words), key=lambda item: frequencies.get(item[1], 0)
            )
            for offset, word in rarest_first[
                : len(words) - self.needed[template_idx] + 2
            ]:
                self.postings.setdefault(word, []).append((template_idx, offset))

    def find(self, words: list[bytes]) -> list[LicenseMatch]:
        if self.postings.keys().isdisjoint(words):
            return []
        verified = filter(
            None, (self._verify(words, *candidate) for candidate in self._places(words))
        )
        by_score = sorted(verified, key=lambda match: (match.score, match.stop))
        best_matches = {(match.start, match.template): match for match in by_score}
        return [best_matches[key] for key in sorted(best_matches)]

    def _slack(self, template_idx: int) -> int:
        """Return how many words a match may omit, which also bounds its shift from insertions."""
        return len(self.templates[template_idx].words) - self.needed[template_idx]

    def _places(self, words: list[bytes]) -> set[tuple[int, int]]:
        """Return candidate ``(template index, start)`` pairs on which two postings agree.

        A single posting is enough if the template requires only one matching word.
        """
        postings = self.postings
        starts_by_template = defaultdict(list)
        for position in [
            position for position, word in enumerate(words) if word in postings
        ]:
            for template_idx, offset in postings[words[position]]:
                starts_by_template[template_idx].append(position - offset)
        candidates = set()
        for template_idx, starts in starts_by_template.items():
            starts.sort()
            next_starts = starts[1:] if self.needed[template_idx] > 1 else starts
            slack = self._slack(template_idx)
            candidates.update(
                (template_idx, a) for a, b in zip(starts, next_starts) if b - a <= slack
            )
        return candidates

    def _verify(
        self, words: list[bytes], template_idx: int, start: int
    ) -> LicenseMatch | None:
        label, template_words, key_phrases = self.templates[template_idx]
        region_start = max(start - self._slack(template_idx), 0)
        region = words[
            region_start : start + len(template_words) + self._slack(template_idx)
        ]
        region_text = _join_with_padding(region)
        if not all(phrase in region_text for phrase in key_phrases):
            return None
        *blocks, _ = SequenceMatcher(
            None, region, template_words, autojunk=False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        if n_matched < self.needed[template_idx]:
            return None
        stop = region_start + blocks[-1].a + blocks[-1].size
        return LicenseMatch(
            label,
            template_idx,
            region_start + blocks[0].a,
            stop,
            n_matched / len(template_words),
        )


def _join_with_padding(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
