"""Exact edit distance between arrays of words, using only built-in DataFrame functions.

Each word is encoded as one character, so Spark's Levenshtein function counts word-level edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    get,
    lit,
    lpad,
    pmod,
    reverse,
    size,
    sort_array,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from furrow.llm.tables import bind_once

# The 2 ** 20 code points starting here are all valid characters.
FIRST_CODE_POINT = 2**16
# Array length from which shortcuts that avoid the quadratic distance computation pay off.
LONG_ARRAY_THRESHOLD = 300

_BinaryPredicate = Callable[[Column, Column], Column]


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two arrays differ by at most ``max_edits`` insertions, deletions and substitutions.

    Long arrays have their common prefix and suffix stripped, and skip the Levenshtein computation
    if substitutions alone stay within the limit.
    """

    def check_pair(a: Column, b: Column) -> Column:
        return (
            when(size(array_except(a, b)) > max_edits, False)
            .when(size(a) < LONG_ARRAY_THRESHOLD, check_levenshtein(a, b))
            .otherwise(
                _strip_prefix_and_reverse(
                    a, b, lambda a, b: _strip_prefix_and_reverse(a, b, check_trimmed)
                )
            )
        )

    def check_trimmed(a: Column, b: Column) -> Column:
        mismatches = size(array_remove(_elementwise_equal(a, b), True))
        return when(mismatches <= max_edits, True).otherwise(check_levenshtein(a, b))

    def check_levenshtein(a: Column, b: Column) -> Column:
        def is_within_limit(encoded: Column) -> Column:
            encoded_pair = F.left(encoded, size(a)), substr(encoded, size(a) + 1)
            return call_function("levenshtein", *encoded_pair, max_edits) >= 0

        return bind_once(
            bind_once(concat(a, b), _encode_words_as_chars), is_within_limit
        )

    return _bind_pair(left, right, check_pair)


def max_removable_words(words: Column, max_edits: Column) -> Column:
    """Return the maximum number of distinct words that ``max_edits`` edits can remove.

    Each occurrence costs one edit, so a repetitive array can lose only a few of its rarest words.
    """

    def compute_bound(sorted_words: Column) -> Column:
        def mark_run_end(word: Column, index: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_words, index + 1)), index + 1)

        return bind_once(
            array_compact(transform(sorted_words, mark_run_end)), count_removable
        )

    def count_removable(run_ends: Column) -> Column:
        word_counts = transform(
            run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(0))
        )
        return aggregate(sort_array(word_counts), array(lit(0), lit(0)), accumulate)[0]

    def accumulate(acc: Column, count: Column) -> Column:
        words_removed = acc[0] + 1
        edits_used = acc[1] + count
        return when(
            edits_used <= max_edits, array(words_removed, edits_used)
        ).otherwise(acc)

    return bind_once(sort_array(words), compute_bound)


def _bind_pair(a: Column, b: Column, func: _BinaryPredicate) -> Column:
    return zip_with(array(a), array(b), func)[0]


def _elementwise_equal(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda word, other_word: word.eqNullSafe(other_word))


def _strip_prefix_and_reverse(a: Column, b: Column, func: _BinaryPredicate) -> Column:
    """Strip the common prefix, reverse both arrays and apply ``func``. Nest to trim both ends."""

    def apply_to_suffixes(first_mismatch: Column) -> Column:
        suffixes = (
            reverse(F.slice(words, first_mismatch, size(words))) for words in (a, b)
        )
        return _bind_pair(*suffixes, func)

    matches = array_append(_elementwise_equal(a, b), False)
    return bind_once(array_position(matches, False).cast("int"), apply_to_suffixes)


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character by hash, or by vocabulary index if any hashes collide."""

    def resolve_collisions(vocabulary: Column, hash_codes: Column) -> Column:
        index_codes = transform(
            words, lambda w: F.hex(array_position(vocabulary, w) + FIRST_CODE_POINT)
        )
        is_collision_free = size(array_distinct(hash_codes)) == size(vocabulary)
        return when(is_collision_free, concat_ws("000", lit(""), hash_codes)).otherwise(
            array_join(transform(index_codes, lambda code: lpad(code, 8, "0")), "")
        )

    # Every hash code has exactly five hex digits.
    hash_codes = transform(
        words,
        lambda w: F.hex(pmod(F.hash(w), 2**20 - FIRST_CODE_POINT) + FIRST_CODE_POINT),
    )
    hex_string = _bind_pair(array_distinct(words), hash_codes, resolve_collisions)
    return decode(unhex(hex_string), "UTF-32")
