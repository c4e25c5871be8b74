"""Compare conversation repairs with a brute-force search over edit scripts, using synthetic turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pandas as pd
import pytest

from furrow.llm import conversation_repair
from furrow.llm.conversation_repair import (
    repair_conversations,
    get_repaired_turns,
    summarize_repairs,
)
from furrow.workspace import create_small_df
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_sorted_turns(rows):
    """Group (turn, role, text) records by conversation, sorted with nulls first."""
    conversations = defaultdict(list)
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(v is not None, v) for v in row[1:]]
    ):
        conversations[conv_id].append(turn)
    return conversations


def detect_faults(turns):
    seen = set()
    for _, role, text in turns:
        content = (text or "").strip(" \t\n\x0b\x0c\r")
        checks = {"blank": not content, "duplicate": (role, text) in seen}
        checks["truncated"] = not content.endswith(tuple(".!?"))
        seen.add((role, text))
        yield next((fault for fault, detected in checks.items() if detected), None)


def find_min_cost_repair(turns, faults):
    """Search edit scripts by cost, then lexicographically, until one yields a valid conversation."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, consumed, initials, lines = heapq.heappop(heap)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(lines)
        edits = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if consumed < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", consumed + 1, initials, lines))
            (_, original_role, text), penalty = turns[consumed], 3 * (
                faults[consumed] == "truncated"
            )
            if faults[consumed] in (None, "truncated"):
                edits.append(("K", penalty, 1, original_role or "?", text))
                edits += [
                    ("R", 3 + penalty, 1, role, text) for role in ("user", "assistant")
                ]
        for edit, edit_cost, step, role, text in edits:
            next_output = initials + role[0], (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, audit + edit, consumed + step, *next_output)
            )


def brute_force(rows, conv_ids):
    conversations = group_sorted_turns(rows)
    for conv_id in set(conv_ids):
        turns = conversations[conv_id]
        faults = list(detect_faults(turns))
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        initials = [(role or "")[:1] for _, role, _ in turns]
        cost, audit, transcript = find_min_cost_repair(turns, faults)
        yield {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{
                fault: faults.count(fault)
                for fault in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
        }


def assert_min_cost_repairs(spark, rows, **options):
    turns_df = create_small_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS fault", "2 AS block", "3 AS edit"
    )
    conv_ids = [row[0] for row in rows] + [-5]
    conv_ids_df = create_small_df(
        spark, [(conv_id,) for conv_id in conv_ids], "conv_id bigint"
    )
    summary_df = summarize_repairs(
        repair_conversations(turns_df, **options), conv_ids_df
    )
    assert_same_rows(summary_df, list(brute_force(rows, conv_ids)))


def test_all_short_conversations_match_brute_force(spark):
    turn_types = [
        *product(["system", "user", "assistant", "tool"], ["Fine.", "Cut"]),
        ("user", None),
    ]
    conversations = (
        sequence
        for length in range(1, 5)
        for sequence in product(turn_types, repeat=length)
    )
    rows = [
        (conv_id, turn, role, text and f"{turn} {text}")
        for conv_id, sequence in enumerate(conversations)
        for turn, (role, text) in enumerate(sequence)
    ]
    assert_min_cost_repairs(spark, rows)


@pytest.mark.parametrize("held_bytes", [0, 20_000, 10**9])
def test_long_conversations_across_batches_and_spills(spark, settings, held_bytes):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    rng = random.Random(4)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool"]
    rows = [
        (
            n,
            rng.randrange(2 * size),
            rng.choice(roles),
            f"{rng.randrange(size)}{suffix}",
        )
        for n, size in enumerate([900, 3, 70, 1, 24, 46] + [9] * 30)
        for suffix in rng.choices(["?", ". \n", ""], k=size)
    ]
    # The optimal role reassignments for these turns cannot be determined until the last turn.
    rows += [(99, turn, "user", f"{turn}.") for turn in range(301)]
    assert_min_cost_repairs(spark, rows, held_bytes=held_bytes)


def test_large_conversation_is_emitted_in_bounded_blocks():
    def generate_batches():
        for n in range(50):
            columns = {"initial": ["u", "a"] * 50, "fault": None, "text": b"x" * 1_000}
            yield pd.DataFrame(columns | {"is_last": [False] * 99 + [n == 49]})

    sizes = [
        len(block)
        for block in conversation_repair._search_moves(
            generate_batches(), held_bytes=250_000
        )
    ]
    assert sum(sizes) == 5_000 and max(sizes) == 300


def test_get_repaired_turns_applies_edits(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", " "),
    ]
    rows += [(1, 4, "assistant", "Hello!"), (1, 5, "user", "Why?")]
    repaired_df = get_repaired_turns(
        repair_conversations(create_small_df(spark, rows, TURN_SCHEMA))
    )
    assert repaired_df.orderBy("place").select("role", "text").collect() == [
        *[("system", "Be brief."), ("user", ""), ("assistant", "Hello!")],
        *[("user", "Why?"), ("assistant", "")],
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, None, "user", "Hi."),
        (None, 2**62 + 1, "", "So?"),
    ]
    rows += [
        (None, 2**62 + 4, "ai", "Ünï\x00😀!\x0b"),
        (2**63 - 1, None, "User", "\xa0"),
    ]
    rows += [(2**63 - 2, 1, "user", "Same.")] * 3 + [
        (2**63 - 2, 1, "assistant", LONG_TEXT)
    ]
    assert_min_cost_repairs(spark, rows)


def test_empty_input(spark):
    assert_min_cost_repairs(spark, [])
