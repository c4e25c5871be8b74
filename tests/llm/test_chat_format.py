"""Tests reply tree formatting against a brute-force leaf-to-root traversal of synthetic data."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from furrow.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from furrow.llm.reply_trees import turns_to_threads
from furrow.workspace import create_small_df
from tests.llm.corpora import LONG_TEXT
from tests.llm.test_conversation_repair import TURN_SCHEMA, group_sorted_turns
from tests.support import assert_same_rows, collect_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
CHATML_TEMPLATE = ChatTemplate(
    "", "<|im_start|>", "\n", "<|im_end|>", ("<|endoftext|>",)
)


def make_messages_df(spark, rows):
    return create_small_df(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 depth", "2 rank", "3 stop"
    )


def parse_formatted(formatted_df, template=ChatTemplate()):
    text = col("formatted")
    spans = col("loss_spans")
    parsed_cols = {
        "turns": parse_turns(text, template),
        "loss": extract_loss_texts(text, spans, template),
    }
    return formatted_df.withColumns(parsed_cols).drop("formatted", "loss_spans")


def expected_content(path):
    turns = [{"role": role or "", "text": text or ""} for *_, role, text in path]
    return {
        "turns": turns,
        "loss": [turn["text"] for turn in turns if turn["role"] == "assistant"],
    }


def brute_force(rows, branches):
    trees = defaultdict(dict)
    for conv_id, message_id, *message in rows:
        trees[conv_id][message_id] = message
    for conv_id, tree in trees.items():
        paths = []
        for leaf in tree.keys() - {parent for parent, *_ in tree.values()}:
            path = [tree[leaf]]
            while path[0][0] in tree and len(path) <= len(tree):
                path.insert(0, tree[path[0][0]])
            if len(path) <= len(tree):
                paths.append(
                    (-sum(m[1] or 0 for m in path) / len(path), -len(path), leaf, path)
                )
        for rank, (neg_score, _, leaf, path) in enumerate(sorted(paths)[:branches], 1):
            branch = {
                "conv_id": conv_id,
                "rank": rank,
                "leaf_id": leaf,
                "score": -neg_score,
            }
            yield branch | expected_content(path)


def generate_message_trees():
    rng = random.Random(2)
    shapes = [
        (300, lambda n: n - 1),
        (200, lambda n: 0),
        (1, None),
        (64, lambda n: n - 1 & ~1),
    ]
    shapes += [(40, rng.randrange)] * 8 + [(17, lambda n: n - 1)]
    for conv_id, (size, get_parent) in enumerate(shapes):
        for n in range(size):
            # Every second root is an orphan whose parent ID does not exist.
            parent = get_parent(n) if n else [None, 999][conv_id % 2]
            score = rng.choice([None, -1.0, 0.0, 2.0])
            yield conv_id or None, n, parent, score, ["user", "assistant"][
                n % 2
            ], f"Text {n}"
    for n, parent in {1: 2, 2: 3, 3: 1, 4: 3, 5: 5, 6: None}.items():
        yield 99, n, parent, 1.0, "user", "Around in circles"


@pytest.mark.parametrize("branches", [3, None])
def test_selects_top_paths_in_deep_wide_and_malformed_trees(
    spark, no_broadcasts, branches
):
    rows = list(generate_message_trees())
    formatted_df = format_conversations(
        make_messages_df(spark, rows + rows[::7]), branches=branches
    )
    assert_same_rows(parse_formatted(formatted_df), list(brute_force(rows, branches)))


def test_applies_template_and_resolves_conflicting_rows(spark):
    rows = [
        (1, 1, None, float("nan"), "user", "a\\b <s"),
        (1, 2, 1, 4.0, "assistant", "é</s>"),
    ]
    rows += [(1, 2, 7, 0.0, "user", "loses"), (1, None, 1, 1.0, "assistant", "worse")]
    (row,) = collect_rows(format_conversations(make_messages_df(spark, rows)))
    assert row["formatted"] == "<s><|user|>\na\\b <s</s><|assistant|>\né<\\/s></s>"
    assert row["loss_spans"] == [{"start": 36, "stop": 42}] and row["score"] == 2


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML_TEMPLATE], ids=["default", "headed"]
)
def test_escapes_control_tokens_and_round_trips_text(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        *(c[1:] for c in template.controls),
        *"<[\\\\|>\n$😀",
        "|>\n",
    ]
    roles = ["user", "assistant", "assistant", None, "", "a|>\n</s>% +ü"]
    rows = [
        (
            n % 40,
            rng.choice([None, *range(9)]),
            role,
            "".join(rng.choices(fragments, k=n % 13)),
        )
        for n, role in enumerate(rng.choices(roles, k=300))
    ]
    rows += rows[:9] + [(None, 1, "assistant", LONG_TEXT), (None, 2, "assistant", None)]
    formatted_df = format_conversations(
        turns_to_threads(create_small_df(spark, rows, TURN_SCHEMA)), template
    )

    conversations = group_sorted_turns(rows)
    expected = [
        {"conv_id": conv_id} | expected_content(turns)
        for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        parse_formatted(formatted_df, template).select(*expected[0]), expected
    )
    for row in collect_rows(formatted_df):
        counts = [row["formatted"].count(token) for token in template.controls[-3:]]
        assert max(counts) == len(conversations[row["conv_id"]]) and counts[-1] == 0


@pytest.mark.parametrize(
    "markers", [{"turn_end": "##"}, {"turn_end": ""}, {"role_end": "x"}]
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_empty_input(spark):
    assert format_conversations(
        turns_to_threads(create_small_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
