"""Format the best paths of reply trees as training text, using only DataFrame functions.

Each turn is rendered as its role and text between delimiters. To prevent delimiter injection,
every control string in the text is escaped with a backslash after its first character. If there
are already backslashes there, one more is added, so escaping is reversible. All other text is
left unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    lag,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from furrow.llm.reply_trees import MESSAGE_KEY, Threads, select_best_paths
from furrow.llm.tables import bind_to_session, with_shuffle_cleanup, bind_once
from furrow.operators.joins import lookup_join

# Indexing into a string is linear in the offset, so long texts are split into fixed-size pages.
PAGE_CHARS = 2_048


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a conversation: ``begin`` once, then three around each turn's role and text.

    ``reserved`` lists additional control strings that must not reach the tokenizer unescaped.
    """

    begin: str = "<s>"
    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        if not self.turn_end or not re.match(r"[^\w.*%+-]", self.role_end):
            raise ValueError(
                "Turns need an end, and roles one that no encoded role can hold."
            )
        first_chars = {control[0] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or first_chars.intersection(control[1:])
            ):
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or an opener."
                )

    @property
    def controls(self) -> list[str]:
        return list(
            filter(None, [self.begin, self.turn_start, self.turn_end, *self.reserved])
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._any_control(r"{}(?=\\*+{})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._any_control(r"\\(?<={}\\)(?=\\*+{})"), "")

    def _any_control(self, pattern: str) -> str:
        """Build a regex alternation from each control string's first character and remainder."""
        return "|".join(
            pattern.format(re.escape(c[0]), re.escape(c[1:])) for c in self.controls
        )


def format_conversations(
    threads: Threads | DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format each path returned by :func:`furrow.llm.reply_trees.select_best_paths`.

    ``threads`` may be a single DataFrame with that function's columns plus ``role`` and ``text``.
    Returns ``conv_id``, ``rank``, ``leaf_id``, ``score``, the ``formatted`` text, and
    ``loss_spans``: the zero-based ``start`` and ``stop`` code point offsets of each assistant text.

    Null texts and roles are treated as empty, and roles are percent-encoded. Rows with the same ids
    are deduplicated, keeping the first by role and text. Texts are never truncated, so a path must
    fit in a single 2 GB value, but trees may be any size. Empty input gives no rows, and other
    columns are ignored.
    """
    replies, messages = threads if isinstance(threads, Threads) else (threads, threads)
    replies = with_shuffle_cleanup(replies.select(*MESSAGE_KEY, "parent_id", "score"))
    paths = bind_to_session(select_best_paths(replies, branches), messages.sparkSession)
    message_texts = messages.select(*MESSAGE_KEY, "role", "text").fillna(
        "", ["role", "text"]
    )

    path_columns = ["conv_id", "rank", "leaf_id", "score"]
    path_window = Window.partitionBy("conv_id", "rank").orderBy("depth", "role", "text")
    turn_header = concat(
        lit(template.turn_start), url_encode("role"), lit(template.role_end)
    )
    cumulative_length = F.sum(F.length("piece")).over(
        path_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = struct((col("stop") - F.length("body")).alias("start"), "stop")
    formatted_turns = (
        lookup_join(message_texts, paths, MESSAGE_KEY)
        .withColumn("depth_before", lag("depth").over(path_window))
        .filter("depth_before IS DISTINCT FROM depth")
        .withColumn("body", template.escape(col("text")))
        .withColumn("piece", concat(turn_header, "body", lit(template.turn_end)))
        .withColumn(
            "stop", cumulative_length + len(template.begin) - len(template.turn_end)
        )
        .withColumn("span", when(col("role") == "assistant", span))
    )
    sorted_turns = sort_array(collect_list(struct("depth", "piece", "span"))).alias(
        "turns"
    )
    return (
        formatted_turns.groupBy(path_columns)
        .agg(sorted_turns)
        .select(
            *path_columns,
            concat_ws("", lit(template.begin), "turns.piece").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = substr(turn, lit(len(template.turn_start) + 1))
        return bind_once(
            split(role_and_text, re.escape(template.role_end), 2),
            lambda parts: struct(
                url_decode(parts[0]).alias("role"),
                template.unescape(parts[1]).alias("text"),
            ),
        )

    turns = substr(formatted, lit(len(template.begin) + 1))
    return transform(
        array_remove(split(turns, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the unescaped text in each of the ``spans``."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            (offset / PAGE_CHARS).cast("int")
            for offset in (span["start"], span["stop"])
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        start = span["start"] % PAGE_CHARS + 1
        length = span["stop"] - span["start"]
        return template.unescape(
            substr(page_text, start.cast("int"), length.cast("int"))
        )

    return bind_once(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0),
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
