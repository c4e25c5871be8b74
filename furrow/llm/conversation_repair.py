"""Repair conversations with the minimum-cost edits that make user and assistant turns alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
This is a four-state automaton, so the minimum-cost edits are a shortest path through its states.

Rows are partitioned by conversation, sorted by turn and streamed through the search, which carries
only its four best paths between Arrow batches. Each row adds a four-byte backpointer. Rows are
buffered in the task until their conversation ends and the path can be backtracked. Oversized
conversations are instead spilled to shared storage in blocks. Each spilled row stores its move for
every possible end state of its block, and a later join selects the move for the actual end state.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    octet_length,
    right,
    row_number,
    rtrim,
    struct,
    try_subtract,
    when,
)

from furrow.llm.batches import with_small_batches
from furrow.llm.tables import (
    MaterializedTable,
    bind_to_session,
    with_shuffle_cleanup,
    store,
)
from furrow.operators.joins import lookup_join

# Edit codes: Delete, Insert, Keep and Reassign role. Retaining a truncated turn adds a penalty.
EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3
FAULT_TYPES = ("blank", "duplicate", "truncated")
WHITESPACE = " \t\n\x0b\x0c\r"
MAX_BUFFER_BYTES = 16 * 2**20

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Number of turns to append to a conversation that ends in each state.
_MISSING_TURNS_BY_STATE = (0, 2, 1, 0)
# A move is one byte: source state + 4 if a turn is inserted first + 8 * the edit's index here.
_ROW_EDITS = "DKR"

# The (state, cost) pairs that have not been pruned, in lexicographic order of their edit codes.
_Frontier = tuple[tuple[int, int], ...]


def repair_conversations(
    turns: DataFrame, held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return one row per edit for an input of ``conv_id``, ``turn``, ``role`` and ``text``.

    The output has ``conv_id``, an increasing ``place``, the ``edit`` code, its ``cost``, and the
    resulting ``turn``, ``role`` and ``text``; inserted turns have a null number and empty text.
    Input rows also get their first ``fault``, whether the transition from the previous role is
    ``illegal``, and the ``gap`` in turn numbers before them. Blank turns and duplicates of an
    earlier role and text are always deleted. A text counts as truncated unless it ends in ``.``,
    ``!`` or ``?``. Roles are compared by their first letter. Ties between equal-cost repairs are
    broken by the lexicographic order of their edit codes.

    Null turn numbers sort first, and ties are ordered by role and text. Null text is blank, a null
    role matches no expected role, and null ids form one conversation. Empty input gives no rows,
    and other columns are ignored. Texts and conversations may be any length: ``held_bytes`` limits
    how much of an unfinished conversation a task buffers, and never affects the result.
    """
    input_turns = turns.select("conv_id", "turn", "role", "text")
    flagged = _flag_faults(with_shuffle_cleanup(with_small_batches(input_turns)))
    # Cast so that pandas does not convert nullable integers to floats or needlessly decode text.
    passthrough_types = {"conv_id": "string", "turn": "string", "text": "binary"}
    search_input = flagged.withColumns(
        {name: col(name).cast(dtype) for name, dtype in passthrough_types.items()}
    )
    fields = [
        *map(" ".join, search_input.dtypes),
        "moves int, block int, lacking int, block_ends binary",
    ]
    search_output = search_input.mapInPandas(
        partial(_search_moves, held_bytes=held_bytes), ", ".join(fields)
    )
    restored_columns = {
        name: col(name).cast(flagged.schema[name].dataType)
        for name in passthrough_types
    }
    moves_df = store(search_output.withColumns(restored_columns), "moves").rows
    return _expand_moves_to_edits(
        _resolve_spilled_moves(bind_to_session(moves_df, turns.sparkSession))
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id``, ``place``, ``role`` and ``text``."""
    return edits.where("edit <> 'D'").select("conv_id", "place", "role", "text")


def summarize_repairs(edits: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Summarize the faults and edits for each distinct ``conv_id`` in ``conv_ids``.

    Returns the counts ``gaps``, ``blank``, ``duplicate``, ``truncated`` and ``illegal``, the total
    ``cost``, the edit codes as ``audit``, and ``repaired_sha256``, a digest of the repaired turns
    as ``role:text`` lines. An id with no rows gets zeros and the digest of the empty string.
    """
    metrics = {
        "gaps": col("gap"),
        **{fault: col("fault") == fault for fault in FAULT_TYPES},
    }
    metrics |= {"illegal": col("illegal"), "cost": col("cost")}
    totals = edits.groupBy("conv_id").agg(
        *(F.sum(metric.cast("bigint")).alias(name) for name, metric in metrics.items())
    )
    line_expr = "IF(edit = 'D', NULL, binary(role || ':' || text)) AS line"
    partitioned = edits.selectExpr("conv_id", "place", "edit", line_expr).repartition(
        "conv_id"
    )
    id_field = partitioned.schema["conv_id"].simpleString()
    digests = partitioned.sortWithinPartitions("conv_id", "place").mapInArrow(
        _compute_digests, f"struct<{id_field}, audit: string, repaired_sha256: string>"
    )
    with_totals = lookup_join(
        conv_ids.select("conv_id").distinct(), totals, "conv_id", "left"
    )
    summary = lookup_join(with_totals, digests, "conv_id", "left")
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return summary.fillna(dict.fromkeys(metrics, 0) | defaults)


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Sort the turns and flag their faults. Both windows and the search share one shuffle."""
    trimmed_text = rtrim(coalesce("text", lit("")), lit(WHITESPACE))
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        when(trimmed_text == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~right(trimmed_text, lit(1)).isin(*".!?"), "truncated")
    )
    sort_columns = ["turn", "role", "text", "is_repeat"]
    turn_window = Window.partitionBy("conv_id").orderBy(*sort_columns)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role_transition = concat(lag("initial").over(turn_window), "initial")
    turn_delta = try_subtract(col("turn").cast("bigint"), lag("turn").over(turn_window))
    return (
        turns.repartition("conv_id")
        .withColumn("is_repeat", row_number().over(duplicate_window) > 1)
        .withColumns({"fault": fault, "initial": expr("coalesce(left(role, 1), '')")})
        .withColumns(
            {
                "illegal": coalesce(
                    ~role_transition.isin("su", "ua", "au"), lit(False)
                ),
                "gap": greatest(turn_delta - 1, lit(0)),
                "is_last": isnull(lead("initial").over(turn_window)),
            }
        )
        .withColumn("position", count("*").over(running_window))
        .sortWithinPartitions("conv_id", *sort_columns)
        .drop("is_repeat")
    )


def _get_expected_turn(state: int) -> tuple[str, int]:
    """Return the initial of the next expected role and the state after its turn."""
    return ("a", _AFTER_ASSISTANT) if state == _AFTER_USER else ("u", _AFTER_USER)


def _iter_candidate_edits(
    state: int, initial: str, fault: str
) -> Iterator[tuple[str, int]]:
    """Yield a row's candidate edit sequences and next states. Longer ones are never optimal."""
    yield "D", state
    if fault in ("blank", "duplicate"):
        return
    if state == _START and initial == "s":
        yield "K", _AFTER_SYSTEM
    for insert_prefix in ("", "I"):
        expected_initial, state = _get_expected_turn(state)
        yield insert_prefix + ("K" if initial == expected_initial else "R"), state


@cache
def _advance_frontier(
    frontier: _Frontier, initial: str, fault: str
) -> tuple[_Frontier, int]:
    """Return the frontier after a row, and a backpointer packing the best move into each state."""
    candidates = []
    for rank, (state, cost) in enumerate(frontier):
        for edits, next_state in _iter_candidate_edits(state, initial, fault):
            penalty = TRUNCATION_COST * (fault == "truncated" and edits != "D")
            total_cost = cost + sum(map(EDIT_COSTS.get, edits)) + penalty
            candidates.append((total_cost, rank, edits, next_state, state))
    best_by_state = {
        candidate[3]: candidate for candidate in sorted(candidates, reverse=True)
    }
    # A state trailing by more than two inserts and a delete can never become optimal. Pruning such
    # states keeps the number of distinct frontiers small.
    min_cost = min(candidates)[0]
    prune_threshold = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]
    next_frontier, backpointer = [], 0
    for total_cost, _, edits, next_state, state in sorted(
        best_by_state.values(), key=itemgetter(1, 2)
    ):
        if total_cost - min_cost <= prune_threshold:
            next_frontier.append((next_state, total_cost - min_cost))
            backpointer |= (
                state + 4 * ("I" in edits) + 8 * _ROW_EDITS.index(edits[-1])
            ) << 8 * next_state
    return tuple(next_frontier), backpointer


class _RepairSearch:
    """Shortest-path search over one conversation, holding the backpointers since the last spill."""

    def __init__(self) -> None:
        self.frontier: _Frontier = ((_START, 0),)
        self.pointers: list[int] = []
        # The start state of each spilled block, indexed by block and then by end state.
        self.block_starts: list[bytes] = []

    def read(self, initial: str, fault: str) -> None:
        self.frontier, backpointer = _advance_frontier(self.frontier, initial, fault)
        self.pointers.append(backpointer)

    def spill(self) -> dict:
        """Close the current block; return its index and its rows' moves for all four end states."""
        paths, start_states = zip(*map(self._trace, _STATES))
        self.block_starts.append(bytes(start_states))
        self.pointers = []
        moves = [
            int.from_bytes(bytes(row_moves), "little") for row_moves in zip(*paths)
        ]
        return {"moves": moves, "block": len(self.block_starts) - 1}

    def finish(self) -> list[tuple[int, int, bytes | None]]:
        """Return each buffered row's move.

        The last entry also has the number of missing turns and each spilled block's end state.
        """
        state, _ = min(
            self.frontier,
            key=lambda entry: entry[1]
            + EDIT_COSTS["I"] * _MISSING_TURNS_BY_STATE[entry[0]],
        )
        missing_turns = _MISSING_TURNS_BY_STATE[state]
        block_ends = bytearray()
        (*moves, last_move), state = self._trace(state)
        for start_states in reversed(self.block_starts):
            block_ends.append(state)
            state = start_states[state]
        return [
            *((move, 0, None) for move in moves),
            (last_move, missing_turns, bytes(block_ends[::-1])),
        ]

    def _trace(self, state: int) -> tuple[list[int], int]:
        moves = []
        for backpointer in reversed(self.pointers):
            moves.append(backpointer >> 8 * state & 255)
            state = moves[-1] & 3
        return moves[::-1], state


def _search_moves(
    frames: Iterator[pd.DataFrame], held_bytes: int
) -> Iterator[pd.DataFrame]:
    search, buffer = _RepairSearch(), []
    for frame in frames:
        resolved_moves = []
        initials = frame.initial.where(frame.initial.isin(["s", "u", "a"]), "")
        for initial, fault, is_last in zip(
            initials, frame.fault.fillna(""), frame.is_last
        ):
            search.read(initial, fault)
            if is_last:
                resolved_moves += search.finish()
                search = _RepairSearch()

        rows = pd.concat([*buffer, frame], ignore_index=True)
        if resolved_moves:
            moves = pd.DataFrame(
                resolved_moves, columns=["moves", "lacking", "block_ends"]
            )
            yield rows[: len(resolved_moves)].assign(block=-1, **moves)
        pending_rows = rows[len(resolved_moves) :]
        buffer = [pending_rows] if len(pending_rows) else []
        if buffer and pending_rows.memory_usage(deep=True).sum() > held_bytes:
            yield buffer.pop().assign(lacking=0, block_ends=None, **search.spill())


def _resolve_spilled_moves(moves_df: DataFrame) -> DataFrame:
    """Add each row's ``move``. Spilled rows use the move for their block's actual end state."""
    end_states_expr = (
        "posexplode(regexp_extract_all(hex(block_ends), '0(.)')) AS (block, end_state)"
    )
    end_states = MaterializedTable(
        moves_df.where("length(block_ends) > 0").selectExpr("conv_id", end_states_expr)
    )
    lookup_df = end_states.join_side(
        64 + octet_length(concat_ws("", col("conv_id").cast("string")))
    )
    joined = lookup_join(moves_df, lookup_df, ["conv_id", "block"], "left")
    return joined.withColumn(
        "move", expr("(moves >> 8 * int(coalesce(end_state, '0'))) & 255")
    )


def _expand_moves_to_edits(moves_df: DataFrame) -> DataFrame:
    """Expand each move into an optional leading insert, the row's edit and any trailing inserts."""
    has_insert = expr("move & 4 > 0")
    expects_user = expr(f"move & 3 <> {_AFTER_USER}")
    row_edit = expr(f"substr('{_ROW_EDITS}', (move >> 3) + 1, 1)")

    def get_role(is_user: Column) -> Column:
        return when(is_user, "user").otherwise("assistant")

    def build_edit(offset: int, initial: Column, new_role: Column) -> Column:
        place = (2 * col("position") + offset).alias("place")
        return struct(place, initial.alias("edit"), new_role.alias("new_role"))

    row_role = when(row_edit == "R", get_role(expects_user != has_insert)).otherwise(
        col("role")
    )
    edits = array(
        when(has_insert, build_edit(-1, lit("I"), get_role(expects_user))),
        build_edit(0, row_edit, row_role),
        when(col("lacking") > 1, build_edit(1, lit("I"), lit("user"))),
        when(col("lacking") > 0, build_edit(2, lit("I"), lit("assistant"))),
    )
    cost_cases = " ".join(
        f"WHEN '{edit_code}' THEN {cost}" for edit_code, cost in EDIT_COSTS.items()
    )
    penalty_expr = (
        f"IF(fault = 'truncated' AND edit IN ('K', 'R'), {TRUNCATION_COST}, 0)"
    )
    return moves_df.select("*", inline(array_compact(edits))).selectExpr(
        "conv_id",
        "place",
        "edit",
        f"CASE edit {cost_cases} END + {penalty_expr} AS cost",
        "IF(edit = 'I', NULL, turn) AS turn",
        "new_role AS role",
        "IF(edit = 'I', '', text) AS text",
        *(
            f"IF(edit = 'I', NULL, {name}) AS {name}"
            for name in ("fault", "illegal", "gap")
        ),
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type = None

    def iter_rows() -> Iterator[tuple]:
        nonlocal id_type
        for batch in batches:
            id_type = batch["conv_id"].type
            yield from zip(
                *(batch[name].to_pylist() for name in ("conv_id", "edit", "line"))
            )

    def compute_digest(conv_id: object, edits: Iterator[tuple]) -> tuple:
        audit = bytearray()
        hasher = hashlib.sha256()
        separator = b""
        for _, edit_code, line in edits:
            audit.append(ord(edit_code))
            if line is not None:
                hasher.update(separator + line)
                separator = b"\n"
        return conv_id, audit.decode(), hasher.hexdigest()

    digests = (
        compute_digest(*conversation)
        for conversation in groupby(iter_rows(), itemgetter(0))
    )
    while output_rows := list(islice(digests, 10_000)):
        ids, *string_columns = zip(*output_rows)
        columns = [pa.array(ids, id_type), *map(pa.array, string_columns)]
        yield pa.record_batch(columns, ["conv_id", "audit", "repaired_sha256"])
