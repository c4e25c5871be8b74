"""Skew-resistant joins and unions that spread keys with many input or output rows across tasks.

Spark splits a skewed join partition only if both sides come directly from a shuffle, which
:func:`lookup_join` guarantees. However, it detects skew from input bytes, and cannot split a chain
of joins that share a partitioning. Enrichment joins therefore first compute each key's output row
count. Non-skewed keys use the cheap join chain, and skewed keys (``floods``) are salted into evenly
sized buckets. A table is not recounted if its :mod:`furrow.operators.key_statistics` are provided.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    xxhash64,
)

from furrow.functions.values import quoted
from furrow.operators.cleaning import fill_missing
from furrow.operators.columns import (
    drop_columns,
    rename_columns,
    require_columns,
    select_columns,
)
from furrow.operators.key_filters import (
    bloom_filter,
    collect_keys_if_small,
    list_filter,
    exclusion_filter,
)
from furrow.operators.key_statistics import KeyStatistics, count_keys
from furrow.workspace import materialize

Keys = str | Sequence[str]

LEFT_SUFFIX, RIGHT_SUFFIX = "_x", "_y"

# A key that produces at least this many joined rows is considered skewed.
FLOOD_ROWS = 10_000
BROADCAST_FLOOD_BYTES = 16 * 2**20


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns.

    Null-safe keys are partitioned differently from plain ones. Each side therefore gets its
    own shuffle even directly after an aggregation, so Spark can still split skewed partitions.
    """
    require_columns(left, _as_key_list(on))
    right_keys = {key: f"_right_{key}" for key in _as_key_list(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    joined = left.join(rename_columns(right, right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def find_skewed_keys(
    tables: Sequence[DataFrame | KeyStatistics | None],
    on: Keys,
    held_by: DataFrame | None = None,
) -> DataFrame | None:
    """Return the keys that produce at least ``FLOOD_ROWS`` rows when ``tables`` are left-joined.

    Returns None if there are no such keys. A table may be replaced with its statistics, or with
    None if its keys are unique. If all tables are, no Spark job runs and the result may be empty.
    Otherwise the remaining tables are counted once and the result is materialized. With
    ``held_by``, only keys present in that table are returned. ``_parts`` holds the number of salt
    values per table needed for each salt combination to produce at most ``FLOOD_ROWS`` rows.
    """

    def filter_to_present_keys(floods: DataFrame) -> DataFrame:
        return lookup_join(
            select_columns(held_by, _as_key_list(on)), floods, on
        ).distinct()

    known_stats = [table for table in tables if isinstance(table, KeyStatistics)]
    if any(isinstance(table, DataFrame) for table in tables):
        prepare_for_join = _materialize_if_nonempty
    elif math.prod(stats.most_rows for stats in known_stats) < max(FLOOD_ROWS, 2):
        return None
    else:
        # A product of n counts can reach the threshold only if one count reaches its n-th root,
        # which bounds the size of the skewed key table.
        estimated_bytes = sum(
            stats.bytes_from(int(FLOOD_ROWS ** (1 / len(known_stats))))
            for stats in known_stats
        )
        prepare_for_join = (
            broadcast
            if estimated_bytes <= BROADCAST_FLOOD_BYTES
            else lambda floods: floods
        )
    skewed_keys = prepare_for_join(
        _floods(
            _count_rows_per_table(_union_key_counts(tables, on), len(tables)),
            on,
            len(tables),
        )
    )
    return (
        skewed_keys
        if skewed_keys is None or held_by is None
        else prepare_for_join(filter_to_present_keys(skewed_keys))
    )


class BridgeSkewedKeys(NamedTuple):
    """Skewed keys for the join of a bridge table to another table, and for the downstream joins."""

    of_link: DataFrame | None
    of_joins: DataFrame | None


def find_bridge_skewed_keys(
    tables: Sequence[DataFrame | None],
    on: Keys,
    bridge_index: int,
    other: DataFrame,
    bridge_key: Keys,
) -> BridgeSkewedKeys:
    """Like :func:`find_skewed_keys`, when ``tables[bridge_index]`` is first joined to ``other``.

    ``on`` and ``bridge_key`` are counted in one shuffle, without running the bridge join, and keys
    that produce multiple rows are materialized. The bridge table's keys are read again only if the
    maximum counts make skew possible, to add the rows that each key gains from that join.
    """
    num_tables = len(tables)
    keys = map(quoted, _as_key_list(on))
    bridge_keys = map(quoted, _as_key_list(bridge_key))
    tagged = union_sources(
        _union_key_counts(tables, on).withColumn("_is_link", lit(False)),
        _union_key_counts([tables[bridge_index], other], bridge_key).withColumn(
            "_is_link", lit(True)
        ),
        fill_absent=True,
    )
    key_counts = _count_rows_per_table(tagged, max(num_tables, 2)).filter(
        f"{_join_cardinality_sql(max(num_tables, 2))} > 1"
    )
    duplicate_keys = materialize(key_counts, "repeats")
    max_bridge_rows, max_matches, max_join_rows = duplicate_keys.selectExpr(
        f"greatest(max({_join_cardinality_sql(2)}) FILTER (WHERE _is_link), 1)",
        "greatest(max(_sizes[1]) FILTER (WHERE _is_link), 1)",
        f"greatest(max({_join_cardinality_sql(num_tables)}) FILTER (WHERE NOT _is_link), 1)",
    ).first()

    bridge_counts = duplicate_keys.filter("_is_link")
    bridge_skew = (
        materialize(_floods(bridge_counts, bridge_key, 2), "floods")
        if max_bridge_rows >= FLOOD_ROWS
        else None
    )
    if max_join_rows * max_matches < FLOOD_ROWS:
        return BridgeSkewedKeys(bridge_skew, None)

    fanout = bridge_counts.selectExpr(*bridge_keys, "_sizes[1] - 1 AS _gain").filter(
        "_gain > 0"
    )
    bridge_fanout = lookup_join(
        select_columns(
            tables[bridge_index], [*_as_key_list(on), *_as_key_list(bridge_key)]
        ),
        fanout,
        bridge_key,
    )
    size_exprs = [f"greatest(max(_sizes[{n}]), 1)" for n in range(num_tables)]
    size_exprs[bridge_index] += " + coalesce(sum(_gain), 0)"
    by_key = union_sources(
        duplicate_keys.filter("NOT _is_link"), bridge_fanout, fill_absent=True
    ).groupBy(*keys)
    adjusted_counts = by_key.agg(expr(f"array({', '.join(size_exprs)}) AS _sizes"))
    return BridgeSkewedKeys(
        bridge_skew, _materialize_if_nonempty(_floods(adjusted_counts, on, num_tables))
    )


def _union_key_counts(
    tables: Sequence[DataFrame | KeyStatistics | None], on: Keys
) -> DataFrame:
    """Union the keys of all tables, adding the table index ``_table`` and row count ``_rows``."""
    keys = list(map(quoted, _as_key_list(on)))
    key_dfs = []
    for n, table in enumerate(tables):
        weight = "1"
        if isinstance(table, KeyStatistics):
            if set(table.repeated.columns) != {*_as_key_list(on), "_rows"}:
                raise ValueError(
                    f"The statistics were not counted by {_as_key_list(on)}."
                )
            table, weight = table.repeated, "_rows"
        if table is not None:
            require_columns(table, _as_key_list(on))
            key_dfs.append(
                table.selectExpr(*keys, f"{n} AS _table", f"bigint({weight}) AS _rows")
            )
    return union_sources(*key_dfs)


def _count_rows_per_table(key_rows: DataFrame, num_tables: int) -> DataFrame:
    """Return one row per key, with its row count in each table as the array ``_sizes``."""
    keys = (
        quoted(name) for name in key_rows.columns if name not in ("_table", "_rows")
    )
    sizes_sql = ", ".join(
        f"double(sum(if(_table = {n}, _rows, 0)))" for n in range(num_tables)
    )
    return key_rows.groupBy(*keys).agg(expr(f"array({sizes_sql}) AS _sizes"))


def _join_cardinality_sql(num_tables: int) -> str:
    return " * ".join(f"greatest(_sizes[{n}], 1)" for n in range(num_tables))


def _floods(key_counts: DataFrame, on: Keys, num_tables: int) -> DataFrame:
    cardinality_sql = _join_cardinality_sql(num_tables)
    num_salts_sql = f"int(ceil(pow(greatest(size, 1), 1 - log({FLOOD_ROWS}) / log({cardinality_sql} + 1))))"
    salt_counts_sql = (
        f"transform(slice(_sizes, 1, {num_tables}), size -> {num_salts_sql}) AS _parts"
    )
    return key_counts.filter(f"{cardinality_sql} >= {FLOOD_ROWS}").selectExpr(
        *map(quoted, _as_key_list(on)), salt_counts_sql
    )


def _materialize_if_nonempty(floods: DataFrame) -> DataFrame | None:
    materialized = materialize(floods, "floods")
    return None if materialized.isEmpty() else materialized


def left_join_sources(
    df: DataFrame,
    sources: Sequence[DataFrame],
    on: str,
    floods: DataFrame | None = None,
) -> DataFrame:
    """Left-join each of ``sources`` to ``df`` on a non-null key.

    The joins share one partitioning, which a source aggregated by ``on`` already has, so each
    table is shuffled once. ``floods`` is the result of :func:`find_skewed_keys` for these tables.
    """
    if floods is None:
        return reduce(lambda acc, source: acc.join(source, on, "left"), sources, df)
    skewed_keys = select_columns(floods, [on])
    key_values = collect_keys_if_small(skewed_keys)
    key = col(quoted(on)).cast(skewed_keys.schema[0].dataType)
    skew_filter = (
        bloom_filter(skewed_keys) if key_values is None else list_filter(key_values)
    )
    # These filters are pushed down to the scans and skip whole row groups in sources sorted by key.
    skewed_sources = [source.filter(skew_filter(key)) for source in sources]
    unskewed_sources = [
        source.filter(exclusion_filter(key_values or [])(key)) for source in sources
    ]
    unskewed_df, *unskewed_sources = (
        lookup_join(table, floods, on, "left_anti") for table in (df, *unskewed_sources)
    )
    skewed_joined = _salted_join([df, *skewed_sources], on, floods)
    return union_sources(
        left_join_sources(unskewed_df, unskewed_sources, on), skewed_joined
    )


def _salted_join(tables: Sequence[DataFrame], on: Keys, floods: DataFrame) -> DataFrame:
    """Left-join the skewed keys, using one bucket (``_cell``) per combination of the tables' salts.

    Each row gets one salt for its own table and is replicated across all salts of the other tables
    (Afrati and Ullman, "Optimizing joins in a map-reduce environment", 2010).
    """
    num_partitions = int(floods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = expr(f"transform(_parts, n -> least(n, {num_partitions}))")
    # The hash distinguishes keys with the same string representation, such as null and "null".
    key = struct(*map(quoted, _as_key_list(on)))
    key_id = concat_ws(" ", key.cast("string"), xxhash64(key))
    floods = floods.withColumns({"_parts": salt_counts, "_flood": key_id})
    salt_columns = [f"_axis{n}" for n in range(len(tables))]

    def salt_table(index: int) -> DataFrame:
        # Round-robin partitioning spreads even duplicate rows and is deterministic on task retry.
        repartitioned = lookup_join(tables[index], floods, on).repartition(
            num_partitions
        )
        salted = repartitioned.selectExpr(
            "*", f"spark_partition_id() % _parts[{index}] AS {salt_columns[index]}"
        )
        for other_index in (n for n in range(len(tables)) if n != index):
            all_salts = expr(f"explode(sequence(0, _parts[{other_index}] - 1))")
            salted = salted.withColumn(salt_columns[other_index], all_salts)
        with_salted_key = salted.withColumn(
            "_cell", concat_ws(" ", "_flood", *salt_columns)
        )
        return with_salted_key.drop("_flood", *salt_columns).repartition(
            num_partitions, "_cell"
        )

    joined = salt_table(0)
    for n in range(1, len(tables)):
        source = (
            salt_table(n)
            .drop("_parts", *_as_key_list(on))
            .withColumn("_matched", lit(True))
        )
        # A source with multiple salts has rows for the key, so an empty bucket must not produce
        # an unmatched row.
        joined = joined.join(source.hint("merge"), "_cell", "left")
        joined = joined.filter(f"_matched OR _parts[{n}] = 1").drop("_matched")
    return joined.drop("_cell", "_parts")


def disambiguate_column_names(
    left: Sequence[str],
    right: Sequence[str],
    reserved: Collection[str],
    ignore_case: bool,
) -> tuple[list[str], list[str]]:
    """Return collision-free column names for the two sides of a join.

    A colliding name keeps its case and has its side's suffix appended until it is unique.
    The ``reserved`` names belong to the left side and are never renamed there.
    """
    normalize = str.lower if ignore_case else str
    name_counts = Counter(
        map(
            normalize,
            [*(name for name in left if name not in reserved), *reserved, *right],
        )
    )
    used_names = set(name_counts)

    def make_unique(name: str, suffix: str) -> str:
        if name_counts[normalize(name)] > 1:
            while normalize(name) in used_names:
                name += suffix
            used_names.add(normalize(name))
        return name

    new_left = [
        name if name in reserved else make_unique(name, LEFT_SUFFIX) for name in left
    ]
    return new_left, [make_unique(name, RIGHT_SUFFIX) for name in right]


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    unique: bool = False,
    statistics: Sequence[KeyStatistics | None] = (None, None),
) -> DataFrame:
    """Left-join the columns of ``right`` onto ``left``, handling skewed keys.

    Unmatched rows get nulls, and multiple matches produce one row each. Non-key columns whose names
    collide under the session's case sensitivity are kept with the suffixes ``_x`` and ``_y``. Unless
    the keys of ``right`` are declared ``unique``, each side without ``statistics`` is first counted
    to detect skewed keys. Stale statistics can hurt performance, but never change the result.
    """
    skewed_keys = (
        None if unique else _find_join_skew(left, right, on, statistics, right)
    )
    return left_enrich_with_skew(left, right, on, skewed_keys)


def _find_join_skew(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    statistics: Sequence[KeyStatistics | None],
    right_keys: DataFrame,
) -> DataFrame | None:
    tables_or_stats = [
        side if stats is None else stats
        for side, stats in zip((left, right), statistics)
    ]
    # The salted join assumes that a key salted on the right has rows there, which may no longer
    # be true if the statistics are stale.
    return find_skewed_keys(
        tables_or_stats, on, held_by=None if statistics[1] is None else right_keys
    )


def left_enrich_with_skew(
    left: DataFrame, right: DataFrame, on: Keys, floods: DataFrame | None
) -> DataFrame:
    """Like :func:`left_enrich`, but with precomputed skewed keys in ``floods``."""
    keys = _as_key_list(on)
    ignore_case = (
        left.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "false"
    )
    added_columns = [name for name in right.columns if name not in keys]
    left_names, right_names = disambiguate_column_names(
        left.columns, added_columns, keys, ignore_case
    )
    if (left_names, right_names) != (left.columns, added_columns):
        left, new_names = left.toDF(*left_names), iter(right_names)
        right = right.toDF(
            *(name if name in keys else next(new_names) for name in right.columns)
        )
    if floods is None:
        return lookup_join(left, right, on, "left")
    unskewed_sides = (
        lookup_join(side, floods, on, "left_anti") for side in (left, right)
    )
    return union_sources(
        lookup_join(*unskewed_sides, on, "left"),
        _salted_join([left, right], on, floods),
    )


def left_enrich_default(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    default: Any = 0,
    unique: bool = False,
    statistics: Sequence[KeyStatistics | None] = (None, None),
) -> DataFrame:
    """Like :func:`left_enrich`, but missing values in the added columns become ``default``."""
    enriched = left_enrich(left, right, on, unique, statistics)
    return fill_missing(enriched, enriched.columns[len(left.columns) :], default)


def bridge_statistics(
    bridge: DataFrame,
    other: KeyStatistics,
    key: Keys,
    bridge_key: Keys,
    folder: str | None = None,
) -> KeyStatistics:
    """Compute the row count per ``key`` after the bridge join, without running the full join."""
    keys = select_columns(bridge, [*_as_key_list(key), *_as_key_list(bridge_key)])
    weighted_keys = lookup_join(keys, other.repeated, bridge_key, "left").fillna(
        {"_rows": 1}
    )
    return count_keys(weighted_keys, key, folder, weight="_rows")


class BridgeStatistics(NamedTuple):
    """Key statistics for :func:`bridge_join`.

    ``facts`` is counted by the join key, and ``bridge`` and ``other`` by the bridge key.
    ``linked`` is the result of :func:`bridge_statistics`.
    """

    facts: KeyStatistics | None = None
    bridge: KeyStatistics | None = None
    other: KeyStatistics | None = None
    linked: KeyStatistics | None = None


def bridge_join(
    facts: DataFrame,
    bridge: DataFrame,
    other: DataFrame,
    key: Keys,
    bridge_key: Keys,
    statistics: BridgeStatistics = BridgeStatistics(),
) -> DataFrame:
    """Left-join ``facts`` to ``other`` through a bridge table, then drop the bridge key.

    Without any ``statistics``, the keys of all three tables are counted in one pass.
    """
    bridge_only_keys = [
        name for name in _as_key_list(bridge_key) if name not in _as_key_list(key)
    ]
    if not any(statistics):
        skewed_keys = find_bridge_skewed_keys(
            [facts, bridge], key, 1, other, bridge_key
        )
        enriched_bridge = drop_columns(
            left_enrich_with_skew(bridge, other, bridge_key, skewed_keys.of_link),
            bridge_only_keys,
        )
        return left_enrich_with_skew(facts, enriched_bridge, key, skewed_keys.of_joins)
    facts_stats, bridge_stats, other_stats, linked_stats = statistics
    enriched_bridge = left_enrich(
        bridge, other, bridge_key, statistics=(bridge_stats, other_stats)
    )
    skewed_keys = _find_join_skew(
        facts, enriched_bridge, key, (facts_stats, linked_stats), bridge
    )
    return left_enrich_with_skew(
        facts, drop_columns(enriched_bridge, bridge_only_keys), key, skewed_keys
    )


def as_of_join(
    left: DataFrame, right: DataFrame, on: Keys, time_column: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    ``right`` must have one row per key and time. The window runs over distinct times only,
    so its size is bounded by the number of times rather than by the key's row count.
    """
    join_keys = [*_as_key_list(on), time_column]
    value_columns = [quoted(name) for name in right.columns if name not in join_keys]
    valid_right = right.filter(isnotnull(quoted(time_column)))
    timeline = valid_right.select(
        *map(quoted, join_keys), struct(*value_columns).alias("_row")
    ).unionByName(select_columns(left, join_keys).distinct(), allowMissingColumns=True)
    window = Window.partitionBy(*map(quoted, _as_key_list(on))).orderBy(
        quoted(time_column)
    )
    latest = (
        timeline.withColumn("_latest", last("_row", ignorenulls=True).over(window))
        .filter(isnull("_row"))
        .select(*map(quoted, join_keys), "_latest.*")
    )
    return left_enrich(left, latest, join_keys, unique=True)


class MembershipSplit(NamedTuple):
    """The full table with a boolean membership flag, plus its matched and unmatched rows."""

    marked: DataFrame
    members: DataFrame
    others: DataFrame


def partition_by_membership(
    df: DataFrame, keys: DataFrame, on: Keys, flag: str = "is_member"
) -> MembershipSplit:
    """Split rows by whether their key occurs in ``keys``, without duplicating any row."""
    member_keys = (
        select_columns(keys, _as_key_list(on)).distinct().withColumn(flag, lit(True))
    )
    flagged = lookup_join(df, member_keys, on, "left").withColumn(
        flag, isnotnull(quoted(flag))
    )
    is_member = col(quoted(flag))
    return MembershipSplit(
        flagged,
        flagged.filter(is_member).drop(flag),
        flagged.filter(~is_member).drop(flag),
    )


def union_sources(*tables: DataFrame, fill_absent: bool = False) -> DataFrame:
    """Union tables by column name, keeping duplicates.

    Missing columns raise an error unless ``fill_absent`` is set, which fills them with null.
    """
    return reduce(lambda acc, table: acc.unionByName(table, fill_absent), tables)
