"""Test join planning from stored key statistics, and joins with column name collisions."""

from collections import Counter

import pytest

from furrow.operators import joins
from furrow.operators.key_statistics import KeyStatistics, count_keys
from tests.support import no_job_starts, get_query_plan, collect_column


def count_row_tuples(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def make_skewed_df(spark, num_rows, value_column):
    """Build a DataFrame where half of the rows have a null key and a quarter share five keys."""
    key_expr = "CASE WHEN id % 4 = 1 THEN id % 5 WHEN id % 4 = 3 THEN id END AS k"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {value_column}")


def test_statistics_are_saved_and_reloaded(spark, tmp_path):
    computed = count_keys(make_skewed_df(spark, 200, "a"), "k", str(tmp_path))
    with no_job_starts(spark):
        loaded = KeyStatistics.load(spark, str(tmp_path))
    assert loaded.classes == computed.classes and loaded.most_rows == 100
    assert [(size_class.keys, size_class.rows) for size_class in loaded.classes] == [
        (5, 51),
        (1, 100),
    ]
    assert dict(loaded.repeated.collect()) == {
        None: 100,
        0: 10,
        1: 10,
        2: 10,
        3: 11,
        4: 10,
    }
    assert count_keys(spark.range(0), "id").most_rows == 1
    with pytest.raises(Exception, match="lost"):
        count_keys(
            spark.range(5).filter("raise_error('lost') IS NULL"), "id", str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        KeyStatistics.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "flood_rows, flooded", [(10_000, None), (3_000, {None}), (61, {None, 3})]
)
def test_join_with_statistics_triggers_no_spark_job(
    spark, monkeypatch, flood_rows, flooded
):
    monkeypatch.setattr(joins, "FLOOD_ROWS", flood_rows)
    left = make_skewed_df(spark, 200, "a")
    right = make_skewed_df(spark, 120, "b")
    statistics = [count_keys(side, "k") for side in (left, right)]
    with no_job_starts(spark):
        skewed_keys = joins.find_skewed_keys(statistics, "k")
        enriched_df = joins.left_enrich_default(
            left, right, "k", -1, statistics=statistics
        )
    assert (skewed_keys and set(collect_column(skewed_keys, "k"))) == flooded
    expected_df = joins.lookup_join(left, right, "k", "left").fillna({"b": -1})
    assert count_row_tuples(enriched_df) == count_row_tuples(expected_df)
    partial_stats_df = joins.left_enrich_default(
        left, right, "k", -1, statistics=(None, statistics[1])
    )
    assert count_row_tuples(partial_stats_df) == count_row_tuples(expected_df)


def test_skewed_keys_are_broadcast_only_if_statistics_bound_their_size(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left = make_skewed_df(spark, 400, "a")
    right = make_skewed_df(spark, 400, "b")
    statistics = [count_keys(left, "k")] * 2
    assert "Broadcast" in get_query_plan(
        joins.left_enrich(left, right, "k", statistics=statistics)
    )
    monkeypatch.setattr(joins, "BROADCAST_FLOOD_BYTES", 100)
    assert "Broadcast" not in get_query_plan(
        joins.left_enrich(left, right, "k", statistics=statistics)
    )
    with pytest.raises(ValueError, match="not counted by"):
        joins.left_enrich(left, right.toDF("k", "a"), "a", statistics=statistics)


def test_bridge_join_with_statistics_triggers_no_spark_job(spark, monkeypatch):
    monkeypatch.setattr(joins, "FLOOD_ROWS", 50)
    facts_df = make_skewed_df(spark, 40, "a")
    lookup_df = make_skewed_df(spark, 40, "b").toDF("via", "b")
    bridge_df = make_skewed_df(spark, 30, "via").selectExpr(
        "k", "nullif(via % 4, 0) AS via"
    )
    lookup_stats = count_keys(lookup_df, "via")
    linked_stats = joins.bridge_statistics(bridge_df, lookup_stats, "k", "via")
    fact_stats = count_keys(facts_df, "k")
    bridge_stats = count_keys(bridge_df, "via")
    statistics = joins.BridgeStatistics(
        fact_stats, bridge_stats, lookup_stats, linked_stats
    )
    with no_job_starts(spark):
        joined_df = joins.bridge_join(
            facts_df, bridge_df, lookup_df, "k", "via", statistics
        )
    linked_df = joins.lookup_join(bridge_df, lookup_df, "via", "left").drop("via")
    assert count_row_tuples(linked_stats.repeated) == count_row_tuples(
        count_keys(linked_df, "k").repeated
    )
    assert count_row_tuples(joined_df) == count_row_tuples(
        joins.lookup_join(facts_df, linked_df, "k", "left")
    )


@pytest.mark.parametrize("left_is_known", [True, False])
def test_stale_statistics_do_not_change_join_result(spark, monkeypatch, left_is_known):
    monkeypatch.setattr(joins, "FLOOD_ROWS", 30)
    left = make_skewed_df(spark, 200, "a")
    stale_right = make_skewed_df(spark, 120, "b")
    statistics = [
        count_keys(left, "k") if left_is_known else None,
        count_keys(stale_right, "k"),
    ]
    # Two skewed keys disappear, one shrinks to a single row, and a rare key becomes skewed.
    right = stale_right.filter("k <> 1 AND (k <> 2 OR b = 17)")
    right = right.union(spark.range(50).selectExpr("7", "id"))
    enriched_df = joins.left_enrich(left, right, "k", statistics=statistics)
    assert count_row_tuples(enriched_df) == count_row_tuples(
        joins.lookup_join(left, right, "k", "left")
    )


@pytest.mark.parametrize("flood_rows", [4, 50, 1_000, 10_000])
def test_single_count_finds_skewed_keys_for_both_bridge_joins(
    spark, monkeypatch, flood_rows
):
    def collect_as_dict(df):
        return df and dict(df.collect())

    monkeypatch.setattr(joins, "FLOOD_ROWS", flood_rows)
    facts_df = make_skewed_df(spark, 40, "a")
    lookup_df = make_skewed_df(spark, 40, "b").toDF("via", "b")
    bridge_df = make_skewed_df(spark, 30, "via").selectExpr(
        "k", "nullif(via % 3, 0) AS via"
    )
    linked_df = joins.lookup_join(bridge_df, lookup_df, "via", "left").drop("via")
    skewed_keys = joins.find_bridge_skewed_keys(
        [facts_df, bridge_df, None], "k", 1, lookup_df, "via"
    )
    assert collect_as_dict(skewed_keys.of_link) == collect_as_dict(
        joins.find_skewed_keys([bridge_df, lookup_df], "via")
    )
    assert collect_as_dict(skewed_keys.of_joins) == collect_as_dict(
        joins.find_skewed_keys([facts_df, linked_df, None], "k")
    )
    joined_df = joins.bridge_join(facts_df, bridge_df, lookup_df, "k", "via")
    assert count_row_tuples(joined_df) == count_row_tuples(
        joins.lookup_join(facts_df, linked_df, "k", "left")
    )


def test_bridge_between_empty_tables_has_no_skewed_keys(spark):
    empty_df = spark.range(0).selectExpr("id AS k", "id AS via")
    assert joins.find_bridge_skewed_keys([empty_df], "k", 0, empty_df, "via") == (
        None,
        None,
    )


def test_disambiguates_column_names_that_differ_only_in_case(spark, settings):
    left = spark.createDataFrame([(1, "a", "b")], ["k", "zone", "zone_y"])
    right = spark.createDataFrame([("c", 1, "d")], ["Zone", "k", "size"])
    enriched_df = joins.left_enrich(left, right, "k")
    assert enriched_df.columns == ["k", "zone_x", "zone_y", "Zone_y_y", "size"]
    assert enriched_df.select(enriched_df.columns).collect() == [
        (1, "a", "b", "c", "d")
    ]
    settings({"spark.sql.caseSensitive": "true"})
    assert joins.left_enrich(left, right, "k").columns == [
        "k",
        "zone",
        "zone_y",
        "Zone",
        "size",
    ]


def test_input_columns_do_not_collide_with_internal_weight_columns(spark):
    left = spark.createDataFrame([(1, "heavy", "many")], ["k", "_weight", "_rows"])
    assert (
        joins.left_enrich(left, spark.range(2).toDF("k"), "k").collect()
        == left.collect()
    )
