"""Test that intermediate tables are broadcast only after passing a size check."""

from furrow.llm import tables
from tests.support import get_query_plan


def test_broadcasts_only_tables_within_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 800)
    numbers = tables.store(spark.range(100), "numbers")
    small_plan, large_plan = (
        get_query_plan(spark.range(9).join(numbers.join_side(n), "id")) for n in (8, 9)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan
