"""Fixtures that build small document DataFrames. All texts are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_documents(spark):
    """Return edge-case documents.

    Covers nulls, blanks, a very long text, duplicate rows and IDs, and column names that
    collide with internal ones.
    """
    colliding_cols = [
        "text_hash",
        "words",
        "found",
        "doc",
        "row",
        "removed",
        "is_target",
        "guess",
        "a.b",
    ]
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", *(f"7 AS `{name}`" for name in colliding_cols)
    )


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins so that every join is planned as if both sides were large."""
    monkeypatch.setattr("furrow.llm.tables.BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
