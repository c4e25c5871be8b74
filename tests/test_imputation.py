"""Test imputation fill values against a worked example. All rows are synthetic."""

import math

import pytest

from furrow.operators.imputation import compute_fill_values
from furrow.workspace import create_small_df
from tests.support import assert_same_rows

ROWS = [
    (2020, 4.0, 7, "b"),
    (2020, -1.0, 7, "a"),
    (2020, math.inf, 1, None),
    (None, math.nan, 3, "c"),
]
EXPECTED_FILL_VALUES = [
    {"year": 2020, "area": -1.0, "cows": 7, "zone": "a"},
    {"year": None, "area": None, "cows": 3, "zone": "c"},
]


@pytest.mark.parametrize(
    "columns", [["cows", "zone", "area"], ["zone"], ["area", "cows"]]
)
def test_computes_median_or_mode_per_column(spark, columns):
    df = create_small_df(spark, ROWS, "year int, area double, cows int, zone string")
    expected = [
        {name: row[name] for name in ("year", *columns)} for row in EXPECTED_FILL_VALUES
    ]
    assert_same_rows(compute_fill_values(df, columns, ["year"]), expected)
