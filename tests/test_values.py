"""Tests for column operators on hand-picked values."""

from datetime import date
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.layout import OUTCOME_LABELS
from furrow.operators import cleaning, columns
from tests.plain_files import parse_value
from tests.support import assert_same_values, collect_column


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def convert(request, spark, settings):
    """Check an operator against (input, expected) pairs with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def check(operator, type_name, cases):
        df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"`a.b` {type_name}"
        )
        assert_same_values(
            collect_column(operator(df, "a.b")), [expected for _, expected in cases]
        )

    return check


def test_parse_numeric(convert):
    valid_cases = [
        ("1'234.5", 1234.5),
        ("-7", -7),
        (" 1e3\t", 1000),
        ("+.5", 0.5),
        ("3.", 3),
    ]
    non_finite_cases = [("-Inf", -inf), (" +Inf", inf), ("NaN", nan), ("1e999", inf)]
    invalid_inputs = [
        "1,5",
        "2f",
        "0x10",
        "inf",
        "Infinity",
        "5\n",
        "1’200",
        "",
        "'",
        "9" * 9999 + "x",
        None,
    ]
    cases = [
        *valid_cases,
        *non_finite_cases,
        *((text, None) for text in invalid_inputs),
    ]
    convert(
        lambda df, col_name: cleaning.parse_numeric(df, [col_name]), "string", cases
    )


NUMBER_FRAGMENTS = [
    "0",
    "17",
    ".",
    "e",
    "E",
    "+",
    "-",
    "'",
    " ",
    "\t",
    "\n",
    "Inf",
    "NaN",
    "d",
    "x",
    ",",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(NUMBER_FRAGMENTS), max_size=5).map("".join),
        min_size=50,
    )
)
def test_parse_numeric_matches_python_reference(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [parse_value(text, "double") for text in texts]
    assert_same_values(collect_column(cleaning.parse_numeric(df, ["text"])), expected)


def test_years_are_truncated_and_zero_becomes_null(convert):
    def operator(df, col_name):
        return cleaning.sentinel_to_null(
            cleaning.parse_integer(df, [col_name]), [col_name]
        )

    invalid_inputs = ["0", "0.9", "x", "NaN", "Inf", "2147483648", None]
    valid_cases = [
        ("1'975", 1975),
        ("1975.9", 1975),
        ("-3.9", -3),
        ("2147483647.5", 2**31 - 1),
    ]
    convert(
        operator, "string", [*valid_cases, *((text, None) for text in invalid_inputs)]
    )


def test_parse_date(convert):
    valid_inputs = [
        "2020-03-01",
        "2020/3/1",
        "2020-03/01 10:00:00",
        "2020-03-01T09:00:00Z",
        "2020-3-012",
    ]
    invalid_inputs = [
        "2021-02-29",
        "0000-01-01",
        "2020",
        "01.03.2020",
        " 2020-03-01",
        "",
        None,
    ]
    cases = [
        *((text, date(2020, 3, 1)) for text in valid_inputs),
        *((text, None) for text in invalid_inputs),
    ]
    convert(cleaning.parse_date, "string", cases)


def test_outcome_is_null_unless_ceiling_is_zero_or_one(convert):
    def operator(df, col_name):
        binarized_df = cleaning.binarize_outcome(df, {col_name: "result"})
        return cleaning.label_levels(binarized_df, ["result"], OUTCOME_LABELS).select(
            "result"
        )

    valid_cases = [(0.0, "Pass"), (-0.5, "Pass"), (0.01, "Fail"), (1.0, "Fail")]
    invalid_cases = [
        (fail_share, None) for fail_share in (1.2, 25.0, -1.0, nan, inf, 1e300, None)
    ]
    convert(operator, "double", valid_cases + invalid_cases)


def test_fill_missing_and_scale_columns(convert):
    def operator(df, col_name):
        return cleaning.scale_columns(cleaning.fill_missing(df), [col_name])

    convert(operator, "double", [(0.25, 25), (None, 0), (nan, 0), (-inf, -inf)])


def test_recode_returns_null_for_unmapped_values(convert):
    cases = [("a", "x"), ("A", None), ("a ", None), (None, None)]
    convert(
        lambda df, col_name: cleaning.recode_values(df, col_name, {"a": "x"}),
        "string",
        cases,
    )


def test_flags_combine_with_three_valued_or(spark):
    rows = [
        ("1", None),
        ("0", None),
        ("0", 0),
        ("yes", 0),
        ("T", 0),
        ("False", -2),
        ("NaN", 0),
    ]
    flags_df = spark.createDataFrame(rows, "text string, number int")
    result_df = cleaning.any_flag(flags_df, ["text", "number"], "any")
    assert collect_column(result_df, "any") == [
        True,
        None,
        False,
        None,
        True,
        True,
        None,
    ]


def test_percent_share_handles_division_by_zero(spark):
    rows = [
        (5.0, 20.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (1.0, -0.0),
        (0.0, 0.0),
        (1.0, None),
        (None, 0.0),
    ]
    df = spark.createDataFrame(rows, "part double, total double")
    shares = collect_column(cleaning.percent_share(df, ["part"], "total"))
    assert_same_values(shares, [25, inf, -inf, -inf, nan, None, None])
    assert (
        collect_column(cleaning.percent_share(df, ["part"], "total", "null"))
        == [25] + [None] * 6
    )


def test_drop_incomplete_rows_keeps_infinities_and_empty_strings(spark):
    rows = [(1.0, ""), (inf, "x"), (nan, "x"), (None, "x"), (2.0, None)]
    df = spark.createDataFrame(rows, "`Anz. tot` double, text string")
    assert collect_column(columns.drop_incomplete_rows(df)) == [1.0, inf]


def test_column_names_match_exactly_and_missing_columns_raise(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Type", "Anz. tot", "b`c"])
    swapped_df = columns.rename_columns(df, {"Type": "b`c", "b`c": "Type"})
    assert swapped_df.first().asDict() == {"b`c": 1, "Anz. tot": 2, "Type": 3}
    assert columns.select_columns(df, ["b`c", "Anz. tot", "b`c"]).columns == [
        "b`c",
        "Anz. tot",
    ]
    assert columns.drop_columns(df, ["type", "b`c"], strict=False).columns == [
        "Type",
        "Anz. tot",
    ]
    for operator in (
        columns.rename_columns,
        columns.select_columns,
        columns.drop_columns,
    ):
        with pytest.raises(ValueError, match="type"):
            operator(df, {"type": "kind"})
