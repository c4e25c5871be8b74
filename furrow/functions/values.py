"""Column expressions for parsing numbers, dates and booleans and handling missing values.

Each function takes a column name and returns one parsed SQL expression, which keeps wide
projections cheap to build. None of them raises on malformed input, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    nanvl,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Inf)|NaN"
)
DATE_PATTERN = r"(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"

# Accepted string representations of booleans.
TRUE_STRINGS = ("T", "TRUE", "true", "True")
FALSE_STRINGS = ("F", "FALSE", "false", "False")


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_if_matching(expr: str, pattern: str, type_name: str) -> Column:
    # A plain cast is too permissive: it also accepts '2f', 'infinity' and hexadecimal floats.
    matches = rf"{expr} RLIKE r'\A[ \t]*+(?:{pattern})[ \t]*+\z'"
    return F.expr(f"CASE WHEN {matches} THEN try_cast({expr} AS {type_name}) END")


def read_number(name: str) -> Column:
    """Parse text such as ``120'000.5`` as a double, ignoring apostrophes; null if malformed."""
    return _cast_if_matching(
        f"replace(string({quoted(name)}), chr(39))", NUMBER_PATTERN, "double"
    )


def parse_integer(name: str, type_name: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null on malformed input or overflow."""
    return _cast_if_matching(quoted(name), INTEGER_PATTERN, type_name)


def read_date(name: str) -> Column:
    """Parse a leading year-month-day date separated by ``-`` or ``/``, ignoring trailing text."""
    date_prefix = rf"regexp_extract(string({quoted(name)}), r'\A{DATE_PATTERN}', 0)"
    return F.expr(f"try_cast(replace({date_prefix}, '/', '-') AS date)")


def read_flag(name: str) -> Column:
    """Parse a boolean, number (non-zero is true) or true/false string; anything else is null."""
    text = col(quoted(name)).cast("string")
    number = nanvl(read_number(name), lit(None))
    return coalesce(
        number != 0,
        when(text.isin(*TRUE_STRINGS), True).when(text.isin(*FALSE_STRINGS), False),
    )


def parse_as_type(name: str, type_name: str) -> Column:
    """Parse a string column as the given SQL type, returning null for invalid values."""
    if type_name in ("int", "bigint"):
        return parse_integer(name, type_name)
    parsers = {"double": read_number, "date": read_date, "boolean": read_flag}
    if type_name in parsers:
        return parsers[type_name](name)
    return F.expr(f"try_cast({quoted(name)} AS {type_name})")


def is_finite(name: str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.expr(f"abs({quoted(name)}) < double('inf')")


def finite(name: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(name), col(quoted(name)))


def is_present(field: StructField) -> Column:
    """Check that a value is neither null nor NaN. Infinities and empty strings count as present."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.expr(f"{name} IS NOT NULL AND NOT isnan({name})")
    return F.expr(f"{name} IS NOT NULL")


def translate(name: str, mapping: Mapping[Any, Any]) -> Column:
    """Look up each value in a small mapping, returning null for unmapped values."""
    if not mapping:
        return lit(None).cast("string")
    lookup_map = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(lookup_map, col(quoted(name)))


def index_in_list(name: str, values: list[Any]) -> Column:
    """Return a value's zero-based index in a short list (None allowed), or null if not found."""
    index_by_value = {
        value: index for index, value in enumerate(values) if value is not None
    }
    index_col = translate(name, index_by_value).cast("int")
    if None in values:
        return when(isnull(quoted(name)), values.index(None)).otherwise(index_col)
    return index_col
