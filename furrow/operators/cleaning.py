"""Column value conversions. Each is a single projection that leaves other columns unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, expr, lit, nullif, year
from pyspark.sql.types import BooleanType, IntegralType

from furrow.functions.values import (
    finite,
    quoted,
    read_date,
    read_flag,
    read_number,
    translate,
)
from furrow.operators.columns import require_columns


def _convert_columns(
    df: DataFrame, columns: Iterable[str], convert: Callable[[str], Column]
) -> DataFrame:
    converted = {name: convert(name) for name in columns}
    require_columns(df, converted)
    return df.withColumns(converted)


def parse_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings such as ``100'000`` as doubles; unparseable values become null."""
    return _convert_columns(df, columns, read_number)


def parse_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`parse_numeric`, but NaN and infinities become null as well."""
    return _convert_columns(parse_numeric(df, columns), columns, finite)


def parse_integer(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings such as ``1'975`` as 32-bit integers, truncating toward zero."""
    return _convert_columns(df, columns, lambda name: read_number(name).try_cast("int"))


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str], sentinel: Any = 0
) -> DataFrame:
    """Replace a sentinel value that means "unknown" with null."""
    return _convert_columns(
        df, columns, lambda name: nullif(quoted(name), lit(sentinel))
    )


def parse_date(df: DataFrame, column: str) -> DataFrame:
    """Parse year-first strings as dates, ignoring any time part; other values become null."""
    return _convert_columns(df, [column], read_date)


def derive_year(df: DataFrame, column: str, out: str = "year") -> DataFrame:
    """Add the calendar year of a date column."""
    return df.withColumn(out, year(quoted(column)))


def binarize_outcome(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add the ceiling of each failure rate column under the name that ``outputs`` maps it to.

    A rate of 0 gives 0 and any rate in (0, 1] gives 1. Out-of-range rates are not clamped,
    so that labelling can reject them; NaN and infinities give null.
    """
    require_columns(df, outputs)
    return df.withColumns(
        {out: ceil(finite(rate_column)) for rate_column, out in outputs.items()}
    )


def recode_values(
    df: DataFrame, column: str, dictionary: Mapping[Any, Any]
) -> DataFrame:
    """Map values through a small dictionary; unmapped values become null."""
    return _convert_columns(df, [column], lambda name: translate(name, dictionary))


def label_levels(
    df: DataFrame, columns: Iterable[str], labels: Mapping[Any, str]
) -> DataFrame:
    """Replace a fixed set of codes with their labels; any other code becomes null."""
    return _convert_columns(df, columns, lambda name: translate(name, labels))


def any_flag(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Add the logical OR of the flags: true if any is true, false if all are false, else null."""
    require_columns(df, columns)

    def to_boolean(name: str) -> Column:
        if isinstance(df.schema[name].dataType, (BooleanType, IntegralType)):
            return col(quoted(name)).cast("boolean")
        return read_flag(name)

    return df.withColumn(out, reduce(or_, map(to_boolean, columns)))


def fill_missing(
    df: DataFrame, columns: Iterable[str] | None = None, value: Any = 0
) -> DataFrame:
    """Fill null and NaN in ``columns`` (default: all), skipping types that don't match ``value``."""
    names = list(df.columns if columns is None else columns)
    require_columns(df, names)
    return df.fillna(value, [quoted(name) for name in names])


def scale_columns(
    df: DataFrame, columns: Iterable[str], factor: float = 100
) -> DataFrame:
    """Multiply columns by a constant, returning doubles."""
    return _convert_columns(
        df, columns, lambda name: expr(f"{quoted(name)} * {float(factor)!r}D")
    )


def percent_share(
    df: DataFrame,
    columns: Iterable[str],
    denominator: str,
    on_zero: Literal["ieee", "null"] = "ieee",
) -> DataFrame:
    """Express columns as a percentage of ``denominator``.

    By default a zero denominator gives an infinity, or NaN for 0 / 0. The difference matters
    downstream: rows with NaN count as incomplete, rows with infinities do not.
    """
    if on_zero not in ("ieee", "null"):
        raise ValueError(f"on_zero must be 'ieee' or 'null', not {on_zero!r}.")
    require_columns(df, [denominator])
    total = quoted(denominator)
    # Spark raises on division by zero; pow(zero, -1) returns infinity with the zero's sign.
    factor_if_zero = f"pow({total}, -1)" if on_zero == "ieee" else "NULL"
    with_factors = df.selectExpr(
        "*",
        f"if({total} = 0, 1, {total}) AS _divisor",
        f"if({total} = 0, {factor_if_zero}, 100) AS _factor",
    )
    share_sql = "try_divide({}, _divisor) * _factor"
    shares = _convert_columns(
        with_factors, columns, lambda name: expr(share_sql.format(quoted(name)))
    )
    return shares.drop("_divisor", "_factor")
