"""Pseudonymized join keys that are consistent across tables and hide the source identifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit
from pyspark.sql.types import FractionalType

from furrow.functions.pseudonyms import KeyFunction
from furrow.functions.values import quoted
from furrow.operators.columns import require_columns

# Placeholder for a null identifier or year in a composite key.
NULL_TOKEN = "NA"


def _identifier_to_string(df: DataFrame, name: str) -> Column:
    """Cast an identifier to string, formatting whole numbers as integers regardless of type."""
    column_sql = quoted(name)
    if isinstance(df.schema[name].dataType, FractionalType):
        bigint_sql = f"try_cast({column_sql} AS bigint)"
        return expr(
            f"if({bigint_sql} = {column_sql}, string({bigint_sql}), string({column_sql}))"
        )
    return expr(f"string({column_sql})")


def pseudonymize_key(
    df: DataFrame,
    id_column: str,
    year_column: str,
    keyer: KeyFunction,
    out: str = "ID",
    null_token: str | None = NULL_TOKEN,
) -> DataFrame:
    """Add the pseudonymized composite key ``<identifier>_<year>``.

    A null part is replaced with ``null_token``, so rows from the same year that have no
    identifier share a key. With ``null_token=None`` their key is null instead.
    """
    return df.withColumn(out, keyer(key_text(df, id_column, year_column, null_token)))


def key_text(
    df: DataFrame, id_column: str, year_column: str, null_token: str | None = NULL_TOKEN
) -> Column:
    """Return the plaintext of the composite key that :func:`pseudonymize_key` adds."""
    require_columns(df, [id_column, year_column])
    identifier, year = (
        coalesce(_identifier_to_string(df, name), lit(null_token))
        for name in (id_column, year_column)
    )
    return concat(identifier, lit("_"), year)


def pseudonymize_entity(
    df: DataFrame, id_column: str, keyer: KeyFunction, out: str = "farm"
) -> DataFrame:
    """Add a pseudonym of the identifier alone, which is stable across years; null stays null."""
    require_columns(df, [id_column])
    return df.withColumn(out, keyer(_identifier_to_string(df, id_column)))


def pseudonymize_columns(
    df: DataFrame, columns: Iterable[str], keyer: KeyFunction
) -> DataFrame:
    """Apply ``keyer`` to plaintext key columns.

    Pseudonyms are deterministic, so a job can group and join on the shorter plaintext and
    hash only its output rows.
    """
    return df.withColumns({name: keyer(col(quoted(name))) for name in columns})
