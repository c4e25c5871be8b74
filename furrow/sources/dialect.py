"""Regular expressions for parsing delimited text stored in a column, such as a header line.

A field is quoted only if it starts with a quote and a closing quote appears at the end of a
field. Any other quote is a literal character, so an unmatched quote cannot corrupt other records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# In these patterns, the comma is a placeholder for the delimiter.
_PADDING = r"[ \t&&[^,]]*+"
_UNCLOSED_QUOTED_FIELD = rf'{_PADDING}"(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"{_PADDING}'
_FIELD = rf"(?>{_QUOTED_FIELD}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"

# A non-empty record without its line terminator. Most contain no quotes and take the fast path.
RECORD = rf'(?<![^\n])(?!\r?\n|\z)(?:[^"\r\n]++(?=\r?\n)|{_FIELD}(?:,{_FIELD})*+)'
# A line that ends inside a quoted field.
UNFINISHED_LINE = (
    rf"\A(?:(?!{_UNCLOSED_QUOTED_FIELD}\z){_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z"
)
# The first non-empty line.
FIRST_LINE = r"(?:[^\r\n]++|\r(?!\n))++"


def pattern_for_delimiter(pattern: str) -> Column:
    """Substitute each row's escaped ``delimiter`` for the commas in ``pattern``."""
    return replace(lit(pattern), lit(","), concat(lit("\\"), "delimiter"))


def split_fields(record_col: str) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled ones."""

    def unquote(field: Column) -> Column:
        content = regexp_extract(field, r'\A[ \t]*+"((?:[^"]++|"")*+)"', 1)
        is_quoted = field.contains('"') & field.rlike(
            r'\A[ \t]*+"(?:[^"]++|"")*+"[ \t]*+\z'
        )
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    field_pattern = pattern_for_delimiter(f"({_QUOTED_FIELD}|[^,]*+),")
    quote_aware_split = transform(
        regexp_extract_all(concat(record_col, "delimiter"), field_pattern), unquote
    )
    plain_split = split(record_col, pattern_for_delimiter(","))
    return when(col(record_col).contains('"'), quote_aware_split).otherwise(plain_split)
