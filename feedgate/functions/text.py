"""Expressions for splitting raw text into lines, records and cells.

The patterns use only possessive quantifiers, so they run in linear time and constant stack space
regardless of input length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)

# A double-quoted string with backslash escapes. If unterminated, it matches to the end of input.
QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\[\s\S]?+)*+"?+'


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so that the string is matched literally."""
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", text)


def is_blank(text: str | Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return ltrim(text) == ""


def strip_byte_order_mark(col_name: str) -> Column:
    """Remove a leading byte order mark (BOM) from a string column."""
    text = col(col_name)
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text into lines on CRLF, LF or CR line endings."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?+|\n|\z)"), 1)


def split_records(text: Column, delimiter: str) -> Column:
    """Split delimited text into records, allowing line breaks inside quoted cells."""
    delimiter_regex = escape_regex(delimiter)
    cell_regex = _cell_pattern(delimiter, also_ends_at=r"\r\n")
    record_regex = (
        rf"(?!\z)({cell_regex}(?:{delimiter_regex}{cell_regex})*+)(?:\r\n?+|\n|\z)"
    )
    return regexp_extract_all(text, lit(record_regex), 1)


def split_cells(record: Column, delimiter: str) -> Column:
    """Split a delimited record into any number of cells, preserving their quotes."""
    delimiter_regex = escape_regex(delimiter)
    terminated = concat(record, lit(delimiter))
    cell_regex = rf"(?!\z)({_cell_pattern(delimiter)})(?:{delimiter_regex}|\z)"
    quote_aware_cells = regexp_extract_all(terminated, lit(cell_regex), 1)
    return when(record.contains('"'), quote_aware_cells).otherwise(
        split(record, delimiter_regex)
    )


def unquote(cell: Column) -> Column:
    """Unquote and unescape a cell from `split_cells`. Unquoted cells are returned unchanged."""
    unescaped = regexp_replace(cell, r'\A"|"\z|\\(["\\])', "$1")
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def as_column_name(cell: Column) -> Column:
    """Normalize a header cell by lowercasing it and trimming surrounding spaces and quotes."""
    return lower(btrim(cell, lit(' "')))


def _cell_pattern(delimiter: str, also_ends_at: str = "") -> str:
    first_char = escape_regex(delimiter[0])
    delimiter_regex = escape_regex(delimiter)
    return rf"(?:{QUOTED_STRING_PATTERN})*+(?:[^{first_char}{also_ends_at}]++|(?!{delimiter_regex}){first_char})*+"
