"""Preserve the original text of JSON numbers parsed into string fields.

When `from_json` reads a number or nested value as a string, it converts non-integer numbers to
doubles: 1.50 becomes 1.5, and long amounts lose precision. To avoid this, those numbers are quoted
and wrapped in markers so the parser leaves them unchanged. The markers are removed after parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from feedgate.functions.text import QUOTED_STRING_PATTERN

# A Unicode noncharacter, reserved for application-internal use.
_NUMBER_MARKER = "\ufdd0"

_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NON_INTEGER_PATTERN = rf'\G((?:[^"0-9-]++|{QUOTED_STRING_PATTERN}|{_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})'


def may_be_respelled(value: Column) -> Column:
    """Return whether a parsed string may contain a number that the parser reformatted.

    The parser renders non-integers with a decimal point, overflows as Infinity, and -0 as 0.
    """
    has_zero = (
        (value == "0")
        | value.contains(":0")
        | value.contains(",0")
        | value.contains("[0")
    )
    return value.contains(".") | value.contains("Infinity") | has_zero


def quote_non_integer_numbers(text: Column) -> Column:
    """Quote and mark all JSON numbers except plain integers; return null if there are none."""
    marked_text = regexp_replace(
        text, _NEXT_NON_INTEGER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return when(text.rlike(_NEXT_NON_INTEGER_PATTERN), marked_text)


def without_marks(value: Column) -> Column:
    """Strip the quotes and markers added by `quote_non_integer_numbers` from a parsed string."""
    restored = regexp_replace(
        value, f'"?{_NUMBER_MARKER}({_NUMBER_PATTERN}){_NUMBER_MARKER}"?', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), restored).otherwise(value)
