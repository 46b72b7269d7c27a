"""Check digit validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function


def passes_luhn(text: Column) -> Column:
    """Check that a string is one or more ASCII digits with a valid Luhn checksum; null if null."""
    # The built-in luhn_check alone would also accept non-ASCII digits.
    return text.rlike(r"\A[0-9]+\z") & call_function("luhn_check", text)
