"""Helpers for safely referencing column names and literals defined in a contract."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, try_element_at


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col(quoted(name))


def lookup_value(
    key_col: str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a column's value in a per-contract mapping, returning null for missing keys.

    The mapping is constant-folded into the query plan to avoid a join.
    """
    map_literal = from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return try_element_at(map_literal, col(key_col))
