"""Infer contract types for raw text columns, tolerating some invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from feedgate.functions.text import is_blank, split_cells, unquote
from feedgate.session import with_contract_semantics

# Values with a leading zero are treated as codes, not numbers.
INTEGER_PATTERN = r"[+-]?(0|[1-9][0-9]*)"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
STARTS_LIKE_NUMBER = "text BETWEEN '+' AND ':'"


def fits(pattern: str, type_name: str | None = None, only_if: str = "true") -> str:
    """Build a SQL predicate: `text` fully matches `pattern` and casts to `type_name`, if given.

    `only_if` is a cheap pre-filter, implied by the pattern, that skips the regex for most cells.
    """
    predicate = rf"{only_if} AND text RLIKE r'\A(?:{pattern})\z'"
    return (
        f"{predicate} AND CAST(text AS {type_name}) IS NOT NULL"
        if type_name
        else predicate
    )


# Candidate types from narrowest to widest, each mapped to the predicate a cell must satisfy.
PLAIN_TYPES: Mapping[str, str] = {
    "boolean": fits("(?i:true|false)", only_if="octet_length(text) IN (4, 5)"),
    "int": fits(
        INTEGER_PATTERN, "int", f"octet_length(text) <= 11 AND {STARTS_LIKE_NUMBER}"
    ),
    "bigint": fits(INTEGER_PATTERN, "bigint", STARTS_LIKE_NUMBER),
    "double": fits(
        rf"{INTEGER_PATTERN}(\.[0-9]+)?([eE][+-]?[0-9]+)?", only_if=STARTS_LIKE_NUMBER
    ),
    "date": fits(ISO_DATE_PATTERN, "date", "octet_length(text) = 10"),
    "timestamp": fits(
        f"{ISO_DATE_PATTERN} {TIME_PATTERN}", "date", "octet_length(text) = 19"
    ),
}


def explode_cells(lines_df: DataFrame, delimiter: str) -> DataFrame:
    """Explode non-blank lines into one row per cell, with 1-based `ordinal` and unquoted `text`."""
    records_df = lines_df.where(~is_blank("line_text"))
    cells_df = records_df.select(posexplode(split_cells(col("line_text"), delimiter)))
    return cells_df.select(
        (col("pos") + 1).alias("ordinal"), unquote(col("col")).alias("text")
    )


def infer_types(
    cells_df: DataFrame,
    by: str,
    candidates: Mapping[str, str] = PLAIN_TYPES,
    min_match_percent: int = 95,
    weight: str = "1",
) -> DataFrame:
    """Infer a type for each `by` group, falling back to string.

    Picks the first candidate that matches at least `min_match_percent` percent of the non-empty
    `text` values. For pre-aggregated input, `weight` names the column with each row's cell count.
    """
    match_count_exprs = [
        expr(f"sum(if({predicate}, {weight}, 0)) AS `{name}`")
        for name, predicate in candidates.items()
    ]
    non_empty_df = cells_df.where("text <> ''")
    agg_exprs = [expr(f"sum({weight}) AS filled_count"), *match_count_exprs]
    counts_df = with_contract_semantics(
        non_empty_df, lambda df: df.groupBy(by).agg(*agg_exprs)
    )
    format_proposal = "named_struct('proposed_type', '{}', 'fit_count', `{}`)".format
    when_clauses = " ".join(
        f"WHEN 100 * `{name}` >= {min_match_percent} * filled_count THEN {format_proposal(name, name)}"
        for name in candidates
    )
    best_match = expr(
        f"CASE {when_clauses} ELSE {format_proposal('string', 'filled_count')} END"
    )
    return counts_df.withColumn("best", best_match).select(by, "filled_count", "best.*")
