"""Infer the fields of a fixed-width layout from raw lines.

A field boundary is a position where most lines show a transition from text to padding or from
digits to letters, a consistently blank column, or the start or end of a date. Positions that
often fall inside a word are not treated as boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    explode,
    expr,
    lit,
    mask,
    sequence,
    substring,
)

from feedgate.functions.text import escape_regex

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_HOUR, _SIXTY = r"(?:[01]\d|2[0-3])", r"[0-5]\d"

# Date and time formats to detect, longest first, each mapped to a regex for plausible values.
TIME_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": f"{_YEAR}-{_MONTH}-{_DAY} {_HOUR}:{_SIXTY}:{_SIXTY}",
    "dd/MM/yyyy HH:mm:ss": f"{_DAY}/{_MONTH}/{_YEAR} {_HOUR}:{_SIXTY}:{_SIXTY}",
    "dd/MM/yyyy HH:mm": f"{_DAY}/{_MONTH}/{_YEAR} {_HOUR}:{_SIXTY}",
    "yyyyMMddHHmmss": f"{_YEAR}{_MONTH}{_DAY}{_HOUR}{_SIXTY}{_SIXTY}",
    "yyyy-MM-dd": f"{_YEAR}-{_MONTH}-{_DAY}",
    "dd/MM/yyyy": f"{_DAY}/{_MONTH}/{_YEAR}",
    "dd.MM.yyyy": rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    "yyyyMMdd": f"{_YEAR}{_MONTH}{_DAY}",
}

# Features to detect at each position of a masked line, where 9 represents any digit. Each
# pattern starts at the character before the position.
_FEATURE_PATTERNS = {
    "blank": ". ",
    "break": r"[^ ] |9\p{L}",
    "mid_word": r"\p{L}\p{L}",
    **{
        name: "." + escape_regex(re.sub("[a-zA-Z]", "9", name)) for name in TIME_FORMATS
    },
}
_CONTEXT_LENGTH = 1 + max(map(len, TIME_FORMATS))

_LOW_SUPPORT = 0.05
_MAJORITY_SUPPORT = 0.6
_HIGH_SUPPORT = 0.995


@dataclass(frozen=True)
class FieldSlice:
    """A field's 1-based start position and length within a line."""

    start: int
    length: int
    time_format: str | None = None

    @property
    def positions(self) -> range:
        return range(self.start, self.start + self.length)


def infer_field_slices(lines_df: DataFrame, width: int) -> list[FieldSlice]:
    """Split a layout of the given width into fields, using statistics from all lines.

    A line only counts towards the positions it covers, so short lines do not imply padding.
    """
    support_rows = _compute_feature_support(lines_df, width)

    def find_positions(feature: str, min_support: float) -> set[int]:
        return {row.position for row in support_rows if row[feature] >= min_support}

    blank_positions = find_positions("blank", _HIGH_SUPPORT)
    boundaries = find_positions("break", _MAJORITY_SUPPORT) - find_positions(
        "mid_word", _LOW_SUPPORT
    ) | {1, width + 1}
    for gap in _group_consecutive_positions(blank_positions):
        # A blank gap could belong to either adjacent field, so split it at the midpoint.
        if boundaries.isdisjoint([*gap, gap[-1] + 1]):
            boundaries.add(gap[len(gap) // 2])
    datetime_candidates = [
        FieldSlice(start, len(time_format), time_format)
        for time_format in TIME_FORMATS
        for start in sorted(find_positions(time_format, _MAJORITY_SUPPORT))
    ]
    datetime_slices = {
        field.start: field
        for field in _filter_datetime_slices(lines_df, datetime_candidates)
    }
    for field in datetime_slices.values():
        boundaries = boundaries.difference(field.positions) | {
            field.start,
            field.positions.stop,
        }
    return [
        datetime_slices.get(start, FieldSlice(start, end - start))
        for start, end in pairwise(sorted(boundaries))
        if not blank_positions.issuperset(range(start, end))
    ]


def _group_consecutive_positions(positions: set[int]) -> list[list[int]]:
    """Group positions into sorted lists of consecutive values."""
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [[position for _, position in group] for _, group in groups]


def _compute_feature_support(lines_df: DataFrame, width: int) -> list[Row]:
    """Return one row per `position` with the fraction of lines that have each feature there.

    Many lines share a mask, and many masks share the same context at a position, so aggregating
    first means the patterns are matched against far fewer strings than there are lines.
    """
    masked_line = concat(lit(" "), mask("line_text", lit("a"), lit("a"), lit("9")))
    contexts_df = (
        lines_df.groupBy(masked_line.alias("shape"))
        .count()
        .withColumn("position", explode(sequence(lit(1), lit(width))))
        .where("position < length(shape)")
        .groupBy(
            "position", expr(f"substr(shape, position, {_CONTEXT_LENGTH}) AS context")
        )
        .agg(F.sum("count").alias("lines"))
    )

    def compute_support(pattern: str) -> Column:
        is_match = col("context").rlike(rf"(?s)\A(?:{pattern})")
        return F.sum(is_match.cast("int") * col("lines")) / F.sum("lines")

    support_exprs = [
        compute_support(pattern).alias(feature)
        for feature, pattern in _FEATURE_PATTERNS.items()
    ]
    return contexts_df.groupBy("position").agg(*support_exprs).collect()


def _filter_datetime_slices(
    lines_df: DataFrame, candidates: Sequence[FieldSlice]
) -> list[FieldSlice]:
    """Keep candidates with mostly plausible datetimes, skipping any that overlap one already kept."""
    if not candidates:
        return []

    def compute_match_rate(candidate: FieldSlice) -> Column:
        cell = substring("line_text", candidate.start, candidate.length)
        return avg(cell.rlike(rf"\A{TIME_FORMATS[candidate.time_format]}").cast("int"))

    selected_slices, used_positions = [], set()
    match_rates = lines_df.agg(*map(compute_match_rate, candidates)).first()
    for candidate, match_rate in zip(candidates, match_rates, strict=True):
        if match_rate >= _MAJORITY_SUPPORT and used_positions.isdisjoint(
            candidate.positions
        ):
            selected_slices.append(candidate)
            used_positions.update(candidate.positions)
    return selected_slices
