"""Detect a feed's file format, format options and field names."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    expr,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    transform,
    when,
)

from feedgate.contracts.model import FileFormat
from feedgate.errors import ContractError
from feedgate.functions.names import quoted
from feedgate.functions.text import (
    QUOTED_STRING_PATTERN,
    split_cells,
    unquote,
    strip_byte_order_mark,
)
from feedgate.operators.lines import get_first_lines

DELIMITERS = (",", ";", "\t", "|")
FALLBACK_ENCODING = "ISO-8859-1"

# Minimum fraction of lines with the same delimiter count. The threshold is low because the count
# varies across the lines of multiline records.
_MIN_DELIMITER_SUPPORT = 0.25
# Minimum fraction of lines with an unclosed quote for records to be treated as multiline.
_MIN_OPEN_QUOTES = 0.02

# Each JSON key becomes a column. A feed above this limit likely uses keys as data and is rejected.
MAX_FIELDS = 10_000

# A column name starts with a letter. Three consecutive digits suggest an id in a data row instead.
_COLUMN_NAME_PATTERN = re.compile(r"(?!.*\d{3})[^\W\d][\w .-]*")


@dataclass(frozen=True)
class Dialect:
    """A file format and its options. `width` is in fields if delimited, otherwise in characters.

    `width_support` is the fraction of a fixed-width feed's lines that have exactly that width.
    """

    file_format: FileFormat
    width: int = 0
    delimiter: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False
    width_support: float = 1.0

    def settings(self) -> dict[str, Any]:
        """Return the dialect as contract settings."""
        settings: dict[str, Any] = {"file_format": self.file_format.value}
        if self.file_format == FileFormat.DELIMITED:
            settings |= {"delimiter": self.delimiter, "encoding": self.encoding}
        if self.file_format == FileFormat.FIXED:
            settings["width_support"] = round(self.width_support, 3)
        else:
            settings["multiline"] = self.multiline
        return settings


def detect_dialect(lines_df: DataFrame) -> Dialect | None:
    """Return the dialect that best fits all non-blank lines, or None if there are none."""
    feature_stats = _aggregate_line_features(
        lines_df.where(col("line_text").rlike(r"\S"))
    )
    if not feature_stats:
        return None

    def get_support(feature: str) -> float:
        return (
            feature_stats[feature].agreeing / feature_stats["length"].lines
            if feature in feature_stats
            else 0.0
        )

    if max(get_support("json_object"), get_support("json_fragment")) > 0.5:
        return Dialect(FileFormat.JSON, multiline=get_support("json_object") <= 0.5)
    delimiter = max(DELIMITERS, key=get_support)
    is_delimited = get_support(delimiter) >= max(
        _MIN_DELIMITER_SUPPORT, get_support("length")
    )
    if not is_delimited and get_support("length") > 0.5:
        return Dialect(
            FileFormat.FIXED,
            feature_stats["length"].usual,
            width_support=get_support("length"),
        )
    return Dialect(
        FileFormat.DELIMITED,
        feature_stats[delimiter].usual + 1 if is_delimited else 1,
        delimiter,
        (
            FALLBACK_ENCODING
            if get_support("undecodable") > get_support("non_ascii") / 2
            else "UTF-8"
        ),
        multiline=get_support("open_quote") >= _MIN_OPEN_QUOTES,
    )


def infer_header_names(lines_df: DataFrame, dialect: Dialect) -> list[str] | None:
    """Infer field names from the most common first line of delimited files.

    Returns None if that line does not look like a header.
    """
    cells = split_cells(strip_byte_order_mark("line_text"), dialect.delimiter)
    first_line_counts_df = (
        get_first_lines(lines_df)
        .groupBy(transform(cells, unquote).alias("cells"))
        .count()
    )
    raw_names = [
        cell.strip()
        for cell in first_line_counts_df.orderBy(desc("count"), "cells").first().cells
    ]
    names = [re.sub(r"\W+", "_", raw_name).strip("_").lower() for raw_name in raw_names]
    is_header = all(map(_COLUMN_NAME_PATTERN.fullmatch, raw_names))
    return names if is_header and all(names) and len(set(names)) == len(names) else None


def infer_json_keys(json_df: DataFrame) -> list[str]:
    """Return all top-level keys of the JSON objects in the `text` column.

    Keys present in at least half of the objects come first, followed by the rarer keys.
    Each group is sorted by average position.
    """
    key_lists_df = json_df.groupBy(
        array_distinct(json_object_keys("text")).alias("keys")
    ).count()
    # Prepend a null sentinel key so the same pass also counts the objects.
    explode_keys_expr = "posexplode(array_prepend(keys, string(NULL))) AS (place, key)"
    key_stats = (
        key_lists_df.selectExpr("count", explode_keys_expr)
        .groupBy("key")
        .agg(
            expr("sum(count) AS objects"),
            expr("sum(place * count) / sum(count) AS place"),
        )
        .take(MAX_FIELDS + 2)
    )
    if len(key_stats) > MAX_FIELDS + 1:
        raise ContractError(f"The feed has more than {MAX_FIELDS} different keys")
    object_count = max((row.objects for row in key_stats), default=0)
    sorted_keys = sorted(
        (2 * row.objects < object_count, row.place, row.key)
        for row in key_stats
        if row.key
    )
    # Column names are case-insensitive, so deduplicate keys and keep the first spelling.
    unique_keys: dict[str, str] = {}
    for *_, key in sorted_keys:
        unique_keys.setdefault(key.lower(), key)
    return list(unique_keys.values())


def _aggregate_line_features(lines_df: DataFrame) -> dict[str, Any]:
    """Summarize the nonzero values of each line feature.

    `usual` is the mode, `agreeing` its frequency and `lines` the count of nonzero values.
    """
    features = _build_line_features()
    features_df = lines_df.select(
        *[value.cast("int").alias(name) for name, value in features.items()]
    )
    counts_df = features_df.groupBy(*map(quoted, features)).count()
    stats_df = (
        counts_df.unpivot("count", None, "feature", "value")
        .where("value > 0")
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("feature")
        .agg(
            expr("max(struct(count, value)).value AS usual"),
            expr("max(count) AS agreeing"),
            expr("sum(count) AS lines"),
        )
    )
    return {row.feature: row for row in stats_df.take(len(features))}


def _build_line_features() -> dict[str, Column]:
    line = col("line_text")
    text_outside_quotes = when(
        line.contains('"'), regexp_replace(line, QUOTED_STRING_PATTERN, "")
    ).otherwise(line)
    is_json_object = ltrim(line).startswith("{") & rtrim(line).endswith("}")
    is_undecodable = ~is_valid_utf8(line) | line.contains("\ufffd")

    def count_occurrences(text: Column, character: str) -> Column:
        count = octet_length(text) - octet_length(replace(text, lit(character)))
        return when(~is_json_object, count)

    return {
        "length": length(line),
        "json_object": is_json_object,
        "json_fragment": line.rlike(
            r'\A\s*(?:[\[\]{},\s]++\z|"[^"]*"\s*:|\[\s*\{|\{\s*")'
        ),
        "open_quote": count_occurrences(replace(line, lit('\\"')), '"') % 2,
        "non_ascii": (octet_length(line) != length(line)) | is_undecodable,
        "undecodable": is_undecodable,
        **{
            delimiter: count_occurrences(text_outside_quotes, delimiter)
            for delimiter in DELIMITERS
        },
    }
