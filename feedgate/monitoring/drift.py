"""Detect schema drift between landing files and their contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    explode,
    expr,
    length,
    lit,
    split,
    transform,
    when,
)

from feedgate.contracts.model import Contract
from feedgate.functions.names import lookup_value
from feedgate.functions.text import as_column_name, escape_regex, strip_byte_order_mark
from feedgate.operators.joins import lookup_join
from feedgate.operators.lines import get_first_lines
from feedgate.sources.landing import LandingZone
from feedgate.storage.scratch import checkpoint_frame, checkpoint_with_metrics


def header_drift(landing: LandingZone, contracts: Sequence[Contract]) -> DataFrame:
    """Report added, missing and reordered columns in the headers of delimited files.

    Values are mapped by position, so a drifted file silently loads into the wrong columns.
    """
    delimiters = {c.dataset: escape_regex(c.delimiter) for c in contracts}
    expected_columns = {
        c.dataset: [field.name.lower() for field in c.cell_fields] for c in contracts
    }
    files = landing.data_files(contracts)
    headers = get_first_lines(_read_landing_lines(landing, contracts)).join(
        files, "file_path"
    )
    header_cells = split(
        strip_byte_order_mark("line_text"), lookup_value("dataset", delimiters)
    )
    ordinals = (
        headers.withColumn("found", transform(header_cells, as_column_name))
        .withColumn(
            "declared", lookup_value("dataset", expected_columns, "array<string>")
        )
        .withColumn("column_name", explode(array_union("found", "declared")))
        .selectExpr(
            "*",
            "int(nullif(array_position(found, column_name), 0)) AS header_ordinal",
            "int(nullif(array_position(declared, column_name), 0)) AS schema_ordinal",
        )
    )
    return ordinals.where("NOT header_ordinal <=> schema_ordinal").selectExpr(
        "dataset",
        "file_path",
        "column_name",
        """CASE WHEN schema_ordinal IS NULL THEN 'ADDED'
                WHEN header_ordinal IS NULL THEN 'MISSING'
                ELSE 'MOVED' END AS drift""",
        "header_ordinal",
        "schema_ordinal",
    )


def detect_json_key_drift(landing: LandingZone, contract: Contract) -> DataFrame:
    """Count the objects containing each observed or declared top-level key, per JSON Lines file."""
    expected_keys = lit([field.name for field in contract.cell_fields])
    # Pre-aggregate objects with identical keys before exploding to one row per key.
    key_set_counts = checkpoint_frame(
        _read_landing_lines(landing, [contract])
        .selectExpr("file_path", "explode(array(json_object_keys(line_text))) AS found")
        .where("found IS NOT NULL")
        .groupBy("file_path", "found")
        .count()
    )
    object_counts = (
        key_set_counts.groupBy("file_path")
        .agg(expr("sum(count) AS object_count"))
        .join(landing.data_files([contract]), "file_path", "left_semi")
    )
    key_counts = (
        key_set_counts.withColumn(
            "key_name", explode(array_union("found", expected_keys))
        )
        .groupBy("file_path", "key_name")
        .agg(
            expr("sum(if(array_contains(found, key_name), count, 0)) AS present_count")
        )
    )
    drift = (
        when(~array_contains(expected_keys, col("key_name")), "ADDED")
        .when(expr("present_count = 0"), "MISSING")
        .when(expr("present_count < object_count"), "SOMETIMES")
        .otherwise("NONE")
    )
    return lookup_join(
        key_counts, checkpoint_with_metrics(object_counts), ["file_path"]
    ).select(
        "file_path", "key_name", "object_count", "present_count", drift.alias("drift")
    )


def detect_record_length_drift(
    landing: LandingZone, contracts: Sequence[Contract]
) -> DataFrame:
    """Compare each fixed-width file's line lengths with the declared layout width."""
    layout_widths = {
        c.dataset: max(f.start + f.length - 1 for f in c.fields) for c in contracts
    }
    lines_by_width = _read_landing_lines(landing, contracts).groupBy(
        "file_path", length("line_text").alias("width")
    )
    return (
        lines_by_width.count()
        .join(landing.data_files(contracts), "file_path")
        .withColumn("layout_width", lookup_value("dataset", layout_widths, "int"))
        .groupBy("dataset", "file_path", "layout_width")
        .agg(
            expr("sum(if(width < layout_width, count, 0)) AS short_lines"),
            expr("sum(if(width = layout_width, count, 0)) AS exact_lines"),
            expr("sum(if(width > layout_width, count, 0)) AS long_lines"),
            expr("min(struct(-count, width)).width AS usual_width"),
        )
        .withColumn("is_drifted", expr("usual_width <> layout_width"))
    )


def _read_landing_lines(
    landing: LandingZone, contracts: Sequence[Contract]
) -> DataFrame:
    return landing.lines(sorted({contract.landing_folder for contract in contracts}))
