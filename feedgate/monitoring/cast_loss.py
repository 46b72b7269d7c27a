"""Detect silent data loss: non-empty values that became null when cast to their declared type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    from_json,
    inline,
    lit,
    struct,
)

from feedgate.columns import CORRUPT_RECORD
from feedgate.contracts.model import Contract, Field, FileFormat, ReadMode
from feedgate.functions.names import column
from feedgate.operators.frames import local_frame, union_all, union_with_label
from feedgate.session import run_concurrently
from feedgate.sources.landing import LandingZone
from feedgate.sources.parsing import cell_schema, fixed_width_cell, parser_options


def summarize_cast_failures(
    landing: LandingZone, contracts: Sequence[Contract]
) -> DataFrame:
    """Count empty values and failed casts per dataset and typed field, with the top failing value."""
    scans = run_concurrently(
        landing.spark, [partial(_explode_typed_cells, landing, c) for c in contracts]
    )
    cells = union_with_label(
        "dataset", {c.dataset: scan for c, scan in zip(contracts, scans)}
    )
    observed_counts = cells.groupBy(
        "dataset", "field_name", "is_null", "lost_text"
    ).count()
    # Add zero counts so that empty datasets still appear in the report.
    zero_rows = [
        (c.dataset, f.name, 0)
        for c in contracts
        for f in c.cell_fields
        if not f.is_text
    ]
    zero_counts = local_frame(
        landing.spark, zero_rows, "dataset string, field_name string, count bigint"
    )
    counts = union_all([observed_counts, zero_counts])
    return counts.groupBy("dataset", "field_name").agg(
        expr("sum(count) AS record_count"),
        expr("sum(if(is_null AND lost_text IS NULL, count, 0)) AS empty_count"),
        expr("sum(if(lost_text IS NULL, 0, count)) AS lost_count"),
        expr(
            "min(struct(lost_text IS NULL, -count, lost_text)).lost_text AS top_lost_text"
        ),
    )


def _explode_typed_cells(landing: LandingZone, contract: Contract) -> DataFrame:
    """Return one row per record and non-string field.

    Only malformed records can contain a failed cast, so only those are re-parsed as strings.
    """
    records = landing.scan(
        replace(contract, strict_cells=True, mode=ReadMode.PERMISSIVE)
    )
    fields = contract.cell_fields
    string_schema = cell_schema(Field(field.name) for field in fields).toDDL()
    if contract.file_format == FileFormat.FIXED:
        raw_values = struct(
            *[fixed_width_cell(CORRUPT_RECORD, f).alias(f.name) for f in fields]
        )
    elif contract.file_format == FileFormat.JSON:
        raw_values = from_json(CORRUPT_RECORD, string_schema)
    else:
        raw_values = from_csv(CORRUPT_RECORD, string_schema, parser_options(contract))
    cells = [
        struct(
            lit(field.name).alias("field_name"),
            column(field.name).isNull().alias("is_null"),
            col("_texts")[field.name].alias("text"),
        )
        for field in fields
        if not field.is_text
    ]
    cell_array_type = (
        "array<struct<field_name: string, is_null: boolean, text: string>>"
    )
    return (
        records.withColumn("_texts", raw_values)
        .select(inline(array(*cells).cast(cell_array_type)))
        .selectExpr(
            "field_name", "is_null", "if(is_null, nullif(text, ''), NULL) AS lost_text"
        )
    )
