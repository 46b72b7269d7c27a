"""Draft a complete contract from a new feed's raw files for manual review.

Inference uses all of the feed's data and tolerates a fraction of invalid values. It determines the
dialect and fields first, then each field's type, nullability and validation rule, and finally a
key. The draft is then evaluated against the same files. Aggregation runs in Spark; only a few
summary rows per field are collected to the driver. Each field and rule includes its `support`, the
number of values it was inferred from, to help reviewers judge its reliability.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    mask,
    regexp_extract,
)

from feedgate.columns import RAW_LINE, SOURCE_FILE
from feedgate.contracts.loading import MAX_CONTRACTS
from feedgate.contracts.model import Contract, FileFormat
from feedgate.contracts.starters import EMAIL_PATTERN, Deployment
from feedgate.errors import ContractError
from feedgate.functions.text import escape_regex
from feedgate.operators.validation import IS_VALID, Validator
from feedgate.profiling.allowed_values import learn_value_sets
from feedgate.profiling.dialect import (
    Dialect,
    infer_header_names,
    infer_json_keys,
    detect_dialect,
)
from feedgate.profiling.layout import infer_field_slices
from feedgate.profiling.types import (
    ISO_DATE_PATTERN,
    PLAIN_TYPES,
    STARTS_LIKE_NUMBER,
    TIME_PATTERN,
    fits,
    infer_types,
)
from feedgate.sources.landing import LandingZone, is_data_file
from feedgate.sources.parsing import json_elements
from feedgate.storage.scratch import checkpoint_frame

Document = dict[str, Any]

# Minimum percentage of a field's values that must match a type for it to be proposed. Patterns
# have a higher threshold because they reject all non-matching values.
_FIT_PERCENT = 90
_PATTERN_PERCENT = 95
# A field is non-nullable if at least this fraction of records has a parseable value for it.
_REQUIRED_SHARE = 0.96
# Fraction of values excluded from each tail before a range is rounded outward to powers of ten.
_OUTLIER_SHARE = 0.02

_CANDIDATE_TYPES = {
    **{name: PLAIN_TYPES[name] for name in ("boolean", "int", "bigint")},
    "decimal(18,2)": fits(r"[+-]?([0-9]{1,16}\.[0-9]{2}|0|[1-9][0-9]{0,15})"),
    **{name: PLAIN_TYPES[name] for name in ("double", "date")},
    "timestamp": fits(rf"{ISO_DATE_PATTERN}([ T]{TIME_PATTERN}\S*)?|1[0-9]{{9}}"),
    "flag": fits("(?i:t|true|y|yes|1|f|false|n|no|0)"),
    "email": fits(EMAIL_PATTERN),
}
_IS_NUMBER = fits(
    r"[+-]?[0-9]{1,38}(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?", only_if=STARTS_LIKE_NUMBER
)
_SHAPE_CLASSES = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}


@dataclass(frozen=True)
class ContractDraft:
    """A valid contract, its JSON document, and the feed's total and valid record counts."""

    document: Document
    contract: Contract
    record_count: int
    valid_count: int


def list_feed_names(
    listing_df: DataFrame, deployment: Deployment | None = None
) -> list[str]:
    """Return the names of the folders directly under the landing root that contain data files."""
    root_pattern = escape_regex((deployment or Deployment()).landing_root.rstrip("/"))
    feed_name = regexp_extract("folder", rf"\A{root_pattern}/([^/]+)/\z", 1).alias(
        "name"
    )
    names_df = (
        listing_df.where(is_data_file())
        .select(feed_name)
        .where("name <> ''")
        .distinct()
    )
    rows = names_df.take(MAX_CONTRACTS + 1)
    if len(rows) > MAX_CONTRACTS:
        raise ContractError(f"The landing area has more than {MAX_CONTRACTS} feeds")
    return sorted(row.name for row in rows)


def draft_contract(
    landing: LandingZone, dataset: str, deployment: Deployment | None = None
) -> ContractDraft | None:
    """Draft a contract from a dataset's landing files, or return None if no fields are found."""
    document = (deployment or Deployment()).place(dataset)
    lines_df = landing.data_lines(document["landing_path"])
    dialect = detect_dialect(lines_df)
    if dialect is None:
        return None
    document |= dialect.settings() | _infer_structure(
        landing, document["landing_path"], lines_df, dialect
    )
    fields = document.get("schema") or document.get("fixed_layout")
    if not fields:
        return None
    records_df = landing.scan(Contract.from_dict(document))
    # Lines of other widths may use another layout, so they can support a type but not rule it out.
    fit_percent = round(_FIT_PERCENT * dialect.width_support)
    profiles = _profile_fields(records_df.drop(SOURCE_FILE, RAW_LINE), fit_percent)
    profiled_fields = [
        (field, profiles[field["name"]])
        for field in fields
        if field["name"] in profiles
    ]
    for field, profile in profiled_fields:
        field |= _build_field_definition(field, profile)
    key_field = next(
        (
            field
            for field, profile in profiled_fields
            if _is_candidate_key(field, profile)
        ),
        None,
    )
    rules = [
        _infer_validation_rule(field, profile, field is key_field)
        for field, profile in profiled_fields
    ]
    document["validations"] = list(filter(None, rules))
    temporal_columns = [
        f["name"]
        for type_name in ("timestamp", "date")
        for f in fields
        if f["type"] == type_name
    ]
    if key_field:
        key_field["nullable"] = False
    if key_field and temporal_columns:
        document["ingestion"] = {
            "dedup_keys": [key_field["name"]],
            "dedup_order_col": temporal_columns[0],
        }
    return _evaluate_draft(landing, document)


def _infer_structure(
    landing: LandingZone, folder: str, lines_df: DataFrame, dialect: Dialect
) -> Document:
    """Infer the contract's schema or fixed-width layout, initially typing every field as string."""
    if dialect.file_format == FileFormat.FIXED:
        layout = [
            dict(
                name=f"field_{n}",
                start=field_slice.start,
                length=field_slice.length,
                type="string",
                trim=True,
            )
            | ({"format": field_slice.time_format} if field_slice.time_format else {})
            for n, field_slice in enumerate(
                infer_field_slices(lines_df, dialect.width), start=1
            )
        ]
        return {"blank_as_null": True, "fixed_layout": layout}
    settings = {}
    if dialect.file_format == FileFormat.DELIMITED:
        header = infer_header_names(lines_df, dialect)
        settings["header"] = header is not None
        field_names = header or [f"field_{n}" for n in range(1, dialect.width + 1)]
    elif dialect.multiline:
        json_df = landing.documents(folder).select(
            explode(json_elements()).alias("text")
        )
        field_names = infer_json_keys(json_df)
    else:
        field_names = infer_json_keys(lines_df.selectExpr("line_text AS text"))
    return settings | {
        "schema": [{"name": name, "type": "string"} for name in field_names]
    }


def _profile_fields(raw_df: DataFrame, fit_percent: int) -> Mapping[str, Row]:
    """Profile each field that has at least one value, scanning the files only once."""
    unpivoted_df = raw_df.unpivot([], None, "column_name", "text")
    counts_df = checkpoint_frame(unpivoted_df.groupBy("column_name", "text").count())
    non_empty_df = counts_df.where("text <> ''")
    shape_mask = mask("text", *map(lit, _SHAPE_CLASSES))
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("record_count")
    )
    types_df = infer_types(
        non_empty_df, "column_name", _CANDIDATE_TYPES, fit_percent, weight="count"
    )
    shapes_df = _find_frequent_values(
        non_empty_df, shape_mask, "shapes", percent=_PATTERN_PERCENT, max_values=1
    )
    summary_df = (
        summary_df.join(types_df, "column_name")
        .join(
            _find_frequent_values(non_empty_df, col("text"), "codes"),
            "column_name",
            "left",
        )
        .join(shapes_df, "column_name", "left")
        .join(_infer_numeric_bounds(non_empty_df), "column_name", "left")
    )
    return {profile.column_name: profile for profile in summary_df.collect()}


def _find_frequent_values(
    counts_df: DataFrame, value: Column, output_column: str, **coverage_options: int
) -> DataFrame:
    value_counts_df = counts_df.groupBy("column_name", value.alias("value")).agg(
        F.sum("count").alias("trained"), lit(0).alias("tested")
    )
    value_sets_df = learn_value_sets(value_counts_df, **coverage_options)
    return value_sets_df.selectExpr("column_name", f"allowed_values AS {output_column}")


def _infer_numeric_bounds(counts_df: DataFrame) -> DataFrame:
    """Infer per-field bounds (zero or powers of ten) that cover all numbers except outliers."""
    magnitude = expr("nvl(sign(number) * pow(10, ceil(log10(abs(number)))), 0) AS bin")
    bins_df = (
        counts_df.where(_IS_NUMBER)
        .withColumn("number", expr("try_cast(text AS double)"))
        .groupBy("column_name", magnitude)
        .agg(F.sum("count").alias("count"))
    )
    field_window = Window.partitionBy("column_name")
    total = F.sum("count").over(field_window)
    running_total = F.sum("count").over(field_window.orderBy("bin"))
    is_inlier = (
        least(running_total, total - running_total + col("count"))
        > _OUTLIER_SHARE * total
    )
    inlier_bins_df = bins_df.withColumn("is_central", is_inlier).where("is_central")
    return inlier_bins_df.groupBy("column_name").agg(
        expr("least(min(bin), 0) AS low"), expr("greatest(max(bin), 0) AS high")
    )


def _build_field_definition(field: Document, profile: Row) -> Document:
    type_name = profile.proposed_type
    parseable_count = profile.fit_count
    if "format" in field:
        type_name = "timestamp" if "H" in field["format"] else "date"
    elif type_name == "flag":
        # Only the fixed-width parser accepts Y and N as booleans.
        type_name = "boolean" if "start" in field else "string"
    elif type_name == "email":
        type_name = "string"
        parseable_count = profile.filled_count
    nullable = parseable_count < _REQUIRED_SHARE * profile.record_count
    return {"type": type_name, "nullable": nullable, "support": profile.filled_count}


def _is_candidate_key(field: Document, profile: Row) -> bool:
    """Return whether a field is mostly populated, non-categorical and id-like in name or format."""
    is_id_like = (
        re.search("(^|_)(id|key)$", field["name"], re.IGNORECASE) or profile.shapes
    )
    return bool(
        is_id_like
        and field["type"] in ("string", "int", "bigint")
        and not profile.codes
        and 100 * profile.fit_count >= _FIT_PERCENT * profile.record_count
    )


def _infer_validation_rule(
    field: Document, profile: Row, is_key: bool
) -> Document | None:
    rule = {"col": field["name"], "support": profile.filled_count}
    if profile.proposed_type == "email":
        return rule | {"rule": "regex", "pattern": EMAIL_PATTERN}
    if field["type"] == "string" and profile.codes:
        return rule | {"rule": "in", "values": profile.codes}
    if field["type"] == "string" and profile.shapes:
        return rule | {"rule": "regex", "pattern": _shape_to_regex(profile.shapes[0])}
    if field["type"] in ("int", "bigint", "decimal(18,2)", "double") and not is_key:
        return rule | {"rule": "range", "min": profile.low, "max": profile.high}
    return None


def _shape_to_regex(shape_mask: str) -> str:
    """Convert a shape mask such as 'A999' to an anchored regex."""
    parts = []
    for character, group in groupby(shape_mask):
        part = _SHAPE_CLASSES.get(character, escape_regex(character))
        run_length = len(list(group))
        parts.append(part if run_length == 1 else f"{part}{{{run_length}}}")
    return f"^{''.join(parts)}$"


def _evaluate_draft(landing: LandingZone, document: Document) -> ContractDraft:
    contract = Contract.from_dict(document)
    validated_df = Validator(contract.rules).with_verdict(landing.scan(contract))
    return ContractDraft(
        document, contract, *validated_df.agg(count("*"), count_if(IS_VALID)).first()
    )
