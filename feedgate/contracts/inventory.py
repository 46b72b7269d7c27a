"""DataFrame views of contract settings, fields and validation problems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, concat, expr, inline, size, when

from feedgate.columns import LINEAGE_COLUMNS
from feedgate.contracts.loading import MetadataFolder, is_json_file
from feedgate.contracts.model import (
    REQUIRED_KEYS,
    TABLE_KEYS,
    TARGET_KEYS,
    Contract,
    FileFormat,
)
from feedgate.contracts.rules import BUILT_IN_KINDS, RuleKind
from feedgate.contracts.types import DECIMAL_PATTERN, SIMPLE_TYPES
from feedgate.errors import ContractError

_OBJECT_TYPE = "map<string, string>"
_OBJECT_ARRAY_TYPE = f"array<{_OBJECT_TYPE}>"


def describe_contracts(metadata: MetadataFolder) -> DataFrame:
    """Return one row per active contract, with defaults applied and table names qualified."""
    files_df = metadata.active_files()
    if files_df.isEmpty():
        raise ContractError(f"{metadata.path} holds no contract")
    stored_columns = (
        f"concat(transform(fields, field -> field.name), array{LINEAGE_COLUMNS})"
    )
    has_order_col = f"array_contains({stored_columns}, ingestion.dedup_order_col)"
    return _parse_documents(files_df).selectExpr(
        "contract_path",
        "body.dataset",
        "file_format",
        "body.landing_path",
        "body.archive_path",
        *[
            f"concat_ws('.', target.catalog, target.schema, target.{t}) AS {t}"
            for t in TABLE_KEYS
        ],
        f"coalesce(body.delimiter, '{Contract.delimiter}') AS field_delimiter",
        f"coalesce(try_cast(body.header AS boolean), {Contract.header}) AS has_header",
        f"coalesce(body.encoding, '{Contract.encoding}') AS file_encoding",
        f"coalesce(try_cast(body.multiline AS boolean), {Contract.multiline}) AS is_multiline",
        f"coalesce(body.mode, '{Contract.mode}') AS read_mode",
        f"coalesce(ingestion.write_mode, '{Contract.write_mode}') AS write_mode",
        "size(validations) AS rule_count",
        f"(json_array_length(ingestion.dedup_keys) > 0 AND {has_order_col}) IS TRUE AS dedup_active",
    )


def describe_fields(metadata: MetadataFolder) -> DataFrame:
    """Return the data dictionary: one row per declared field of each active contract."""
    fields_df = _parse_documents(metadata.active_files()).selectExpr(
        "body.dataset", "is_fixed", "posexplode(fields) AS (position, field)"
    )
    return fields_df.selectExpr(
        "dataset",
        "position + 1 AS ordinal",
        "field.name AS field_name",
        r"replace(regexp_replace(lower(field.type), r'\s', ''), 'integer', 'int') AS field_type",
        "field.nullable IS DISTINCT FROM 'false' AS is_nullable",
        "if(is_fixed, try_cast(field.start AS int), NULL) AS start_pos",
        "if(is_fixed, try_cast(field.length AS int), NULL) AS width",
        "if(is_fixed, field.trim <=> 'true', NULL) AS is_trimmed",
        "if(is_fixed, field.format, NULL) AS time_format",
    )


def find_problems(
    metadata: MetadataFolder, extra_kinds: Mapping[str, RuleKind] | None = None
) -> DataFrame:
    """Return one row per problem in each JSON file, including drafts, or OK for a valid file.

    Loading fails on a contract's first problem. This reports them all so authors can fix them.
    """
    kinds = {**BUILT_IN_KINDS, **(extra_kinds or {})}
    findings = array_distinct(concat(*_structure_problems(), *_rule_problems(kinds)))
    problems = (
        when(col("body").isNull(), _check_items("NOT_JSON", "array('')"))
        .when(size("found") == 0, _check_items("OK", "array('')"))
        .otherwise(col("found"))
    )
    parsed_df = _parse_documents(metadata.files.where(is_json_file())).withColumn(
        "found", findings
    )
    return parsed_df.select("contract_path", inline(problems))


def _parse_documents(files_df: DataFrame) -> DataFrame:
    """Parse each file into section columns; `body` is null unless it is exactly one JSON object."""
    # Parse as the first of two array elements so that trailing content is also a parse error.
    options = "map('allowSingleQuotes', 'false')"
    array_sql = f"from_json(concat('[', body_text, ', null]'), '{_OBJECT_ARRAY_TYPE}', {options})"
    body_sql = f"if(size({array_sql}) = 2, {array_sql}[0], NULL)"
    bodies_df = files_df.selectExpr(
        "file_path AS contract_path", f"explode(array({body_sql})) AS body"
    )
    sections_df = bodies_df.selectExpr(
        "*",
        "lower(body.file_format) AS file_format",
        f"lower(body.file_format) <=> '{FileFormat.FIXED}' AS is_fixed",
        *[
            f"from_json(body.{key}, '{_OBJECT_TYPE}') AS {key}"
            for key in ("target", "ingestion")
        ],
        *[
            f"coalesce(from_json(body.{key}, '{_OBJECT_ARRAY_TYPE}'), array()) AS {key}"
            for key in ("schema", "fixed_layout", "validations")
        ],
    )
    return sections_df.selectExpr("*", "if(is_fixed, fixed_layout, schema) AS fields")


def _structure_problems() -> list[Column]:
    required_keys = (
        f"array_append(array{REQUIRED_KEYS}, if(is_fixed, 'fixed_layout', 'schema'))"
    )
    formats = tuple(map(str, FileFormat))
    type_pattern = rf"^\s*({'|'.join(SIMPLE_TYPES)}|{DECIMAL_PATTERN})\s*$"
    return [
        _check_items("MISSING_KEY", required_keys, "body[it] IS NULL"),
        _check_items(
            "MISSING_KEY",
            f"array{TARGET_KEYS}",
            "target[it] IS NULL",
            "'target.' || it",
        ),
        _check_items(
            "UNKNOWN_FORMAT", "array(body.file_format)", f"lower(it) NOT IN {formats}"
        ),
        _check_items(
            "UNKNOWN_TYPE",
            "concat(schema, fixed_layout)",
            f"(lower(it.type) RLIKE r'{type_pattern}') IS NOT TRUE",
            "it.name",
        ),
    ]


def _rule_problems(kinds: Mapping[str, RuleKind]) -> list[Column]:
    is_declared = "exists(concat(schema, fixed_layout), field -> lower(field.name) <=> lower(it.col))"
    is_unknown_rule = f"nvl(it.rule, '') NOT IN {tuple(kinds)}"
    is_unknown_column = f"it.col IS NOT NULL AND NOT {is_declared}"
    return [
        _check_items("UNKNOWN_RULE", "validations", is_unknown_rule, "it.rule"),
        _check_items("UNKNOWN_COLUMN", "validations", is_unknown_column, "it.col"),
        *[
            _check_items(
                "MISSING_SETTING",
                "validations",
                f"it.rule = '{name}' AND it['{setting}'] IS NULL",
                f"'{setting}'",
            )
            for name, kind in kinds.items()
            for setting in kind.required
            if setting != "col"
        ],
    ]


def _check_items(
    problem: str, items: str, predicate: str = "true", detail: str = "it"
) -> Column:
    """Return a (problem, detail) struct per matching array item, bound to `it` in the SQL."""
    struct_sql = (
        f"named_struct('problem', '{problem}', 'detail', coalesce({detail}, ''))"
    )
    return expr(f"transform(filter({items}, it -> {predicate}), it -> {struct_sql})")
