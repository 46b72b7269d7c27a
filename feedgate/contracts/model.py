"""The contract model: the full ingestion configuration for one dataset."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Any, NoReturn, TypeVar

from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedgate.columns import CORRUPT_RECORD, ERRORS_FIELD, LINEAGE_FIELDS, RAW_LINE
from feedgate.contracts.rules import (
    PARSE_ERROR,
    Rule,
    RuleKind,
    parse_rules,
    build_not_null_rules,
)
from feedgate.contracts.types import parse_type
from feedgate.errors import ContractError

Choice = TypeVar("Choice", bound=StrEnum)

REQUIRED_KEYS = ("dataset", "file_format", "landing_path")
TABLE_KEYS = ("bronze_table", "silver_table", "quarantine_table")
TARGET_KEYS = ("catalog", "schema", *TABLE_KEYS)


class FileFormat(StrEnum):
    DELIMITED = "delimited"
    JSON = "json"
    FIXED = "fixed"


class ReadMode(StrEnum):
    """How to handle a delimited record with the wrong field count or an unparseable value."""

    PERMISSIVE = "PERMISSIVE"
    DROPMALFORMED = "DROPMALFORMED"
    FAILFAST = "FAILFAST"


class WriteMode(StrEnum):
    """How each file is written to Bronze. Files are processed in path order."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    IGNORE = "ignore"
    ERROR = "error"
    ERRORIFEXISTS = "error"


class SilverMode(StrEnum):
    """Which valid rows Silver keeps: all, first per key, latest per key, or change history."""

    APPEND = "append"
    INSERT_NEW = "insert_new"
    UPSERT = "upsert"
    HISTORY = "history"


class RedeliveryMode(StrEnum):
    """How new content at an already processed path affects the rows previously loaded from it."""

    IGNORE = "ignore"
    REPLACE = "replace"
    ADD = "add"


@dataclass(frozen=True)
class Field:
    """A declared column. The last four attributes apply to fixed-width layouts only."""

    name: str
    data_type: DataType = StringType()
    nullable: bool = True
    start: int | None = None
    length: int | None = None
    trim: bool = False
    time_format: str | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_time(self) -> bool:
        return isinstance(self.data_type, DateType | TimestampType)


@dataclass(frozen=True)
class Contract:
    """A validated contract. Settings are documented in the README; defaults are defined here."""

    dataset: str
    file_format: FileFormat
    landing_path: str
    fields: tuple[Field, ...]
    bronze_table: str
    silver_table: str
    quarantine_table: str
    archive_path: str | None = None
    delimiter: str = ","
    header: bool = True
    bind_by_name: bool = False
    encoding: str = "UTF-8"
    multiline: bool = False
    mode: ReadMode = ReadMode.PERMISSIVE
    blank_as_null: bool = False
    strict_cells: bool = False
    validations: tuple[Rule, ...] = ()
    write_mode: WriteMode = WriteMode.APPEND
    silver_mode: SilverMode = SilverMode.APPEND
    dedup_keys: tuple[str, ...] = ()
    dedup_order_col: str | None = None
    redeliveries: RedeliveryMode = RedeliveryMode.IGNORE

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.quarantine_schema.names]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ContractError(f"repeated or reserved column {', '.join(duplicates)}")
        if not self.cell_fields:
            raise ContractError("no fields are declared")
        referenced_cols = [
            rule.column_name for rule in self.validations if rule.column_name
        ]
        referenced_cols += self.dedup_keys if self.dedup_active else ()
        if unknown := [name for name in referenced_cols if name.lower() not in names]:
            raise ContractError(f"unknown column {', '.join(unknown)}")
        if self.silver_mode != SilverMode.APPEND and not self.dedup_active:
            raise ContractError(
                f"{self.silver_mode} needs dedup_keys and dedup_order_col"
            )
        if self.silver_mode == SilverMode.HISTORY:
            is_time_ordered = any(
                f.name == self.dedup_order_col and f.is_time for f in self.fields
            )
            if not (is_time_ordered and self.attributes):
                raise ContractError(
                    "a history needs a time field to order by and a field to track"
                )
        if not self.delimiter:
            raise ContractError("the delimiter is empty")
        if self.bind_by_name and not self.has_header:
            raise ContractError("bind_by_name needs delimited files with a header")

    @classmethod
    def from_json(
        cls, text: str, extra_kinds: Mapping[str, RuleKind] | None = None
    ) -> Contract:
        """Parse a contract from JSON text; `extra_kinds` supplies custom rule kinds."""
        try:
            document = json.loads(text)
        except json.JSONDecodeError as error:
            raise ContractError(f"not JSON: {error}") from error
        return cls.from_dict(document, extra_kinds)

    @classmethod
    def from_dict(
        cls,
        document: Mapping[str, Any],
        extra_kinds: Mapping[str, RuleKind] | None = None,
    ) -> Contract:
        """Build a contract from a parsed JSON document, ignoring unknown keys."""
        dataset, format_name, landing_path = _get_required(document, *REQUIRED_KEYS)
        file_format = _parse_enum(FileFormat, format_name)
        is_fixed = file_format == FileFormat.FIXED
        target, fields = _get_required(
            document, "target", "fixed_layout" if is_fixed else "schema"
        )
        catalog, schema, *tables = _get_required(target, *TARGET_KEYS)
        non_nullable = _non_nullable_names(document)
        return cls(
            dataset,
            file_format,
            landing_path,
            tuple(
                _parse_field(entry, is_fixed, non_nullable)
                for entry in _as_objects(fields)
            ),
            *[f"{catalog}.{schema}.{table}" for table in tables],
            validations=parse_rules(
                _as_objects(document.get("validations") or []), extra_kinds
            ),
            **_parse_optional(document, _READ_SETTINGS),
            **_parse_optional(document.get("ingestion") or {}, _INGESTION_SETTINGS),
        )

    @property
    def landing_folder(self) -> str:
        """The landing path with exactly one trailing slash."""
        return self.landing_path.rstrip("/") + "/"

    @property
    def archive_folder(self) -> str | None:
        """The archive path with exactly one trailing slash, or None if not configured."""
        return self.archive_path.rstrip("/") + "/" if self.archive_path else None

    @property
    def has_header(self) -> bool:
        """Whether each file starts with a header row (delimited files only)."""
        return self.file_format == FileFormat.DELIMITED and self.header

    @property
    def needs_whole_files(self) -> bool:
        """Whether files must be read whole rather than as lines of UTF-8 text."""
        if self.file_format == FileFormat.DELIMITED:
            return self.multiline or self.encoding.upper() not in ("UTF-8", "UTF8")
        return self.file_format == FileFormat.JSON and self.multiline

    @property
    def read_mode(self) -> ReadMode:
        """The effective read mode; always PERMISSIVE for JSON and fixed-width files."""
        return (
            self.mode
            if self.file_format == FileFormat.DELIMITED
            else ReadMode.PERMISSIVE
        )

    @property
    def cell_fields(self) -> tuple[Field, ...]:
        """The fields parsed from a source record, excluding the corrupt record column."""
        return tuple(field for field in self.fields if field.name != CORRUPT_RECORD)

    @property
    def keeps_corrupt_records(self) -> bool:
        """Whether malformed records are stored with their text and quarantined."""
        return self.strict_cells or len(self.cell_fields) < len(self.fields)

    @property
    def record_schema(self) -> StructType:
        """The parsed record schema. All columns are nullable because rules enforce null checks."""
        raw_cols = (
            {RAW_LINE: StringType()} if self.file_format == FileFormat.FIXED else {}
        )
        columns = [
            *raw_cols.items(),
            *((field.name, field.data_type) for field in self.fields),
        ]
        if self.strict_cells and self.cell_fields == self.fields:
            columns.append((CORRUPT_RECORD, StringType()))
        return StructType([StructField(name, data_type) for name, data_type in columns])

    @property
    def bronze_schema(self) -> StructType:
        """The Bronze and Silver schema: record columns plus lineage columns."""
        return StructType([*self.record_schema, *LINEAGE_FIELDS])

    @property
    def quarantine_schema(self) -> StructType:
        return StructType([*self.bronze_schema, ERRORS_FIELD])

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All implicit and declared validation rules, in error reporting order."""
        implicit = build_not_null_rules(
            *[field.name for field in self.fields if not field.nullable]
        )
        if self.keeps_corrupt_records:
            implicit += (Rule(PARSE_ERROR, {"col": CORRUPT_RECORD}),)
        return implicit + self.validations

    @property
    def dedup_active(self) -> bool:
        """Whether dedup keys are set and the order column exists in Bronze (case-sensitive)."""
        return (
            bool(self.dedup_keys) and self.dedup_order_col in self.bronze_schema.names
        )

    @property
    def attributes(self) -> list[str]:
        """The field names, excluding the dedup keys and the order column."""
        dedup_cols = {
            name.lower() for name in (*self.dedup_keys, self.dedup_order_col or "")
        }
        return [
            field.name
            for field in self.cell_fields
            if field.name.lower() not in dedup_cols
        ]


def _non_nullable_names(document: Mapping[str, Any]) -> list[str]:
    """Return field names marked non-nullable in `schema` or `fixed_layout`; both may be present."""
    entries = [
        e
        for key in ("schema", "fixed_layout")
        for e in _as_objects(document.get(key) or [])
    ]
    return [entry.get("name") for entry in entries if entry.get("nullable") is False]


def _parse_field(
    entry: Mapping[str, Any], is_fixed: bool, non_nullable: Sequence[str]
) -> Field:
    name, type_name = _get_required(entry, "name", "type")
    base_args = (name, parse_type(type_name), name not in non_nullable)
    if not is_fixed:
        return Field(*base_args)
    start, length = map(_parse_position, _get_required(entry, "start", "length"))
    return Field(
        *base_args, start, length, bool(entry.get("trim")), entry.get("format") or None
    )


def _as_object(value: Any) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise ContractError(f"expected a JSON object, not {value!r}")
    return value


def _as_objects(value: Any) -> list[Mapping[str, Any]]:
    return [_as_object(entry) for entry in _as_tuple(value)]


def _as_tuple(value: Any) -> tuple:
    if not isinstance(value, list | tuple):
        raise ContractError(f"expected a list, not {value!r}")
    return tuple(value)


def _get_required(section: Any, *keys: str) -> list[Any]:
    if missing := [key for key in keys if _as_object(section).get(key) is None]:
        raise ContractError(f"missing key {', '.join(missing)}")
    return [section[key] for key in keys]


def _parse_optional(section: Any, converters: Mapping[str, Any]) -> dict[str, Any]:
    settings = {
        key: value for key, value in _as_object(section).items() if value is not None
    }
    return {
        key: convert(settings[key])
        for key, convert in converters.items()
        if key in settings
    }


def _parse_enum(enum_cls: type[Choice], name: Any) -> Choice:
    try:
        return enum_cls[str(name).upper()]
    except KeyError:
        raise ContractError(f"{name!r} is none of {', '.join(enum_cls)}") from None


def _parse_bool(value: Any) -> bool:
    if str(value).lower() not in ("true", "false"):
        raise ContractError(f"expected true or false, not {value!r}")
    return str(value).lower() == "true"


def _reject_removed_setting(key: str, replacement: str) -> Callable[[Any], NoReturn]:
    """Return a converter that rejects a removed setting; ignoring it would change stored data."""

    def reject(_: Any) -> NoReturn:
        raise ContractError(f"{key} is no longer supported; use {replacement}")

    return reject


def _parse_position(value: Any) -> int:
    if not str(value).isdecimal() or int(value) < 1:
        raise ContractError(f"start and length count from 1, not {value!r}")
    return int(value)


_READ_SETTINGS = {
    "archive_path": str,
    "delimiter": lambda text: str(text).replace("\\t", "\t"),
    "header": _parse_bool,
    "bind_by_name": _parse_bool,
    "encoding": str,
    "multiline": _parse_bool,
    "mode": lambda name: _parse_enum(ReadMode, name),
    "blank_as_null": _parse_bool,
    "strict_cells": _parse_bool,
}
_INGESTION_SETTINGS = {
    "write_mode": lambda name: _parse_enum(WriteMode, name),
    "silver_mode": lambda name: _parse_enum(SilverMode, name),
    "dedup_keys": _as_tuple,
    "dedup_order_col": str,
    "redeliveries": lambda name: _parse_enum(RedeliveryMode, name),
    "dedup_scope": _reject_removed_setting(
        "dedup_scope", "silver_mode to deduplicate across files"
    ),
    "load_redeliveries": _reject_removed_setting("load_redeliveries", "redeliveries"),
}
