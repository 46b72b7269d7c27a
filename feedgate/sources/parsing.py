"""Parse raw record text into typed columns.

Each parser replaces the `_text` column with the contract's fields and `_corrupt_record`.
Unparseable values become null and never fail the job; `_corrupt_record` then holds the raw
record. Other columns pass through unchanged.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    inline,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    substring,
    transform,
    trim,
    try_to_timestamp,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from feedgate.columns import CORRUPT_RECORD, RAW_LINE
from feedgate.contracts.model import Contract, Field, FileFormat
from feedgate.functions.names import column
from feedgate.functions.text import is_blank, strip_byte_order_mark
from feedgate.session import with_contract_semantics
from feedgate.sources.json_numbers import (
    may_be_respelled,
    quote_non_integer_numbers,
    without_marks,
)

TEXT = "_text"
# Optional column for delimited records. When non-null, it is parsed instead of `_text`.
REARRANGED = "_rearranged"

_MALFORMED_DOCUMENT = "_broken_document"
_MARKED_RECORD = "_marked_record"
_SENTINEL_KEY = "\ufdd0end"


def cell_schema(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def parser_schema(contract: Contract) -> StructType:
    return cell_schema(contract.cell_fields).add(CORRUPT_RECORD, StringType())


def parser_options(contract: Contract) -> dict[str, str]:
    """Return the options shared by Spark's file readers, `from_csv` and `from_json`."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
        "timeZone": "UTC",
    }
    if contract.file_format == FileFormat.DELIMITED:
        options["sep"] = contract.delimiter
    return options


def expand_struct_once(record: Column) -> Column:
    """Expand a struct into columns, evaluating all of its fields exactly once.

    The generator blocks predicate pushdown and column pruning. As a result, filtering on a parsed
    field does not reparse the record, and malformed record detection does not depend on which
    columns are selected downstream.
    """
    return inline(array(record))


def parse_records(text_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse one record per row. Blank records are kept only for fixed-width files."""
    if contract.file_format == FileFormat.FIXED:
        return _parse_fixed_width(text_df, contract)
    if contract.file_format == FileFormat.DELIMITED:
        return _parse_delimited(text_df.where(~is_blank(TEXT)), contract)
    return nullify_malformed_json(
        _parse_json_lines(text_df.where(_is_non_blank()), contract), contract
    )


def nullify_malformed_json(records_df: DataFrame, contract: Contract) -> DataFrame:
    """Set all data fields to null for records whose text is not a complete JSON value.

    If a record is truncated inside a nested value, Spark treats it as a single unparseable field
    and keeps the preceding fields. The partial record would otherwise pass as a valid row.
    """
    is_complete = col(CORRUPT_RECORD).isNull() | _is_complete_json(CORRUPT_RECORD)
    return records_df.withColumns(
        {
            field.name: when(is_complete, column(field.name))
            for field in contract.cell_fields
        }
    )


def parse_json_documents(text_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse one JSON document per row, either a single object or an array of objects.

    A document that is invalid JSON or has trailing content produces a single row of nulls.
    """
    documents_df = text_df.withColumn(TEXT, strip_byte_order_mark(TEXT)).where(
        _is_non_blank()
    )
    if contract.keeps_corrupt_records:
        # Parse elements separately so an invalid value marks only its own element as corrupt.
        malformed_text = when(~_is_complete_json(TEXT), col(TEXT))
        flagged_df = documents_df.withColumn(_MALFORMED_DOCUMENT, malformed_text)
        elements_df = flagged_df.withColumn(TEXT, explode(json_elements()))
        is_complete = col(_MALFORMED_DOCUMENT).isNull()
        columns = {
            field.name: when(is_complete, column(field.name))
            for field in contract.cell_fields
        }
        columns[CORRUPT_RECORD] = coalesce(_MALFORMED_DOCUMENT, CORRUPT_RECORD)
        return (
            parse_records(elements_df, contract)
            .withColumns(columns)
            .drop(_MALFORMED_DOCUMENT)
        )
    schema = cell_schema(contract.cell_fields)
    parsed = from_json(TEXT, ArrayType(schema), parser_options(contract))
    marked_records = from_json(
        quote_non_integer_numbers(col(TEXT)), ArrayType(_build_string_schema(contract))
    )
    restored = _restore_exact_numbers(parsed, coalesce(marked_records, array()), schema)
    records = coalesce(
        when(_is_complete_json(TEXT), restored), array(lit(None).cast(schema))
    )
    return documents_df.select("*", inline(records)).drop(TEXT)


def json_elements() -> Column:
    """Split `_text` into element strings if it is exactly one JSON array, else return `[_text]`."""
    is_array = col(TEXT).rlike(r"\A\s*\[") & _is_complete_json(TEXT)
    elements = from_json(
        coalesce(quote_non_integer_numbers(col(TEXT)), TEXT), "array<string>"
    )
    return when(is_array, transform(elements, without_marks)).otherwise(array(TEXT))


def fixed_width_cell(line_column: str, field: Field) -> Column:
    """Extract a fixed-width field from a line, or '' if the line ends before the field starts."""
    value = substring(line_column, field.start, field.length)
    return trim(value) if field.trim else value


def _parse_delimited(text_df: DataFrame, contract: Contract) -> DataFrame:
    def parse_csv(text: Column) -> DataFrame:
        record = from_csv(
            text, parser_schema(contract).toDDL(), parser_options(contract)
        )
        return text_df.select("*", expand_struct_once(record))

    if REARRANGED not in text_df.columns:
        return parse_csv(col(TEXT)).drop(TEXT)
    original_text = when(col(CORRUPT_RECORD).isNotNull(), col(TEXT))
    records_df = parse_csv(coalesce(REARRANGED, TEXT))
    return records_df.withColumn(CORRUPT_RECORD, original_text).drop(TEXT, REARRANGED)


def _parse_json_lines(text_df: DataFrame, contract: Contract) -> DataFrame:
    """Parse JSON Lines, reparsing only records whose string fields may hold reformatted numbers."""
    record = from_json(TEXT, parser_schema(contract), parser_options(contract))
    string_columns = {
        field.name: column(field.name)
        for field in contract.cell_fields
        if field.is_text
    }
    needs_reparse = reduce(
        operator.or_, map(may_be_respelled, string_columns.values()), lit(False)
    )
    marked_record = from_json(
        quote_non_integer_numbers(col(TEXT)), _build_string_schema(contract)
    )
    restored_columns = {
        name: coalesce(without_marks(col(_MARKED_RECORD)[name]), value)
        for name, value in string_columns.items()
    }
    return (
        text_df.select("*", expand_struct_once(record))
        .select(
            "*",
            expand_struct_once(
                struct(when(needs_reparse, marked_record).alias(_MARKED_RECORD))
            ),
        )
        .withColumns(restored_columns)
        .drop(TEXT, _MARKED_RECORD)
    )


def _parse_fixed_width(text_df: DataFrame, contract: Contract) -> DataFrame:
    raw_values = {
        field: fixed_width_cell(RAW_LINE, field) for field in contract.cell_fields
    }
    typed_values = {
        field.name: _cast_cell(value, field, contract)
        for field, value in raw_values.items()
    }
    raw_df = text_df.withColumnRenamed(TEXT, RAW_LINE)
    records_df = with_contract_semantics(
        raw_df, lambda df: df.withColumns(typed_values)
    )
    if not contract.keeps_corrupt_records:
        return records_df
    any_cast_failed = lit(False)
    for field, value in raw_values.items():
        if not field.is_text:
            any_cast_failed |= column(field.name).isNull() & ~is_blank(value)
    return records_df.withColumn(CORRUPT_RECORD, when(any_cast_failed, col(RAW_LINE)))


def _cast_cell(value: Column, field: Field, contract: Contract) -> Column:
    if field.is_text:
        return when(~is_blank(value), value) if contract.blank_as_null else value
    if field.time_format and field.is_time:
        value = try_to_timestamp(value, lit(field.time_format))
    elif isinstance(field.data_type, DecimalType):
        value = _clamp_exponent(value)
    return value.cast(field.data_type)


def _clamp_exponent(number: Column) -> Column:
    """Rounding 1e-999999999 would stall or fail the job; with a smaller exponent it is 0 too."""
    clamped = regexp_replace(number, "[eE]-0*[1-9][0-9]{3,}", "e-999")
    return when(number.contains("e-") | number.contains("E-"), clamped).otherwise(
        number
    )


def _build_string_schema(contract: Contract) -> StructType:
    return cell_schema(Field(field.name) for field in contract.cell_fields)


def _restore_exact_numbers(
    records: Column, marked_records: Column, schema: StructType
) -> Column:
    """Restore the original number text in string fields from `marked_records`, where available."""

    def merge_record(record: Column, marked_record: Column) -> Column:
        def restore_field(field: StructField) -> Column:
            value = record[field.name]
            if field.name != CORRUPT_RECORD and isinstance(field.dataType, StringType):
                value = coalesce(without_marks(marked_record[field.name]), value)
            return value.alias(field.name)

        return struct(*map(restore_field, schema))

    return zip_with(records, marked_records, merge_record)


def _is_complete_json(column_name: str) -> Column:
    """Return whether a column holds exactly one JSON value with no trailing content.

    Spark's JSON functions stop after the first value, so this wraps the text in an object and
    checks that a sentinel key is parsed immediately after it.
    """
    wrapped = concat(lit('{"value":'), column_name, lit(f',"{_SENTINEL_KEY}":0}}'))
    return json_object_keys(wrapped).eqNullSafe(lit(["value", _SENTINEL_KEY]))


def _is_non_blank() -> Column:
    return col(TEXT).rlike(r"\S")
