"""Extract raw record text from lines or whole files.

`lines_df` has unordered rows of `file_path`, `line_no` and `line_text`. `files` selects the files
to read: it has one row per `_source_file`, whose columns are joined to each record of that file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    decode,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from feedgate.columns import SOURCE_FILE
from feedgate.contracts.model import Contract
from feedgate.functions.text import (
    as_column_name,
    is_blank,
    split_cells,
    split_lines,
    split_records,
    strip_byte_order_mark,
)
from feedgate.operators.joins import lookup_join
from feedgate.operators.lines import get_first_lines
from feedgate.session import with_contract_semantics
from feedgate.sources.parsing import REARRANGED, TEXT
from feedgate.storage.scratch import CheckpointedFrame, checkpoint_with_metrics

_EMPTY_CELL = '""'


def decode_files(
    contents_df: DataFrame, files: CheckpointedFrame, encoding: str = "UTF-8"
) -> DataFrame:
    """Filter `contents_df` by `file_path` to the selected files and decode `file_bytes` to `_text`."""
    selected_df = lookup_join(
        contents_df.withColumnRenamed("file_path", SOURCE_FILE), files, [SOURCE_FILE]
    )
    text = decode("file_bytes", encoding).alias(TEXT)
    return with_contract_semantics(selected_df, lambda df: df.select("*", text)).drop(
        "file_bytes"
    )


def split_files_into_lines(
    contents_df: DataFrame, files: CheckpointedFrame, contract: Contract
) -> DataFrame:
    """Split the selected delimited files into rows with the `lines_df` columns, keeping headers."""
    records_df = _split_files_into_records(contents_df, files, contract)
    return records_df.withColumnsRenamed({SOURCE_FILE: "file_path", TEXT: "line_text"})


def extract_record_texts(
    contents_df: DataFrame, files: CheckpointedFrame, contract: Contract
) -> DataFrame:
    """Decode the selected delimited files into one `_text` row per record, excluding headers."""
    records_df = _split_files_into_records(contents_df, files, contract)
    return records_df.where("line_no > 0") if contract.has_header else records_df


def extract_line_texts(
    lines_df: DataFrame, files: CheckpointedFrame, skip_header: bool
) -> DataFrame:
    """Return the selected files' lines as `_text`. A file's header is its first non-blank line."""
    if not skip_header:
        return _filter_lines_by_files(lines_df, files)
    headers_df = (
        lines_df.where(~is_blank("line_text"))
        .groupBy(col("file_path").alias(SOURCE_FILE))
        .agg(F.min("line_no").alias("header_no"))
    )
    joined_df = _filter_lines_by_files(
        lines_df, checkpoint_with_metrics(files.frame.join(headers_df, SOURCE_FILE))
    )
    return joined_df.where("line_no > header_no").drop("header_no")


def reorder_fields_by_header(
    lines_df: DataFrame, files: CheckpointedFrame, contract: Contract
) -> DataFrame:
    """Return delimited records as `_text`, mapping their fields by each file's header.

    Files with different headers are read together. When a header differs from the contract,
    `_rearranged` holds the record's values in the declared order. Fields missing from the header
    get an empty value, and lines that repeat the header are dropped.
    """
    layouts_df = _parse_header_layouts(lines_df, contract)
    records_df = _filter_lines_by_files(
        lines_df, checkpoint_with_metrics(files.frame.join(layouts_df, SOURCE_FILE))
    ).where(~is_blank(TEXT) & (strip_byte_order_mark(TEXT) != col("_header")))
    values = when(col("_is_drifted"), split_cells(col(TEXT), contract.delimiter))
    reordered_text = when(col("_is_drifted"), _reorder_cells(contract))
    return records_df.withColumn("_cells", values).select(
        *files.frame.columns, "line_no", TEXT, reordered_text.alias(REARRANGED)
    )


def foreign_headers(lines_df: DataFrame, contract: Contract) -> DataFrame:
    """Return `file_path` and `header` for files whose first line matches no declared field.

    These files use a different delimiter or lack a header, so binding by name gives only nulls.
    """
    unmatched_df = _parse_header_layouts(lines_df, contract).where(
        array_max("_places") < 0
    )
    return unmatched_df.selectExpr(f"{SOURCE_FILE} AS file_path", "_header AS header")


def _split_files_into_records(
    contents_df: DataFrame, files: CheckpointedFrame, contract: Contract
) -> DataFrame:
    file_text = col(TEXT)
    records = (
        split_records(file_text, contract.delimiter)
        if contract.multiline
        else split_lines(file_text)
    )
    non_blank_records = F.filter(records, lambda record: ~is_blank(record))
    return decode_files(contents_df, files, contract.encoding).select(
        *files.frame.columns, posexplode(non_blank_records).alias("line_no", TEXT)
    )


def _filter_lines_by_files(lines_df: DataFrame, files: CheckpointedFrame) -> DataFrame:
    text_df = lines_df.selectExpr(
        f"file_path AS {SOURCE_FILE}", "line_no", f"line_text AS {TEXT}"
    )
    return lookup_join(text_df, files, [SOURCE_FILE])


def _parse_header_layouts(lines_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each file's `_header`, column count (`_width`) and field positions (`_places`)."""
    declared_names = lit([field.name.lower() for field in contract.cell_fields])
    header = strip_byte_order_mark("line_text")
    headers_df = get_first_lines(lines_df).select(
        col("file_path").alias(SOURCE_FILE),
        header.alias("_header"),
        transform(split_cells(header, contract.delimiter), as_column_name).alias(
            "names"
        ),
    )
    positions = transform(
        declared_names, lambda name: array_position("names", name).cast("int") - 1
    )
    return headers_df.select(
        SOURCE_FILE,
        "_header",
        size("names").alias("_width"),
        positions.alias("_places"),
        (col("names") != declared_names).alias("_is_drifted"),
    )


def _reorder_cells(contract: Contract) -> Column:
    ordered_values = [
        coalesce(get("_cells", col("_places")[index]), lit(_EMPTY_CELL))
        for index in range(len(contract.cell_fields))
    ]
    # Append an extra value to records that do not match their header so they remain malformed.
    is_malformed = (size("_cells") != col("_width")) | (array_max("_places") < 0)
    extra_value = when(is_malformed, _EMPTY_CELL)
    return concat_ws(contract.delimiter, *ordered_values, extra_value)
