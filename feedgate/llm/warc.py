"""Read and write WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    try_element_at,
    upper,
    when,
)

from feedgate.llm.joins import with_join_hint
from feedgate.llm.warc_files import read_records, record, write_records
from feedgate.operators.joins import lookup_join
from feedgate.storage.scratch import checkpoint_frame, checkpoint_with_metrics

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Feedgate-Page-ID"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n"

# Spark's conv() emits base32hex, while digests use the standard base32 alphabet (RFC 4648).
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32."""
    hex_chunks = [substring(sha1(payload), start, 10) for start in range(1, 41, 10)]
    base32hex = concat(*[lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks])
    return translate(base32hex, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def write_archives(
    captures: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
) -> None:
    """Write `captures` (page_id, url, binary payload) to a new directory with generated headers.

    Among captures sharing a payload of at least `min_revisit_bytes`, the one with the highest
    page_id becomes the response and the rest become revisits. Only headers are shuffled by digest,
    and they are pre-aggregated, so even a payload shared by a third of all pages causes no skew.

    A null payload is treated as empty. A null page_id or url omits that header field. Null page
    ids rank lowest, and ties are broken by record id. Rows identical in all three columns are
    deduplicated. Spaces, tabs and line breaks in URLs are percent-encoded. Other columns are
    ignored, and empty input produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with_headers = _add_header_columns(captures)
    headers = with_headers.drop("payload")
    headers = checkpoint_frame(
        headers.groupBy(*headers.columns).agg(count("*").alias("rows"))
    )
    original = F.max(struct("page_id", "record_id", "url"))
    originals = checkpoint_with_metrics(
        headers.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(original.alias("original"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    with_originals = lookup_join(headers, originals, ["payload_digest"], "left")
    duplicates = checkpoint_with_metrics(
        with_originals.where(is_revisit | (col("rows") > 1))
    )

    unique_responses = with_headers.join(
        with_join_hint(duplicates.select("record_id")), "record_id", "left_anti"
    )
    duplicate_response_ids = checkpoint_with_metrics(
        duplicates.frame.where(~is_revisit).select("record_id")
    )
    responses = unique_responses
    if duplicate_response_ids.rows:
        duplicate_responses = with_headers.join(
            with_join_hint(duplicate_response_ids), "record_id", "left_semi"
        )
        responses = unique_responses.unionByName(duplicate_responses.distinct())
    revisits = duplicates.frame.where(is_revisit)
    records = responses.select(_serialize_record(RESPONSE, date, content_type)).union(
        revisits.select(_serialize_record(REVISIT, date, content_type))
    )
    write_records(records, output_dir, date)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from a directory of WARC files.

    Returns archive, record_id, record_type, date, page_id, url, payload_digest, payload_bytes and
    payload. The digest is computed from the payload for responses and read from the header for
    revisits. A revisit's payload columns are null until `resolve_revisits` populates them.
    """

    def get_header(name: str) -> Column:
        return try_element_at("fields", lit(name.lower()))

    is_response = get_header("WARC-Type") == RESPONSE
    header_digest = upper(
        regexp_replace(get_header("WARC-Payload-Digest"), "(?i)^sha1:", "")
    )
    records = read_records(spark, input_dir).where(
        get_header("WARC-Type").isin(RESPONSE, REVISIT)
    )
    return records.withColumn("computed", payload_digest(col("payload"))).select(
        "archive",
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Date").try_cast("timestamp").alias("date"),
        get_header(_PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        when(is_response, col("computed"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        when(is_response, octet_length("payload")).cast("long").alias("payload_bytes"),
        when(is_response, col("payload")).alias("payload"),
    )


def resolve_revisits(
    records: DataFrame, restore: Sequence[str] = ("payload_bytes", "payload")
) -> DataFrame:
    """Populate each revisit's `restore` columns from the response with the same digest.

    Adds `refers_to`, the page_id of that response. If several match, the highest page_id is used.
    `refers_to` is null for responses and for revisits with no matching response in `records`.
    Omit `payload` from both arguments to move only headers.
    """
    records = checkpoint_frame(records)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    revisit_digests = checkpoint_with_metrics(
        revisits.select("payload_digest").distinct()
    )
    original = F.max(struct(col("page_id").alias("refers_to"), *restore))
    originals = checkpoint_with_metrics(
        non_revisits.where(col("record_type") == RESPONSE)
        .join(with_join_hint(revisit_digests), "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(original.alias("original"))
        .select("payload_digest", "original.*")
    )
    unresolved = revisits.drop("refers_to", *restore)
    resolved = lookup_join(unresolved, originals, ["payload_digest"], "left")
    return non_revisits.withColumn("refers_to", lit(None)).unionByName(resolved)


def _add_header_columns(captures: DataFrame) -> DataFrame:
    """Add WARC header columns. Record ids are content hashes, so they are stable across scans."""
    url = col("url")
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    record_hash = md5(to_json(struct("page_id", "url", "payload_digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        octet_length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    ).withColumn("record_id", record_id)


def _serialize_record(record_type: str, date: str, content_type: str) -> Column:
    block = format_string(_HTTP_HEAD, lit(content_type), "payload_bytes").cast("binary")
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        _PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    if record_type == RESPONSE:
        block = concat(block, "payload")
    else:
        fields |= {
            "WARC-Profile": lit(_REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": lit(date),
        }
    return record(fields, block).alias("record")
