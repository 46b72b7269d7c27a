"""Tests for writing and reading deduplicated WARC archives. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PySparkException

from feedgate.llm import queries
from feedgate.llm.warc import read_archives, resolve_revisits, write_archives
from feedgate.operators.frames import local_frame

PAGE_SCHEMA = "page_id long, url string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    rows = [(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abc"), (4, "u", b"abc")]
    write_archives(
        local_frame(spark, rows, PAGE_SCHEMA), f"{tmp_path}/new", min_revisit_bytes=3
    )
    revisits_df = read_archives(spark, f"{tmp_path}/new").where(
        "record_type = 'revisit'"
    )
    assert [row.page_id for row in revisits_df.collect()] == [3]


def test_reads_external_archive_with_dangling_revisit_and_rejects_truncation(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type:\r\n revisit\r\nWARC-Payload-Digest: sha1:abc\r\n"
    (tmp_path / "a.warc").write_bytes(record + b"Content-Length: 0\r\n\r\n\r\n\r\n")
    (row,) = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (row.payload_digest, row.refers_to, row.payload) == ("ABC", None, None)
    # Deliberately truncated: the payload is shorter than Content-Length.
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record + b"Content-Length: 9\r\n\r\nx")
    )
    with pytest.raises(PySparkException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    write_archives(local_frame(spark, [], PAGE_SCHEMA), f"{tmp_path}/new")
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/new")).collect() == []


def test_round_trip_preserves_all_pages(spark, data_dir):
    pages = queries.table(spark, data_dir, "pages").collect()
    assert sorted(
        map(tuple, queries.archive_round_trip(spark, data_dir).collect())
    ) == sorted(
        (p.page_id, len(p.html.encode()), digest(p.html.encode()), "response", None)
        for p in pages
    )
