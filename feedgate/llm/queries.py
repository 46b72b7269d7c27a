"""Queries that run each operator over a full table, given a SparkSession and a data directory.

The inputs are the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `conversations`.
Where an operator's output is large, the query returns counts and digests instead.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    greatest,
    isnull,
    length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from feedgate.llm import bpe, pii, quality
from feedgate.llm.batches import to_numpy_rows
from feedgate.llm.chat import format_chats
from feedgate.llm.decontamination import compute_benchmark_overlap
from feedgate.llm.html.extraction import extract_main_text, train_extractor
from feedgate.llm.language import identify_language, train_language_model
from feedgate.llm.near_duplicates.classes import cluster_near_duplicates
from feedgate.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls, url_path
from feedgate.llm.warc import read_archives, resolve_revisits, write_archives
from feedgate.storage.files import FileSystemClient
from feedgate.storage.scratch import get_scratch_dir

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE vocabulary from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary()
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")

    @arrow_udf("string")
    def ids_sha256(token_ids: pa.Array) -> pa.Array:
        packed = (ids.astype("<u4").tobytes() for ids in to_numpy_rows(token_ids))
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations for training, excluding any that is a prefix of another."""
    return format_chats(table(spark, sf_dir, "conversations"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page based on URL_RULES and host reputation.

    Labels are keyed by document, so they are joined on the doc_id at the end of the URL path. A
    page is bad if its document is labelled toxic or low quality. Unlabelled pages do not
    contribute to reputation.
    """
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path(col("url")), r"/([0-9]+)(?:\.html|/)?\z", 1)
    page_docs = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labelled_urls = page_docs.join(table(spark, sf_dir, "labels"), "doc_id").select(
        "url", is_bad.alias("bad")
    )
    return evaluate_urls(pages, labelled_urls, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, read them back and return record metadata."""
    payload = col("html").cast("binary").alias("payload")
    captures = table(spark, sf_dir, "pages").select("page_id", "url", payload)
    header_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    with FileSystemClient(spark).temporary_folder(get_scratch_dir(spark)) as temp_dir:
        write_archives(captures, f"{temp_dir}/archives")
        headers = read_archives(spark, f"{temp_dir}/archives").select(*header_cols)
        return resolve_revisits(headers, restore=["payload_bytes"])


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main PII types."""
    kinds = [recognizer.kind for recognizer in (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE)]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, with flags for failing a base rule and passing all."""
    base_rules = (quality.TOO_SHORT, quality.REPEATED_PHRASES)
    metrics = (
        quality.WORD_COUNT,
        quality.WORD_CHAR_COUNT,
        quality.SYMBOL_COUNT,
        quality.DUP_LINE_COUNT,
        quality.REPEAT_WORD_COUNT,
    )
    metric_cols = {metric: col(metric.name) for metric in metrics}
    return quality.evaluate_quality(
        table(spark, sf_dir, "documents"), report=metrics
    ).select(
        "doc_id",
        *metric_cols.values(),
        greatest(*[rule.verdict(metric_cols) for rule in base_rules]).alias(
            "base_failed"
        ),
        isnull("rejected_by").alias("kept"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = table(spark, sf_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs = table(spark, sf_dir, "documents")
    overlap = compute_benchmark_overlap(docs, table(spark, sf_dir, "benchmark"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(table(spark, sf_dir, "documents"))
