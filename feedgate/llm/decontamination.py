"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from feedgate.llm.expressions import unique_column_name
from feedgate.llm.joins import with_join_hint, pin_and_coalesce
from feedgate.llm.phrase_index import PhraseIndex, term_of, split_words
from feedgate.storage.files import FileSystemClient
from feedgate.storage.scratch import get_scratch_dir

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the benchmark's distinct word n-grams, with columns phrase, terms and item_ids.

    An item shorter than `ngram_size` produces one n-gram. An item with no words produces none.
    """
    terms = transform(split_words(col("text")), term_of)
    items = benchmark.select("item_id", terms.alias("terms")).where(size("terms") > 0)
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("terms", start, ngram_size))
    return (
        items.select("item_id", explode(ngrams).alias("terms"))
        .groupBy("terms")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase", xxhash64("terms"))
    )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Compute n-gram overlap with `benchmark` (item_id, text) per row of `docs` (doc_id, text).

    Returns doc_id, n_words, n_hit (words covered by exact n-gram matches), item_ids (sorted IDs of
    the items with exact matches) and n_near (additional words covered by proximity matches, which
    allow words to shift by up to `slop` positions).

    Null text has zero words. Items with a null ID count toward matches but are omitted from
    item_ids. Rows that share a doc_id are indexed as one document and get the same result. Rows
    with a null doc_id are keyed by their text. Other columns are ignored, and either input may be
    empty.
    """
    ngrams = pin_and_coalesce(build_benchmark_ngrams(benchmark, ngram_size))
    with _temporary_index(docs) as index:
        matches = index.search(ngrams.frame, slop)
        matches = pin_and_coalesce(
            matches.withColumn("exact", col("distance") == 0)
        ).frame
        doc_lengths = pin_and_coalesce(index.lengths()).frame
    overlap_counts = (
        matches.select(
            "doc_id", "exact", explode(sequence("first", "last")).alias("position")
        )
        .groupBy("doc_id", "position")
        .agg(bool_or("exact").alias("exact"))
        .groupBy("doc_id")
        .agg(count_if("exact").alias("n_hit"), count_if(~col("exact")).alias("n_near"))
    )
    matched_items = (
        matches.where("exact")
        .join(with_join_hint(ngrams.select("phrase", "item_ids")), "phrase")
        .select("doc_id", explode("item_ids").alias("item_id"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_stats = doc_lengths.join(overlap_counts, "doc_id", "left").join(
        matched_items, "doc_id", "left"
    )
    doc_keys = docs.select("doc_id", _index_key().alias("key"))
    return doc_keys.join(
        doc_stats.withColumnRenamed("doc_id", "key"), "key", "left"
    ).select(
        "doc_id",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("n_words", "n_hit", "n_near")
        ],
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns.

    A positive `slop` also drops proximity matches. Nulls and duplicate IDs are handled as in
    `compute_benchmark_overlap`.
    """
    ngrams = pin_and_coalesce(build_benchmark_ngrams(benchmark, ngram_size)).frame
    join_key = unique_column_name(docs, "key")
    with _temporary_index(docs) as index:
        matches = index.search(ngrams, slop)
        contaminated_keys = pin_and_coalesce(
            matches.select(col("doc_id").alias(join_key)).distinct()
        )
    return docs.join(
        with_join_hint(contaminated_keys), _index_key() == col(join_key), "left_anti"
    )


@contextmanager
def _temporary_index(docs: DataFrame) -> Iterator[PhraseIndex]:
    spark = docs.sparkSession
    with FileSystemClient(spark).temporary_folder(get_scratch_dir(spark)) as index_dir:
        yield PhraseIndex.build(
            docs.select(_index_key().alias("doc_id"), "text"), index_dir
        )


def _index_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))
