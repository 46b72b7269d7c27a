"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Usage: `python corpus_pipeline.py TABLES OUTPUT`, where the TABLES folder contains
`documents.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from feedgate import build_session
from feedgate.llm.bpe import encode
from feedgate.llm.decontamination import drop_contaminated
from feedgate.llm.near_duplicates.classes import drop_near_duplicates
from feedgate.llm.pii import redact_pii
from feedgate.llm.quality import drop_low_quality
from feedgate.llm.queries import load_multilingual_vocabulary, table
from feedgate.storage.scratch import new_scratch_path, staging, materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster and drop exact duplicate rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; null texts never match."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars, which is null for null text."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the token_ids and n_tokens columns; null text yields no tokens."""
    encoded_df = encode(docs, load_multilingual_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Output goes to the shared checkpoint folder. Only the final stage's files are retained, as they
    back the result. Every stage accepts full texts, extra columns and empty tables.
    """
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with staging(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
