"""A positional inverted index stored in Parquet, with join-based phrase search.

The index is sharded by document: each task sorts the postings of its own documents by term and
writes them. Building it never shuffles postings or collects a posting list into one task, however
frequent the term. Terms are stored as 64-bit hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedgate.llm.joins import with_join_hint, bloom_prefilter, pin_and_coalesce
from feedgate.storage.files import escape_glob
from feedgate.storage.scratch import CheckpointedFrame

# ASCII letters and digits, plus all non-ASCII characters.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSITIONS_PER_BLOCK = 32


def split_words(text: Column) -> Column:
    """Split text into words without normalizing them. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def term_of(word: Column) -> Column:
    """Hash a word to its index term, lowercasing ASCII letters only."""
    is_ascii = octet_length(word) == length(word)
    slow_path = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(slow_path))


@dataclass(frozen=True)
class PhraseIndex:
    """An index of `postings` (term, doc_id, 0-based position) and a `lexicon` (term, frequency)."""

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str) -> PhraseIndex:
        """Index every word of `text` by integer `doc_id`, in a new directory on shared storage."""
        spark = docs.sparkSession
        doc_id = col("doc_id").cast("long")
        words = docs.select(
            doc_id, posexplode(split_words(col("text"))).alias("position", "word")
        )
        postings = words.select(
            term_of(col("word")).alias("term"), "doc_id", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(f"{index_dir}/postings")
        lexicon = (
            _read_postings(spark, index_dir)
            .groupBy("term")
            .agg(count("*").alias("frequency"))
        )
        lexicon.write.parquet(f"{index_dir}/lexicon")
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> PhraseIndex:
        """Open an existing index."""
        lexicon_reader = spark.read.schema("term long, frequency long")
        return cls(
            _read_postings(spark, index_dir),
            lexicon_reader.parquet(f"{escape_glob(index_dir)}/lexicon"),
        )

    def lengths(self) -> DataFrame:
        """Return doc_id and n_words for each document with at least one word."""
        n_words = (F.max("position") + 1).cast("long")
        return self.postings.groupBy("doc_id").agg(n_words.alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as rows of a unique `phrase` and its `terms`.

        Each occurrence of a phrase's rarest term anchors the expected positions of the others.
        The phrase matches if each term's nearest occurrence is within `slop` words of its
        expected position and no occurrence is used twice. Returns phrase, doc_id, the first and
        last position, and the largest such `distance`, which is 0 for an exact match.
        """
        plans = pin_and_coalesce(self._rarest_first(phrases))
        anchors = pin_and_coalesce(self._anchors(plans, slop)).frame
        steps = plans.select("seed", "phrase", "steps")
        probes = anchors.join(with_join_hint(steps), "seed").select(
            "phrase", "doc_id", "anchor", size("steps").alias("length"), inline("steps")
        )
        match_keys = ["phrase", "doc_id", "anchor", "length"]
        nearest_postings = (
            self._intersect(probes, slop)
            .groupBy(*match_keys, "shift")
            .agg(F.min(struct("distance", "position")).alias("nearest"))
        )
        return (
            nearest_postings.groupBy(*match_keys)
            .agg(
                collect_set("nearest.position").alias("positions"),
                F.max("nearest.distance").alias("distance"),
            )
            .where(size("positions") == col("length"))
            .select(
                "phrase",
                "doc_id",
                array_min("positions").alias("first"),
                array_max("positions").alias("last"),
                "distance",
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Build each phrase's `steps`: terms sorted by frequency, with their `shift` from the rarest.

        Overlapping phrases often have the same first two steps, and then share one `seed`.
        Phrases containing a term that is not in the index are dropped.
        """
        phrase_terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        ranked_terms = sort_array(collect_list(struct("frequency", "term", "offset")))

        def build_step(entry: Column) -> Column:
            shift = entry["offset"] - col("ranked")[0]["offset"]
            return struct(entry["term"].alias("term"), shift.alias("shift"))

        return (
            phrase_terms.join(
                bloom_prefilter(self.lexicon, phrase_terms, ["term"]), "term"
            )
            .groupBy("phrase", "length")
            .agg(ranked_terms.alias("ranked"))
            .where(size("ranked") == col("length"))
            .select("phrase", transform("ranked", build_step).alias("steps"))
            .withColumn("seed", xxhash64(F.slice("steps", 1, 2)))
        )

    def _anchors(self, plans: CheckpointedFrame, slop: int) -> DataFrame:
        """Intersect the posting lists of each seed's two terms.

        Returns seed, doc_id and the rarer term's position as `anchor`.
        """
        # A single-word phrase reuses its only term as the second term.
        second_step = coalesce(get("steps", 1), get("steps", 0))
        seeds = plans.frame.select(
            "seed",
            get("steps", 0)["term"].alias("term"),
            second_step["term"].alias("second"),
            second_step["shift"].alias("shift"),
        )
        seeds = pin_and_coalesce(seeds.distinct())
        anchor_postings = bloom_prefilter(self.postings, seeds.frame, ["term"]).join(
            with_join_hint(seeds), "term"
        )
        probes = anchor_postings.drop("term").withColumnsRenamed(
            {"position": "anchor", "second": "term"}
        )
        return (
            self._intersect(probes, slop).select("seed", "doc_id", "anchor").distinct()
        )

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Join probes to the postings of their `term` within `slop` words of `anchor + shift`.

        The join key includes a position block to avoid hot keys: a word repeated throughout a
        long document is joined only to nearby postings.
        """

        def to_block_id(position: Column) -> Column:
            return floor(position / _POSITIONS_PER_BLOCK)

        probes = pin_and_coalesce(probes).frame
        join_keys = ["term", "doc_id", "block"]
        expected_position = col("anchor") + col("shift")
        block_ids = sequence(
            to_block_id(expected_position - slop), to_block_id(expected_position + slop)
        )
        keyed_probes = probes.withColumn("block", explode(block_ids))
        term_postings = bloom_prefilter(self.postings, probes, ["term"])
        nearby_postings = bloom_prefilter(
            term_postings.withColumn("block", to_block_id(col("position"))),
            keyed_probes,
            join_keys,
        )
        joined = keyed_probes.join(nearby_postings.hint("merge"), join_keys)
        return joined.withColumn(
            "distance", F.abs(col("position") - expected_position)
        ).where(col("distance") <= slop)


def _read_postings(spark: SparkSession, index_dir: str) -> DataFrame:
    reader = spark.read.schema("term long, doc_id long, position int")
    return reader.parquet(f"{escape_glob(index_dir)}/postings")
