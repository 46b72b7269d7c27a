"""Byte-level BPE tokenization using batched merge replay.

Instead of encoding words one at a time, each task deduplicates the words in its input and applies
the vocabulary's merges to the whole batch, as in tokenizer training. This requires no shuffle, and
each distinct word is encoded only once per batch.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedgate.functions.names import column
from feedgate.llm.batches import slice_batches, to_list_array
from feedgate.llm.expressions import text_or_empty
from feedgate.llm.merge_replay import MergeTable, replay_merges

# Pre-tokenization pattern of common byte-level vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Flush a merge batch when it reaches either limit: bytes of distinct words, or total word count.
_MERGE_BATCH_BYTES = 3 * 2**20
_MERGE_BATCH_WORDS = 4 * 2**20
_TEXTS_PER_BATCH = 256
_DECODE_BATCH_IDS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local rank file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token IDs for each document, without truncation or special tokens.

    Null or empty text produces an empty array. Merges of equal rank are applied left to right.
    Rows are encoded independently, so duplicates are preserved and document length is limited only
    by task memory. Letter and digit classes follow the `regex` package's Unicode version.
    """
    merge_table = MergeTable(vocabulary.ranks)
    pattern = regex.compile(vocabulary.pattern)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for words, doc_word_ids in _pretokenize_batches(
                (text.as_py() for text in batch), pattern
            ):
                encoded_words = replay_merges(words, merge_table)
                for start in range(0, len(doc_word_ids), _TEXTS_PER_BATCH):
                    yield _assemble_token_ids(
                        doc_word_ids[start : start + _TEXTS_PER_BATCH], encoded_words
                    )

    # Mark the UDF nondeterministic so that Spark does not rerun it for every use of its output.
    return docs.withColumn(
        output_col, encode_udf.asNondeterministic()(text_or_empty(text_col))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ID arrays into a binary column, which may contain partial UTF-8 characters.

    The result is null if the array is null or contains a null or unknown ID.
    """
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(
        pa.array(tokens, pa.binary())
    )

    @arrow_udf("binary")
    def decode_udf(batch: pa.Array) -> pa.Array:
        slices = slice_batches([batch], _DECODE_BATCH_IDS)
        return pa.concat_arrays(
            [_decode_to_bytes(id_lists, broadcast_tokens.value) for id_lists in slices]
        )

    return docs.withColumn(output_col, decode_udf(column(ids_col)))


def _pretokenize_batches(
    texts: Iterable[str], pattern: regex.Pattern
) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """Yield dictionary-encoded batches as (distinct words, word IDs per document)."""
    word_to_id, words, doc_word_ids, n_bytes, n_words = (
        defaultdict(count().__next__),
        [],
        [],
        0,
        0,
    )
    for text in texts:
        doc_words = _pretokenize(text, pattern)
        doc_word_ids.append(
            np.fromiter(
                map(word_to_id.__getitem__, doc_words), np.int32, len(doc_words)
            )
        )
        new_words = [
            word.encode()
            for word in islice(reversed(word_to_id), len(word_to_id) - len(words))
        ]
        words += reversed(new_words)
        n_bytes = n_bytes + sum(map(len, new_words))
        n_words = n_words + len(doc_words)
        if n_bytes >= _MERGE_BATCH_BYTES or n_words >= _MERGE_BATCH_WORDS:
            yield words, doc_word_ids
            word_to_id, words, doc_word_ids, n_bytes, n_words = (
                defaultdict(count().__next__),
                [],
                [],
                0,
                0,
            )
    yield words, doc_word_ids


def _pretokenize(text: str, pattern: regex.Pattern) -> list[str]:
    if pattern.groups:
        return [match[0] for match in pattern.finditer(text)]
    return pattern.findall(text, concurrent=False)


def _assemble_token_ids(
    doc_word_ids: list[np.ndarray], encoded_words: pa.ListArray
) -> pa.ListArray:
    word_tokens = encoded_words.take(np.concatenate(doc_word_ids))
    doc_offsets = np.cumsum([0, *map(len, doc_word_ids)])
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(doc_offsets), word_tokens.values
    )


def _decode_to_bytes(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    token_lists = to_list_array(tokens.take(pc.if_else(in_range, ids, None)), lengths)
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)
