"""Tests for BPE merge replay against tiktoken, and for the encode/decode round trip."""

from __future__ import annotations

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import bpe, queries
from feedgate.llm.merge_replay import MergeTable, replay_merges
from feedgate.operators.frames import local_frame
from tests.llm.support import get_executed_plan, generate_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


def make_tokenizer(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=5),
)
def test_replay_matches_tiktoken_when_merge_enables_lower_rank_merge(tokens, words):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    replayed = replay_merges([word.encode() for word in words], MergeTable(ranks))
    assert replayed.to_pylist() == list(
        map(make_tokenizer(ranks).encode_ordinary, words)
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " \t\n \x1c\x85\xa0 x",
        "it's 12³ 日本語 👩‍👩‍👧\0",
        "<|endoftext|>",
    ]
    texts += ["same", "same", "a" * 20_000, generate_text(1, 50_000)]
    docs_df = local_frame(
        spark, [(text, "mine") for text in texts], "text string, token_ids string"
    )
    result = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    reference_tokenizer = make_tokenizer(vocabulary.ranks)
    assert [(row.text, row.token_ids, row.decoded) for row in result.collect()] == [
        (text, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert "Exchange" not in get_executed_plan(result)
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [([104, 105],), ([],), (None,), ([104, None],), ([256],), ([-1],)]
    docs_df = local_frame(spark, rows, "token_ids array<int>").coalesce(1)
    decoded = bpe.decode(docs_df, bpe.Vocabulary(SINGLE_BYTE_RANKS)).collect()
    assert [row.decoded for row in decoded] == [b"hi", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_document_digests_match_reference(spark, data_dir, vocabulary):
    encode = make_tokenizer(vocabulary.ranks).encode_ordinary
    expected = set()
    for doc in queries.table(spark, data_dir, "documents").collect():
        ids = encode(doc.text)
        contents = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.add(
            (doc.doc_id, len(ids), *[hashlib.sha256(c).hexdigest() for c in contents])
        )
    assert (
        set(map(tuple, queries.token_round_trip(spark, data_dir).collect())) == expected
    )
