"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

from __future__ import annotations

import corpus_pipeline
from feedgate.llm.queries import load_multilingual_vocabulary
from feedgate.operators.frames import local_frame
from tests.llm.support import replace_words, generate_text

DOC_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)
QUESTION = generate_text(99, 15)


def run(spark, folder, docs):
    rows = [(doc_id, text, None, None, None, "mine") for doc_id, text in docs]
    local_frame(spark, rows, DOC_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = local_frame(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    docs = [(1, original), (1, original), (2, replace_words(original, 50))]
    docs += [(3, "short"), (4, None), (5, "")]
    docs += [
        (6, f"{generate_text(3, 80)} {QUESTION}"),
        (7, f"{generate_text(4, 80)} a@b.test"),
        (None, long_text),
    ]
    actual = run(spark, tmp_path, docs)
    assert len(actual) == 3
    assert {row.doc_id: row.text for row in actual} == {
        1: original,
        7: f"{generate_text(4, 80)} [EMAIL]",
        None: long_text,
    }
    tokens_by_rank = {
        rank: token for token, rank in load_multilingual_vocabulary().ranks.items()
    }
    for row in actual:
        assert (
            b"".join(tokens_by_rank[rank] for rank in row.token_ids).decode()
            == row.text
        )
        assert (row.n_chars, row.n_tokens, row.key) == (
            len(row.text),
            len(row.token_ids),
            "mine",
        )


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
