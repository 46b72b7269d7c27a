"""Tests for the positional index and benchmark overlap against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re

from feedgate.llm import queries
from feedgate.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from feedgate.operators.frames import local_frame
from tests.llm.support import generate_text, uses_python_udf
from tests.support import session_settings

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    tokens = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for ngram in {item[i : i + 10] for i in range(max(len(item) - 9, 1))} - {()}:
            for start in (
                i for i in range(len(tokens)) if tokens[i : i + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_ids.add(str(item_id))
    ids_digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
    return (
        len(tokens),
        len(matched_positions),
        len(matched_ids),
        ids_digest,
        bool(matched_positions),
    )


def test_matches_brute_force_on_small_vocabulary(spark, tmp_path):
    rng = random.Random(4)

    def make_text(num_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "Éb", "ÉB", "éb"], [8, 8, 16, 1, 1, 1], k=num_words
        )
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = list(
        enumerate(
            [make_text(14) for _ in range(10)] + ["Éb éb", "7", "?!", None, "absent a"]
        )
    )
    docs = list(
        enumerate(
            [make_text(rng.randrange(200)) for _ in range(60)] + [None, "", "x 7"]
        )
    )
    local_frame(spark, docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    local_frame(spark, items * 2, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = queries.benchmark_contamination(spark, str(tmp_path))
        actual = [row[1:6] for row in sorted(result.collect())]
    assert actual == [reference_overlap(text, items) for _, text in docs]
    assert 10 < sum(row[-1] for row in actual) < 55
    assert not uses_python_udf(result)


def test_proximity_matches_and_edge_case_rows(spark):
    item = generate_text(1, 10).split()
    docs = [
        *[(1, " ".join(item))] * 2,
        (2, " ".join([*item[:5], "um", *item[5:]])),
        (3, " ".join([*item[:5], "um", "um", "um", *item[5:]])),
        (4, "la " * 20_000),
        (None, f"{generate_text(2, 30)} {' '.join(item)}"),
        (None, "clean"),
    ]
    docs_df = local_frame(spark, docs, DOCS).selectExpr(
        "*", "0 AS key", "0 AS position"
    )
    benchmark_df = local_frame(spark, [(9, " ".join(item)), (None, "la la")], ITEMS)
    assert sorted(
        map(tuple, compute_benchmark_overlap(docs_df, benchmark_df).collect()), key=str
    ) == [
        (1, 10, 10, 0, [9]),
        (1, 10, 10, 0, [9]),
        (2, 11, 0, 11, []),
        (3, 13, 0, 0, []),
        (4, 20_000, 20_000, 0, []),
        (None, 1, 0, 0, []),
        (None, 40, 10, 0, [9]),
    ]
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert set(map(tuple, clean_rows)) == {(*docs[i], 0, 0) for i in (2, 3, 6)}


def test_empty_tables(spark):
    docs_df = local_frame(spark, [(1, "a")], DOCS)
    benchmark_df = local_frame(spark, [(1, "a")], ITEMS)
    assert compute_benchmark_overlap(docs_df.limit(0), benchmark_df).collect() == []
    (row,) = compute_benchmark_overlap(docs_df, benchmark_df.limit(0)).collect()
    assert tuple(row) == (1, 1, 0, 0, [])
