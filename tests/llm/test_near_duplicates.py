"""Test weighted MinHash, connected components and near-duplicate clustering against brute force."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedgate.llm.near_duplicates.classes import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from feedgate.llm.near_duplicates.components import connected_components
from feedgate.llm.near_duplicates.sampling import WeightedMinHashSampler
from feedgate.operators.frames import local_frame
from tests.llm.support import replace_words, generate_text
from tests.support import session_settings

DOC_SCHEMA = "doc_id long, text string"


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def reference_duplicate_clusters(texts: list[str]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {s: math.sqrt(1 + math.log(len(counts) / n)) for s, n in doc_freq.items()}
    vectors = [
        Counter({s: n * idf[s] for s, n in counts[text].items()}) for text in texts
    ]

    def is_near_duplicate(pair: tuple[int, int]) -> bool:
        left, right = (vectors[i] for i in pair)
        are_equal = texts[pair[0]] == texts[pair[1]]
        return are_equal or 0 < 0.8 * (left | right).total() <= (left & right).total()

    pairs = itertools.combinations(range(len(texts)), 2)
    return reference_connected_components(len(texts), filter(is_near_duplicate, pairs))


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = rng.integers(-(2**63), 2**63 - 1, 400)
    left, right = rng.integers(1000, 9000, (2, 400))
    sampler = WeightedMinHashSampler(2000)
    collisions = np.equal(
        sampler.sample(shingles, left), sampler.sample(shingles, right)
    ).all(0)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collisions.mean() == pytest.approx(similarity, abs=0.035)


def test_connected_components_on_graph_too_large_for_one_task(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(20)] + [
        (node, 99) for node in range(80, 99)
    ]
    edges += [tuple(rng.sample(range(25, 80), 2)) for _ in range(35)]
    edges_df = local_frame(spark, edges, "node long, root long")
    actual = connected_components(edges_df, links_per_task=25)
    expected = {
        node: root
        for node, root in enumerate(reference_connected_components(100, edges))
        if node != root
    }
    assert dict(actual.frame.collect()) == expected


def test_clusters_match_brute_force(spark):
    rng = random.Random(6)
    texts = [generate_text(seed, 40) for seed in range(20)] + [
        "Two words",
        "two, WORDS!",
        "?",
        "?",
        "!",
    ]
    for seed in (100, 101, 102):
        original = generate_text(seed, 150)
        texts += [original] * 3
        for variant in range(25):
            positions = rng.sample(range(150), 1 + variant % 5)
            texts.append(replace_words(original, *positions, word=f"w{variant % 9}"))
    source_words = generate_text(200, 220).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 120, 8)]
    rng.shuffle(texts)

    docs_df = local_frame(spark, enumerate(texts), DOC_SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = sorted(
            cluster_near_duplicates(
                docs_df, SimilarityConfig(block_bytes=20_000)
            ).collect()
        )
    expected = reference_duplicate_clusters(texts)
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == list(map(expected.count, expected))


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (2, long_text),
        (1, replace_words(long_text, 7)),
        (3, None),
        (4, ""),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(None, "twice"), (None, "no id"), (6, "one text"), (6, "another")]
    docs_df = local_frame(spark, rows, DOC_SCHEMA).selectExpr(
        "*", "0 AS key", "0 AS digest"
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*rows[i], 0, 0) for i in (1, 2, 4, 7, 8, 9)
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(local_frame(spark, [], DOC_SCHEMA)).collect() == []
