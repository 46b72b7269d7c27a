"""Tests for GRU gradients and language identification on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from feedgate.llm import queries
from feedgate.llm.gru import PADDING, ByteGru, split_into_windows
from feedgate.llm.language import identify_language, train_language_model
from feedgate.operators.frames import local_frame
from tests.llm.support import generate_text

TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβγδεφζηικλμνοπρστυ")


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*[w.astype(float) for w in ByteGru.untrained(3, 4, rng).weights])
    windows, _ = split_into_windows([generate_text(1, 20).encode(), "früh".encode()])
    labels = np.array([0, 0, 2])

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(len(labels))]
        return -np.log(label_probs[windows.T != PADDING]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_uses_full_text_and_returns_undetermined_without_letters(spark):
    latin = generate_text(1, 400)
    greek = generate_text(2, 400).translate(TO_GREEK)
    examples = [
        (latin, "la"),
        (latin, "la"),
        (greek, "el"),
        (None, "x"),
        ("1", "x"),
        (greek, None),
    ]
    model = train_language_model(
        local_frame(spark, examples, "text string, lang string"), steps=30
    )
    assert model.languages == ("el", "la")

    mostly_greek = generate_text(3, 20_000) + generate_text(4, 40_000).translate(
        TO_GREEK
    )
    expected = [(None, "und"), ("", "und"), ("12 !", "und"), (mostly_greek, "el")]
    expected += [(generate_text(5, 3), "la")] * 2
    docs_df = local_frame(
        spark, [(text, 1) for text, _ in expected], "text string, language int"
    )
    actual = identify_language(docs_df, model).collect()
    assert [(row.text, row.language.lang) for row in actual] == expected
    assert actual[0].language.score == 0
    assert actual[3].language.shares == pytest.approx([0.79, 0.21], abs=0.03)
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_returns_undetermined_without_training_data(spark):
    model = train_language_model(local_frame(spark, [], "text string, lang string"))
    (row,) = identify_language(
        local_frame(spark, [("word",)], "text string"), model
    ).collect()
    assert tuple(row.language) == ("und", 0.0, [])


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(correct) > 200 and sum(correct) >= 0.97 * len(correct)
    assert all(0 <= row.score <= 1 for row in rows)
