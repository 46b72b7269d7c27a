"""Train the node classifier and decode its scores into the main text of each page."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from feedgate.llm.batches import slice_batches
from feedgate.llm.expressions import text_or_empty, uniform_hash
from feedgate.llm.html.boosting import BoostedTrees
from feedgate.llm.html.dom import ARTICLE, TEXT, Forest
from feedgate.llm.html.features import boilerplate_mask, node_features
from feedgate.llm.html.layouts import ARTICLE_FILLER, LayoutGenerator

_SLICE_BYTES = 2**20


def train_extractor(
    pages: DataFrame,
    sample_pages: int = 200,
    sample_page_bytes: int = 200_000,
    num_layouts: int = 1500,
    num_trees: int = 150,
    html_col: str = "html",
) -> BoostedTrees:
    """Train boosted trees to predict whether a node contains main text, without manual labels.

    The training set is `num_layouts` synthetic pages plus at most `sample_pages` input pages of up
    to `sample_page_bytes` each, sampled by content hash. A sampled page is used only if it marks
    its article with a semantic tag. If none does, or the input is empty, training uses only the
    synthetic pages.
    """
    sample_fraction = min(1.0, 2 * sample_pages / max(pages.count(), 1))
    sample = (
        pages.select(text_or_empty(html_col).alias("html"))
        .withColumn("draw", uniform_hash("html"))
        .where(
            (col("draw") < sample_fraction)
            & (octet_length("html") <= sample_page_bytes)
        )
        .distinct()
        .orderBy("draw")
        .limit(sample_pages)
    )
    return fit_extractor(sample.toArrow()["html"].to_pylist(), num_layouts, num_trees)


def fit_extractor(
    pages: Sequence[str], num_layouts: int, num_trees: int
) -> BoostedTrees:
    """Run the training step of `train_extractor` on in-memory pages."""
    forest = Forest.parse(
        [*pages, *(LayoutGenerator(seed).page() for seed in range(num_layouts))]
    )
    in_article = (forest.above(forest.kind == ARTICLE) > 0) & (forest.kind == TEXT)
    is_link_only = forest.link_chars == np.array([len(text) for text in forest.text])
    markup_labels = (
        in_article & ~is_link_only & (forest.above(boilerplate_mask(forest)) == 0)
    )
    synthetic_labels = np.array(
        [text.startswith(ARTICLE_FILLER) for text in forest.text]
    )
    is_synthetic = forest.page >= len(pages)
    labels = forest.below(np.where(is_synthetic, synthetic_labels, markup_labels)) > 0
    is_labelled = is_synthetic | labels[forest.roots][forest.page]
    return BoostedTrees.fit(
        node_features(forest).compress(is_labelled, 1), labels[is_labelled], num_trees
    )


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, one block per line in document order.

    Character references are decoded, whitespace within a block is collapsed, and `<br>` ends a
    block. Null pages and pages without an article produce an empty string. Malformed markup is
    parsed much as in a browser, with no length or depth limit. Rows are processed independently
    without a shuffle, so duplicates are preserved.
    """

    @arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.array(extract_text_batch(batch.to_pylist(), model), pa.string())

    return pages.withColumn(output_col, main_text_udf(text_or_empty(html_col)))


def extract_text_batch(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in one in-memory batch."""
    forest = Forest.parse(pages)
    is_selected = decode(
        forest.parent.tolist(), model.log_odds(node_features(forest)).tolist()
    )
    blocks_by_page: list[list[str]] = [[] for _ in pages]
    text_nodes = np.flatnonzero(np.array(is_selected) & (forest.kind == TEXT))
    for page, node in zip(
        forest.page[text_nodes].tolist(), text_nodes.tolist(), strict=True
    ):
        blocks_by_page[page].append(forest.text[node])
    return ["\n".join(lines) for lines in blocks_by_page]


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the most likely node selection that is consistent with the tree structure.

    A selected node must have a selected parent, and a selected element at least one selected
    child. A bottom-up pass computes the maximum gain from selecting each node, and a top-down pass
    recovers the selection. A node with exactly zero gain is dropped unless its parent requires it.
    Parents must precede their children.
    """
    gain = list(log_odds)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gain[node] += min(gain[best_child[node]], 0.0)
        parent = parents[node]
        if parent != node:
            gain[parent] += max(gain[node], 0.0)
            if best_child[parent] < 0 or gain[node] >= gain[best_child[parent]]:
                best_child[parent] = node
    is_selected = [False] * len(parents)
    for node, parent in enumerate(parents):
        is_candidate = gain[node] > 0 or best_child[parent] == node
        is_selected[node] = is_candidate and (parent == node or is_selected[parent])
    return is_selected
