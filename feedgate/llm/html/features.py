"""Node features for the classifier. None are lexical, so all are language-independent."""

from __future__ import annotations

import numpy as np

from feedgate.llm.html.dom import (
    ARTICLE,
    BOILERPLATE_HINT,
    CONTENT_HINT,
    FORM,
    FURNITURE,
    HEADER,
    HEADING,
    LIST,
    PARAGRAPH,
    TABLE,
    TEXT,
    TITLE,
    Forest,
)


def boilerplate_mask(forest: Forest) -> np.ndarray:
    """Return a mask of the nodes whose tag or attributes mark them as boilerplate.

    Nodes that contain a title and most of the page's text are exempt, because some sites wrap the
    whole page in a form or in an element with a class such as `with-sidebar`.
    """
    chars = forest.below(_text_lengths(forest))
    is_page_wrapper = (forest.below(forest.kind == TITLE) > 0) & (
        2 * chars > chars[forest.roots][forest.page]
    )
    is_marked = np.isin(forest.kind, (FURNITURE, FORM)) | (
        forest.hint == BOILERPLATE_HINT
    )
    return is_marked & ~is_page_wrapper


def node_features(forest: Forest) -> np.ndarray:
    """Build a (features, nodes) matrix. Each page's values are independent of the other pages."""
    kind = forest.kind
    parent = forest.parent
    index = np.arange(len(forest))
    root = forest.roots[forest.page]
    boilerplate_depth = forest.above(boilerplate_mask(forest))
    is_content = (kind == ARTICLE) | (forest.hint == CONTENT_HINT)

    own_chars = _text_lengths(forest)
    own_prose = (own_chars - forest.link_chars) * (boilerplate_depth == 0)
    chars, prose, runs = map(forest.below, (own_chars, own_prose, kind == TEXT))
    link_density = _safe_ratio(forest.below(forest.link_chars), chars)
    link_run_ratio = _safe_ratio(forest.below(2 * forest.link_chars > own_chars), runs)
    prose_ratio = _safe_ratio(prose, prose[root])
    titles = forest.below(kind == TITLE)
    children = np.bincount(parent[parent != index], minlength=len(forest))
    subtree = [
        chars,
        link_density,
        link_run_ratio,
        prose_ratio,
        _safe_ratio(chars, runs),
        titles,
        children,
    ]

    tags = [kind == TEXT, kind == HEADER, is_content, forest.hint, forest.hint[parent]]
    ancestor_kinds = (PARAGRAPH, TITLE, HEADING, LIST, TABLE, ARTICLE, HEADER)
    ancestry = [
        boilerplate_depth,
        forest.above(is_content),
        *[forest.above(kind == k) for k in ancestor_kinds],
    ]
    depth = forest.above(np.ones(len(forest)))
    num_content_nodes = forest.below(is_content & (boilerplate_depth == 0))
    structure = [depth, runs, _safe_ratio(chars, forest.end - index), num_content_nodes]

    next_sibling = np.minimum(forest.end, len(forest) - 1)
    has_next = (forest.end < forest.end[parent]) & (parent != index)
    prev_sibling = np.full(len(forest), -1)
    prev_sibling[next_sibling[has_next]] = index[has_next]
    prose_before = np.cumsum(own_prose) - own_prose
    siblings = [
        _safe_ratio(chars, chars[parent]),
        _safe_ratio(prose_before - prose_before[parent], prose[parent]),
        _safe_ratio(prose_before - prose_before[root], prose[root]),
        *[
            np.where(has_next, values[next_sibling], -1)
            for values in (chars, link_density)
        ],
        *[
            np.where(prev_sibling >= 0, values[prev_sibling], -1)
            for values in (chars, link_density)
        ],
    ]

    # Positions are relative to two reference nodes per page: the element with the most prose in
    # its own paragraphs, and the title with the most prose under its parent and grandparent.
    direct_prose = np.bincount(parent, own_prose, len(forest))
    is_container = ~np.isin(kind, (TEXT, PARAGRAPH, TITLE, HEADING))
    density = is_container * (
        direct_prose + np.bincount(parent, direct_prose * ~is_container, len(forest))
    )
    title_scores = (
        (kind == TITLE) * (prose > 0) * (prose[parent] + prose[parent[parent]])
    )
    positions = [
        *_relative_position_features(
            forest, density * (1 + titles.clip(0, 1)), depth, prose
        ),
        *_relative_position_features(forest, title_scores, depth, prose),
    ]
    context = [
        values[ancestor] for ancestor in (parent, parent[parent]) for values in subtree
    ]
    return np.array(
        subtree + context + tags + ancestry + structure + siblings + positions,
        np.float32,
    )


def _relative_position_features(
    forest: Forest, scores: np.ndarray, depth: np.ndarray, prose: np.ndarray
) -> list[np.ndarray]:
    """Return positions relative to each page's top-scoring node, or -1 if no score is positive."""
    index = np.arange(len(forest))
    reference = np.lexsort((-scores, forest.page))[forest.roots][forest.page]
    contains_reference = (index <= reference) & (reference < forest.end)
    common_depth = forest.above(contains_reference)
    prose_delta = np.where(forest.parent == index, prose, prose - prose[forest.parent])
    common_ratio = _safe_ratio(
        forest.above(prose_delta * contains_reference), prose[forest.roots][forest.page]
    )
    features = [
        depth[reference] - common_depth,
        depth - common_depth,
        index > reference,
        common_ratio,
    ]
    return [np.where(scores[reference] > 0, feature, -1) for feature in features]


def _text_lengths(forest: Forest) -> np.ndarray:
    return np.fromiter(map(len, forest.text), np.int64, len(forest))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
