"""Tests for HTML parsing, tree decoding and text extraction. All inline pages are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.llm import queries
from feedgate.llm.html.dom import Forest
from feedgate.llm.html.extraction import (
    decode,
    extract_main_text,
    extract_text_batch,
    train_extractor,
)
from feedgate.llm.html.layouts import ARTICLE_FILLER, OTHER_FILLER, LayoutGenerator
from feedgate.operators.frames import local_frame
from tests.llm.support import generate_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
THREE = generate_text(3, 8)
NOISE = generate_text(4, 25)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
BODY = f"<h1>The title</h1><p>{ONE}<p>{TWO}<p>{THREE}</p>"
ARTICLE = f"The title\n{ONE}\n{TWO}\n{THREE}"
COMMENTS = f'<div><a href="/u">Reader</a><p>{generate_text(5, 90)}</p></div>' * 4
PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>Motto</p></header><nav><ul>{MENU}</ul></nav><main>"
    f"<article>{BODY}</article><section id=comments>{COMMENTS}</section></main>"
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named": f'<div class="cookieBanner">{NOISE}</div><div class="page has-sidebar">'
    f'<div class="post-body">{BODY}</div><div id="sidebar"><p>{NOISE}</p></div></div>',
    "anonymous": f"<div><ul>{MENU}</ul></div><div><div>{BODY}</div><div><h3>About</h3>"
    f"<p>{NOISE}</p><ul>{MENU}</ul></div></div><div>(c) 2026 Site</div>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<td><a href=/>{THREE}</a></table>",
    "insets": f"<article><header><h1>The title</h1></header><p>{ONE}</p><div class=ad>{NOISE}</div>"
    f"<p>{TWO}</p><form><p>{NOISE}</p></form><p>{THREE}</p><footer>{NOISE}</footer>"
    f"<div class=comments>{COMMENTS}</div></article>",
    "one form": f"<form><nav><ul>{MENU}</ul></nav><div id=content>{BODY}</div></form>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(local_frame(spark, [], "html string"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n&amp;&nbsp;&#233;&lt;p&gt;<p>d<br>e",
            ["a bc & é<p>", "d", "e"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>x --><title>x</title>a',
            ["a"],
        ),
        (
            "<div title='a>b' hidden>x</div><p style='display: none'>x<p>1 < 2",
            ["1 < 2"],
        ),
        (
            "<svg><text>x</text></svg><select><option>x</select>a</div></span>b<a href",
            ["ab"],
        ),
        ("<div>a<div>b</div>c</div>", ["a", "b", "c"]),
    ],
)
def test_parses_markup_like_a_browser(page, blocks):
    assert list(filter(None, Forest.parse([page]).text)) == blocks


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_highest_scoring_consistent_selection(nodes):
    parent = [choice % i if i else 0 for i, (choice, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]
    children = {
        node: [i for i in range(1, len(nodes)) if parent[i] == node] for node in parent
    }

    def is_consistent(mask):
        return all(
            any(mask[c] for c in child_ids) == mask[n]
            for n, child_ids in children.items()
            if child_ids
        )

    candidates = filter(
        is_consistent, itertools.product([False, True], repeat=len(nodes))
    )
    actual = decode(parent, scores)
    assert is_consistent(actual)
    assert np.dot(actual, scores) == max(
        np.dot(candidate, scores) for candidate in candidates
    )


@pytest.mark.parametrize("site", PAGE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, site):
    assert extract_text_batch([PAGE_LAYOUTS[site]], model) == [ARTICLE]


def test_precision_and_recall_on_held_out_layouts(model):
    pages = [LayoutGenerator(seed).page() for seed in range(100_000, 100_300)]
    extracted = "".join(extract_text_batch(pages, model))
    true_positives = extracted.count(ARTICLE_FILLER)
    false_positives = extracted.count(OTHER_FILLER)
    assert true_positives > 0.97 * "".join(Forest.parse(pages).text).count(
        ARTICLE_FILLER
    )
    assert false_positives < 0.03 * true_positives


def test_extraction_handles_edge_case_pages(spark, model):
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{MENU}</ul></nav>", ""),
        ("<article><p>Hi</article>", "Hi"),
        (BODY, ARTICLE),
        (BODY, ARTICLE),
        ("<div>" * 20_000 + f"<article>{BODY}", ARTICLE),
        ("<article>" + f"<p>{ONE}" * 10_000, "\n".join([ONE] * 10_000)),
    ]
    pages_df = local_frame(
        spark, [(page, 1) for page, _ in expected], "html string, text int"
    )
    assert list(map(tuple, extract_main_text(pages_df, model).collect())) == expected
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_page_texts_extracts_article_from_every_page(spark, data_dir):
    def extract_article(page: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )

    pages = queries.table(spark, data_dir, "pages").collect()
    expected = {page.page_id: extract_article(page.html) for page in pages}
    assert {
        p.page_id: p.text for p in queries.page_texts(spark, data_dir).collect()
    } == expected
