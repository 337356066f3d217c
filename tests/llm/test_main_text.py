"""Tests for article extraction on handwritten HTML pages and the sample dataset."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_data_dir, rows
from tillhouse.llm.boosting import fit_trees
from tillhouse.llm.dom import Forest
from tillhouse.llm.frames import read_table
from tillhouse.llm.main_text import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tillhouse.session import create_literal_df

TITLE = "The river rose overnight"
FIRST_PARAGRAPH = (
    "Water reached the market square by dawn, and the stalls were moved up the hill. "
    * 3
)
SECOND_PARAGRAPH = (
    "Nobody was hurt, but the bridge stays closed until it has been inspected."
)
UNRELATED_PARAGRAPH = "This is a rather long passage that has nothing to do with the story at all, as is usual."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Oh.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"{TITLE}\n{FIRST_PARAGRAPH.strip()}\nOh.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul>" + '<li><a href="/a">Section</a>' * 5 + "</ul>"

PAGES = {
    "semantic": f"""<header><h1>Daily Paper</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<footer>Filed under floods</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{UNRELATED_PARAGRAPH * 9}</p></article></section>
        </main><aside><p>{UNRELATED_PARAGRAPH * 4}</p></aside><footer><p>{UNRELATED_PARAGRAPH}</p></footer>""",
    "named divs": f"""<div id="top">{NAV_LINKS_HTML}</div><div class="cookie-bar">{UNRELATED_PARAGRAPH}</div>
        <div class="layout has-sidebar"><div class="post"><h1>{TITLE}</h1>
        <div class="entryContent">{ARTICLE_HTML}</div></div><div class="sidebar"><p>{UNRELATED_PARAGRAPH * 3}</p></div>
        <div class="comments"><div class="comment-body"><p>{UNRELATED_PARAGRAPH * 7}</p></div></div></div>""",
    "furniture inside": f"""<article><h1>{TITLE}</h1><div class="share">{NAV_LINKS_HTML}</div><p>{FIRST_PARAGRAPH}
        <div class="ad-slot"><p>{UNRELATED_PARAGRAPH}</p></div><p>Oh.<aside>{UNRELATED_PARAGRAPH}</aside><p>{SECOND_PARAGRAPH}</p>
        <form><p>{UNRELATED_PARAGRAPH}</p><button>Join</button></form><p style="display: none">{UNRELATED_PARAGRAPH}</p>
        <div class="comments"><p>{UNRELATED_PARAGRAPH * 5}</p></div></article>""",
    "meaningless names": f"""<div class="a1">{NAV_LINKS_HTML}</div><div class="b2"><div class="c3">
        <h1>{TITLE}</h1>{ARTICLE_HTML}</div><div class="d4"><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div class="e5">Printed in the valley. <a href="/i">Imprint</a></div>""",
    "table layout": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>{TITLE}</h1>{ARTICLE_HTML}
        <tr><td class="footer">{UNRELATED_PARAGRAPH}</table>""",
    "one form around all": f"""<form action="/"><div class="menu">{NAV_LINKS_HTML}</div><div id="main">
        <h1>{TITLE}</h1>{ARTICLE_HTML}</div><div class="footer">{UNRELATED_PARAGRAPH}</div></form>""",
    "second-level title": f"""<nav>{NAV_LINKS_HTML}</nav><div class="content"><h2>{TITLE}</h2>{ARTICLE_HTML}</div>
        <footer>{UNRELATED_PARAGRAPH}</footer>""",
    "in parts": f"""<nav>{NAV_LINKS_HTML}</nav><div class="content"><h1>{TITLE}</h1><div><p>{FIRST_PARAGRAPH}<p>Oh.
        </div><span class="advert">{UNRELATED_PARAGRAPH}</span><div><p>{SECOND_PARAGRAPH}</p></div></div>""",
    "bare": f"<h1>{TITLE}</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(read_table(spark, get_data_dir("sf0.001"), "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(model, layout):
    assert predict_main_texts([PAGES[layout]], model) == [EXPECTED]


def test_keeps_lists_tables_and_quotes_in_article(model):
    page = f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1>{ARTICLE_HTML}<h2>Levels</h2><ol><li>One<li>Two
        </ol><table><tr><th>Day<td>3 m</table><blockquote><p>Wet.</p></blockquote><pre>a\n b</pre>
        <p>See <a href="/map">the map</a> for more.</p></article>"""
    extra_lines = [
        "Levels",
        "One",
        "Two",
        "Day",
        "3 m",
        "Wet.",
        "a b",
        "See the map for more.",
    ]
    assert predict_main_texts([page], model) == ["\n".join([EXPECTED, *extra_lines])]


def test_extracts_exact_text_from_held_out_pages(spark, model):
    extracted_df = extract_main_text(
        read_table(spark, get_data_dir("sf0.1"), "pages"), model
    )
    for page, text, n_chars in rows(extracted_df, "html", "text", "n_chars"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n".join(filter(None, lines)) and n_chars == len(text)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a<b>b</B> \n c<br>d<p>e", ["ab c", "d", "e"]),
        ("&amp;lt; &#233;&#x1F600;&copy 1 < 2", ["&lt; é😀© 1 < 2"]),
        (
            '<script>"</p>"</script ><style>p{}</style><!-- <p>x --><title>t</title>a',
            ["a"],
        ),
        (
            '<img alt="a > b"><svg/>c<svg><text>d</text></svg></div>e<a href="',
            ["c", "e"],
        ),
        ("<![if x]>a<script>never closed", ["a"]),
        pytest.param(f"&#{'9' * 5000};", ["�"], id="endless entity"),
    ],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(filter(None, Forest([page]).texts)) == blocks


@given(
    st.lists(
        st.sampled_from(
            ["<p>", "</p>", "<li", "<div>", "</div>", "<!--", ">", '="', "x"]
        )
    )
)
def test_handles_malformed_html(model, fragments):
    assert len(predict_main_texts(["".join(fragments), None], model)) == 2


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article><h1>{TITLE}</h1>" + f"<p>{SECOND_PARAGRAPH}" * 20_000
    nested_page = "<div>" * 5000 + PAGES["semantic"]
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        PAGES["bare"],
        PAGES["bare"],
        nested_page,
        long_page,
        SECOND_PARAGRAPH,
    ]
    pages_df = create_literal_df(
        spark, [(page, "clash") for page in pages], "html string, text string"
    )
    texts = [row.text for row in extract_main_text(pages_df, model).collect()]
    assert texts == [
        "",
        "",
        "",
        *[EXPECTED] * 3,
        TITLE + f"\n{SECOND_PARAGRAPH}" * 20_000,
        SECOND_PARAGRAPH,
    ]


def test_handles_empty_input(spark):
    pages_df = create_literal_df(spark, [], "html string")
    assert extract_main_text(
        pages_df, fit_extractor(pages_df, practice_pages=20)
    ).isEmpty()


def test_decode_tree_finds_optimal_valid_labeling():
    forest = Forest(["<div><p>a<p>b</div><div>c<p>d</div>"])
    labelings = np.array(list(product((False, True), repeat=len(forest.tags))))
    valid_labelings = labelings[(labelings <= labelings[:, forest.parents]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.tags))):
        assert (
            decode_tree(forest, log_odds)
            == valid_labelings[(valid_labelings @ log_odds).argmax()]
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_trees(features[:, :4000].copy(), labels[:4000], n_trees=30)
    assert np.mean((model.log_odds(features[:, 4000:]) > 0) == labels[4000:]) > 0.97
