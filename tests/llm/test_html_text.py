"""Test main text extraction across page layouts. All pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tests.support import assert_rows_equal
from wardlight.llm.decision_tree import fit_tree, tree_to_sql
from wardlight.llm.html_blocks import page_blocks
from wardlight.llm.html_text import example_pages, extract_main_text, fit_block_tree

ONE, TWO, NOISE = (" ".join(generate_text(seed, 45).split()) for seed in range(3))
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>"
        for name in ("Home", "News", "About us", "Help")
    )
    + "</ul>"
)
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}<p>Yes.</p><h2>More</h2><p>See <a href='x'>this</a> too: {TWO}</p>"
ARTICLE_TEXT = f"The title\n{ONE}\nYes.\nMore\nSee this too: {TWO}"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{NOISE}</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{NOISE}</article></section></main><aside>{NOISE}</aside>
        <footer>{NOISE}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div class="cookie-notice">{NOISE}</div><div id="topNav">{NAV_LINKS_HTML}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad">{NOISE}</div><form>{NOISE}<button>Go</button></form></div>
        <div class="sidebar"><p>{NOISE}</div>""",
    "unnamed boxes": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© 2026 Nobody</div>",
    "layout table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=a>Terms</a> | <a href=b>Contact us</a></table>",
    "article among unnamed boxes": f"<div>{NOISE}</div><article>{ARTICLE_HTML}</article><div>{NOISE}</div>",
    "all in a form": f"<form>{NAV_LINKS_HTML}<div class='with-sidebar'><article>{ARTICLE_HTML}</article></div>{NOISE}</form>",
    "main with leftovers": f"<main><div>{NOISE}</div><article>{ARTICLE_HTML}</article><div><p>{NOISE}</div></main>",
}


def test_extracts_article_text_from_every_layout(frame):
    pages_df = frame(
        [(0, name, html) for name, html in LAYOUTS.items()],
        "page_id int, url string, html string",
    )
    assert dict(extract_main_text(pages_df).drop("page_id").collect()) == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp; &nbsp;\n c&am",
            ["a&b <i> é😀 &amp; c&am"],
        ),
        ("un<b>bro</b><!-- <p> -->ken<br>1 < 2<hr>", ["unbroken", "1 < 2"]),
        (
            "<title>t</title><script>x = '</p>'</SCRIPT ><style>p{}</style><p title='a>b'>text",
            ["text"],
        ),
        (
            "<p hidden>no<p style='display: none'>no<svg><text>no</text></svg><p><svg/>yes",
            ["yes"],
        ),
        ("<![if x]><?xml ?>a</i></div><a href='cut", ["a"]),
        (f"&#{'9' * 5000};<!-- never closed <p>b", ["�"]),
    ],
    ids=["references", "inline", "raw text", "hidden", "stray", "overlong"],
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-='\" &#;a1", "<p>", "<li", "</div>", "script", "<!--", "<a href"]
        )
    )
)
def test_block_parsing_handles_arbitrary_markup(fragments):
    assert all(
        block.words == len(block.text.split()) > 0
        for block in page_blocks("".join(fragments))
    )


def test_handles_edge_case_pages(frame):
    long_html = (
        "<div>" * 20_000
        + "<article>"
        + f"<p>{ONE}" * 5000
        + "</article>"
        + "<a b='" * 20_001
    )
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}"),
        (3, "u", long_html),
        *[(4, "u", ONE)] * 2,
    ]
    ddl = "page_id bigint, url string, html string, blocks string, text string"
    expected = [
        (1, None, ""),
        (None, "u", ""),
        (2, "u", ""),
        (3, "u", "\n".join([ONE] * 5000)),
        *[(4, "u", ONE)] * 2,
    ]
    assert_rows_equal(extract_main_text(frame(rows, ddl)), expected)
    assert extract_main_text(frame([], ddl)).isEmpty()


def test_training_labels_determine_extracted_blocks(spark, frame):
    training_df = example_pages(spark).selectExpr(
        "blocks", "transform(blocks, b -> b.link_density = 1) AS is_main_text"
    )
    pages_df = frame(
        [(0, "u", LAYOUTS["landmarks"])], "page_id int, url string, html string"
    )
    assert (
        extract_main_text(pages_df, fit_block_tree(training_df)).first().text
        == "Home\nNews\nAbout us\nHelp"
    )


def test_tree_to_sql_reproduces_training_labels(frame):
    features = np.random.default_rng(0).random((200, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    tree_sql = tree_to_sql(fit_tree(features, labels, max_depth=8), ["x", "y"])
    predictions = (
        frame(features.tolist(), "x double, y double").selectExpr(tree_sql).collect()
    )
    assert [row[0] for row in predictions] == labels.tolist()
