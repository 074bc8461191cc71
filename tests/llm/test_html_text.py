"""Tests for HTML main text extraction. The inline pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import plans
from footfall.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import random_text, stored, with_conflicting_columns

FIRST = "The river rose overnight, and by morning, the lower town was under water."
SECOND = "Crews worked through the day, moving people, animals and stores uphill."
BODY = f"<p>{FIRST}<p>{SECOND}"
COMMENTS_HTML = (
    "<p>Well, I think, on the whole, that this is, frankly, overblown, and badly, badly written.</p>"
    * 6
)
LINKS = (
    "<ul>" + "<li><a href='/x'>Another story, with a long, long title</a>" * 9 + "</ul>"
)
FRAGMENTS = "<p>|</p>|<a href=x>|</a>|<li>|</div>|<div>|<form>|<h1>|<![|<!--|&#|</|<|x,|<svg>|<article>".split(
    "|"
)

BOILERPLATE_PAGES = [
    f"<header><h1>Site</h1>{COMMENTS_HTML}</header><nav>{LINKS}</nav><main>{BODY}</main><footer>{COMMENTS_HTML}</footer>",
    f"<div class='has-sidebar'><div>{BODY}</div><div id='leftSidebar'>{COMMENTS_HTML}</div></div>",
    f"<div class='x1'>{LINKS}</div><div class='x2'>{BODY}</div><div class='x3'>Imprint</div>",
    f"<article>{BODY}<section id='comments'><article>{COMMENTS_HTML}</article></section>{LINKS}</article>",
    f"<article><section><p>{FIRST}</section><div class='ad-slot'>Buy</div><section><p>{SECOND}</section></article>",
    f"<div><div><p>{FIRST}</div><aside>{COMMENTS_HTML}</aside><div><p>{SECOND}</div></div>",
    f"<form><div role='dialog'>{COMMENTS_HTML}</div><article>{BODY}</article></form><form>{COMMENTS_HTML}</form>",
    f"<table><tr><td>{LINKS}<td>{FIRST}<br><br>{SECOND}<tr><td>Legal</table>",
    f"<title>Tab</title><script>document.write('<p>a, b</p>')</script><!-- {COMMENTS_HTML} -->{BODY}<style>p {{}}</style>",
    f"<div>{BODY}<span class='share'>Share</span><p hidden>Unseen<p style='display: none'>Unseen</div>",
    f"<article class='post tag-social comments-open'>{BODY}</article><article class='comment'>{COMMENTS_HTML}</article>",
    f"<div class='page sidebar-left'><main>{BODY}</main></div>",
    f"<article>{'<div>' * 9}{BODY}</article>",
    f"<div>{BODY}</div><div><h3>12 Comments</h3>{COMMENTS_HTML}</div>",
    f"<article>{BODY}<section><h2>Kommentare (6)</h2><div>{COMMENTS_HTML}</div></section></article>",
]


@pytest.mark.parametrize("page", BOILERPLATE_PAGES, ids=range(len(BOILERPLATE_PAGES)))
def test_removes_boilerplate(page):
    assert main_text(page) == f"{FIRST} {SECOND}"


def test_preserves_block_content_and_order():
    page = """<article><header><h1>Fish &amp; chips</h1><p>By someone</header>Loose
        <p><b>un</b>broken&#33;  <a href=/>A link</a><br>next&nbsp;line<ul><li>one<li>two</ul>1 &lt; 2</article>"""
    assert (
        main_text(page) == "Fish & chips Loose unbroken! A link next line one two 1 < 2"
    )
    assert (
        main_text(
            f"<div class=part>{FIRST}</div><div class=part>Yes</div><div>Legal</div>"
        )
        == f"{FIRST} Yes"
    )


def test_layout_classes_and_subheadings_do_not_mark_article_as_boilerplate():
    article = f"<article><h1>Flood</h1><p>{FIRST}<section><h2>Comments</h2><p>{SECOND}</section></article>"
    page = f"<div class='header-fixed sidebar-right'>{article}<div class='sidebar'>{COMMENTS_HTML}</div></div>"
    assert main_text(page) == f"Flood {FIRST} Comments {SECOND}"
    assert (
        main_text(
            f"<aside><article><h1>Teaser</h1>{COMMENTS_HTML}</article></aside><p>{FIRST}"
        )
        == FIRST
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extracts_article_from_every_corpus_page(spark, site):
    expected = []
    for page in stored(site, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(plans.page_texts(spark, site).collect()) == sorted(expected)


def test_extraction_handles_edge_cases(spark):
    long_text = random_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("bare", "bare"),
        ("bare", "bare"),
        (LINKS, ""),
        ("<nav>Home</nav>", ""),
    ]
    cases += [
        ("<div>" * 50_000 + "deep", "deep"),
        (f"<p>{long_text}", long_text),
        (f"<p>&#{'9' * 5000};", "�"),
    ]
    rows = [(None, page, "old") for page, _ in cases]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url STRING, html STRING, text STRING")
    )
    assert Counter(
        extract_main_text(pages_df).select("html", "text").collect()
    ) == Counter(cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []
