"""Test main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.main_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)
from cupel.llm.queries import page_texts
from tests.llm.corpus import collect_sorted, generate_prose, with_conflicting_columns
from tests.support import frame, read_stored_rows

PARAGRAPHS = [
    generate_prose(seed, num_words) for seed, num_words in enumerate((60, 3, 90, 40))
]
EXPECTED = "\n".join(["The title", *PARAGRAPHS])
TITLE = "<h1>The title</h1>"
FIRST_HALF, SECOND_HALF = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
BODY = FIRST_HALF + SECOND_HALF
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
LONG_ASIDE = f"<p>{generate_prose(10, 400)}</p><p>{generate_prose(11, 300)}</p>"
TEASER = '<article><h2><a href="/next">Read next</a></h2><p>A teaser.</p></article>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header>{BODY}<footer>Filed under</footer></article><aside>{LONG_ASIDE}</aside></main>",
    "named divisions": f'<div id="menu">{LINKS}</div><div class="cookieNotice">{LONG_ASIDE}</div>'
    f'<div class="page has-sidebar"><div class="post">{TITLE}{BODY}</div>'
    f'<div id="comments">{LONG_ASIDE}</div></div>',
    "no hints at all": f"<div>{LINKS}</div><div><div>{TITLE}{BODY}</div><div><h3>More</h3>{LINKS}"
    f"<p>A short blurb about us.</p></div></div><div>All rights reserved. {LINKS}</div>",
    "unmarked comments": f"<div>{TITLE}{BODY}</div><div>"
    + f'<div><a href="/u">reader</a><p>{generate_prose(5, 20)}</p><a href="/r">Reply</a></div>'
    * 6
    + "</div>",
    "long unmarked comments": f"<div>{TITLE}{BODY}</div><div><h3>Readers</h3>{LONG_ASIDE}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>Buy now</table>",
    "title outside the text": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div></div>",
    "split by an advert": f'{TITLE}<div class="text">{FIRST_HALF}</div><div>Buy now</div>'
    f'<div class="text">{SECOND_HALF}</div><div>{LINKS}</div>',
    "sections": f"<div>{LINKS}</div><div>{TITLE}<section>{FIRST_HALF}</section>"
    f"<section>{SECOND_HALF}</section></div>",
    "divisions as paragraphs": f'<div>{LINKS}</div><div><h2>The title</h2><div><a href="/">Buy</a>'
    f"</div>{BODY.replace('p>', 'div>')}</div>",
    "clutter inside": f'<article>{TITLE}{FIRST_HALF}<div class="ad-slot">Buy now</div><form>'
    f'<label>Mail</label><input></form><p hidden>Unseen</p><p style="display: none">Unseen</p>'
    f'<script>var p = "</p>";</script><style>p {{}}</style><!-- <p>note</p> -->{SECOND_HALF}'
    f'{LINKS}<section class="comments"><article>{LONG_ASIDE}</article></section></article>',
    "inside a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div></form>",
    "teasers beside it": f"<div>{TITLE}{BODY}</div><div><article><p>A teaser.</p></article></div>",
    "sibling articles": f"<main><article>{TITLE}{FIRST_HALF}</article><div>Buy now</div>"
    f"<article>{SECOND_HALF}</article>{TEASER}</main>",
    "wrapped articles": f"<div><article>{TITLE}{FIRST_HALF}</article></div>"
    f"<div><article>{SECOND_HALF}</article></div><div>{TEASER}</div>",
    "an article for each entry": TITLE
    + "".join(f"<article><p>{text}</p></article>" for text in PARAGRAPHS),
    "dense text beside the article": f"<div>{LINKS}</div>{TITLE}<div>{FIRST_HALF}</div>"
    f"<article><p>{PARAGRAPHS[2]}</p></article><article><p>{PARAGRAPHS[3]}</p></article>",
    "articles as unmarked comments": f"<article>{TITLE}{BODY}</article>"
    f"<section><article>{LONG_ASIDE}</article></section>",
    "a teaser marked alike": f"<article>{TITLE}{BODY}</article><div>{TEASER}</div>".replace(
        "<article>", '<article class="post">'
    ),
    "nothing closed": f"<title>Site</title><nav>{LINKS}</nav><div>{TITLE}"
    + "".join(f"<p><b>{text}<br>" for text in PARAGRAPHS)
    + '<a href="/cut',
}
TAGS = sorted(set(re.findall("<.*?>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b &#233;&#x41; &copy &nosuch; 1 < 2</p>",
            "a &lt; b éA © &nosuch; 1 < 2",
        ),
        ('<p> in<b>line</b>\n\t <a href="/">link</a>&nbsp;, </p>', "inline link ,"),
        (
            "<div>one<p>two</p>three<br>four<ul><li>5<li>6</ul></div>",
            "one\ntwo\nthree\nfour\n5\n6",
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000}; &#xD800;", "A \ufffd \ufffd"),
        ("<![if gt IE 6]><![odd]>plain &amp", "plain &"),
        (f"<nav>{LINKS}</nav><footer>Only surroundings</footer>", ""),
        (
            f"<div>{LONG_ASIDE}</div><article><h1>Hi</h1><p>Short.</p></article>",
            "Hi\nShort.",
        ),
    ],
    ids=range(7),
)
def test_blocks_are_decoded_and_trimmed(page, text):
    assert main_text(page) == text


def test_composite_density_matches_published_formula():
    node_stats = SubtreeStats(chars=80, link_chars=20, tags=4, link_tags=2)
    body_stats = SubtreeStats(chars=400, link_chars=100)
    log_base = math.log(80 / 60 * 20 + 100 / 400 * 80 + math.e)
    assert composite_density(node_stats, body_stats) == pytest.approx(
        20 * math.log(4 * 2, log_base)
    )
    assert composite_density(SubtreeStats(80, 80, 4, 4), body_stats) == 0


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><span>" * 20_000 + "deep") == "deep"
    assert main_text("<article>" + "<p>line" * 30_000) == "\n".join(["line"] * 30_000)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([*"<>/&;#'\"! \n-[x1", *TAGS])))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_preserves_all_rows_and_other_columns(spark):
    rows = [(0, None), (1, ""), (2, "<p>😀é</p>"), (2, "<p>😀é</p>"), (None, "x")]
    pages_df = with_conflicting_columns(
        frame(spark, rows, "page_id long, html string"), "text"
    )
    actual = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [row.text for row in actual] == ["", "", "😀é", "😀é", "x"]
    assert [row.n_chars for row in actual] == [0, 0, 2, 2, 1]
    assert actual[0]["c`d"] == "c`d" and extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, given_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    actual = {row.page_id: row.text for row in page_texts(spark, given_dir).collect()}
    assert actual == {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_stored_rows(given_dir, "pages")
    }


def test_density_extracts_same_text_without_article_tag(given_dir):
    for row in read_stored_rows(given_dir, "pages"):
        assert main_text(row["html"].replace("article>", "div>")) == main_text(
            row["html"]
        )
