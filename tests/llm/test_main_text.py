"""Tests for main-text extraction on synthetic HTML pages with known article text."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factmill.llm.main_text import extract_main_text, main_text
from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import table, collect_sorted_tuples

A, B, C = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
COMMENT_TEXT = " ".join(generate_text(9, 45).split())
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
ARTICLE = f"Title\n{A}\nShort.\n{B}"

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav>
        <main><article><h1>Title</h1>{BODY}</article><aside><p>{C}</p></aside></main>
        <form><label>Your address, please.</label><input></form><footer>{C}</footer>""",
    "named divisions": f"""<div id="cookieNotice"><p>{C}</p></div><div class="page has-sidebar">
        <div class="post"><h1>Title</h1>{BODY}<div class="ad-slot">{C}</div></div>
        <div class="sidebar"><p>{C}</p></div></div>""",
    "no hints at all": f"""<div class="a1"><ul>{MENU}</ul></div><div class="b2">Buy it, today.</div>
        <div class="c3"><h1>Title</h1>{BODY}<div class="d4">Buy more, now.</div></div>
        <div class="e5">{f'<div><b>Reader</b><p>{COMMENT_TEXT}</p></div>' * 4}</div>
        <div class="f6">All rights reserved.</div>""",
    "no classes either": f"""<div><ul>{MENU}</ul></div><div><p>We use cookies, sorry.</p></div>
        <div>Buy it, today.</div><div><h1>Title</h1>{BODY}</div>
        <div>{f'<div><p>{COMMENT_TEXT}</p></div>' * 3}</div><div><p>All rights reserved.</p></div>""",
    "a wrapper per paragraph": f"""<div><a href="/">Home</a></div><div><h1>Title</h1>
        {BODY.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div>""",
    "divisions as paragraphs": f"""<div class="a1"><h2>Title</h2><div class="b2">{A}</div>
        <div class="b2">Short.</div><div class="b2">{B}</div></div><div>{COMMENT_TEXT}</div>""",
    "lines in a cell": f"""<table><tr><td><a href="/">Home</a>
        <td>Title<br>{A}<br><br>Short.<br><br>{B}<td>Buy it, today.</table>""",
    "wrappers in an article": f"""<article><h1>Title</h1><div class="lead"><p>{A}</div>
        <div class="code"><pre>Short.</pre></div><div class="c3">Buy it, today.</div>
        <div class="rest"><p>{B}</div></article>""",
    "comments in a list": f"<div><h1>Title</h1>{BODY}</div><ol>{f'<li>{COMMENT_TEXT}' * 4}</ol>",
    "longer comments": f"""<article><h1>Title</h1>{BODY}<section id="comments">
        {f'<article><p>{C}</p></article>' * 30}</section></article>""",
    "comments in a like section": f"""<section><h1>Title</h1>{BODY}</section>
        <section><h2>9 Comments</h2>{f'<p>{COMMENT_TEXT}</p>' * 9}</section>""",
    "comments in the article": f"""<article><h1>Title</h1>{BODY}<h3>Kommentare (2)</h3>
        {f'<div><h3>Reader</h3><p>{COMMENT_TEXT}</div>' * 2}<h3>Leave a reply</h3><p>{C}</article>""",
    "title in a header": f"""<article><header><h1>Title</h1><p>By a writer</p></header>
        <div class="entry">{BODY}</div></article>""",
    "layout table": f"""<table><tr><td class="left"><ul>{MENU}</ul>
        <td class="middle"><h1>Title</h1>{BODY}<td class="right">Buy it, today.
        <tr><td>All rights reserved.</table>""",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "unclosed tags": f"<NAV><ul>{MENU}</nav><article><h1>Title</h1><p><b>{A}<br><p>Short.<P>{B}",
    "hidden parts": f"""<title>No</title><style>p{{}}</style><script>s="</p><p>no"</script>
        <!-- <p>no</p> --><div><h1>Title</h1>{BODY}<p hidden>no</p><p style="display: none">no</p>
        <svg><text>no</text></svg><button>no</button><noscript><p>no</p></noscript></div>""",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert main_text(PAGES[layout]) == ARTICLE


def test_preserves_headings_lists_quotes_and_tables_in_article():
    html = f"""<div><p>{A}</p><h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said</blockquote>
        <table><tr><td>x<td>y</table><section><p>{B}</p></section>
        <ul class="more">{MENU}</ul></div>"""
    assert main_text(html).split("\n") == [A, "Part", "one", "two", "Said", "x", "y", B]


def test_preserves_article_section_titled_comments():
    html = f"<div><h1>Comments</h1><p>{A}<h2>Comments</h2><p>{B}<h2>Strings</h2><p>{C}</div>"
    assert main_text(html).split("\n") == ["Comments", A, "Comments", B, "Strings", C]


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<p title='a>b'> 1 &lt; 2 &amp;amp;\n\t<i>caf</i>&eacute; <a href=x>&#x1F642;</a> 3 < 4 "
    assert main_text(html) == "1 < 2 &amp; café 🙂 3 < 4"


def test_keeps_short_article_and_drops_boilerplate():
    boilerplate = f"<nav>{MENU}</nav><footer>{A}</footer><div class='ad'>{B}</div>"
    assert main_text(f"<article><p>Hi</article>{boilerplate}") == "Hi"
    assert main_text(boilerplate) == main_text(f"<ul>{MENU}</ul>") == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "<b></i>",
        "<a href='",
        "<!--",
        "<",
        "<script>",
        "<p>x",
        "&#9",
        "9",
    ],
)
def test_pathological_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    main_text("<i><div>&#" + unit * 30_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <h1> <header> <div> </div> <svg> </svg> <b> </b>"
            " <a\thref> </a> <button> <br> <p\thidden> <main> word ,".split(" ")
        )
    )
)
def test_malformed_html_yields_trimmed_lines(parts):
    text = main_text("".join(parts))
    assert "<" not in text and all(
        line.strip() == line != "" for line in text.splitlines()
    )


def test_extracts_text_for_every_row(spark):
    long_html = f"<article>{f'<p>{A}</p>' * 4000}</article>"
    rows = [(1, None), (2, ""), *[(3, PAGES["semantic tags"])] * 2, (None, long_html)]
    pages = add_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text", "other"
    )
    assert collect_sorted_tuples(
        extract_main_text(pages), "page_id", "text", "other"
    ) == [
        (page_id, text, "other")
        for page_id, text in [
            (None, "\n".join([A] * 4000)),
            (1, ""),
            (2, ""),
            *[(3, ARTICLE)] * 2,
        ]
    ]
    assert collect_sorted_tuples(extract_main_text(pages.filter("page_id = 0"))) == []
