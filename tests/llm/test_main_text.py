"""Main text of made-up pages."""

from __future__ import annotations

import time

from millstone.llm.main_text import extract

LONG = "The first part of this text is long enough, with a comma or two, to read like the main text of a page."


def test_links_in_an_article_stay():
    sources = "<ul><li><a href=1>First source</a></li><li><a href=2>Second source</a></li></ul>"
    page = f"<ul><li><a>Home</a></li></ul><article><p>{LONG}</p><div><a href=x>Read the full report here</a></div>{sources}</article>"
    assert extract(page) == f"{LONG}\nRead the full report here\nFirst source\nSecond source"


def test_text_in_several_wrappers_stays():
    page = f"<ul><li><a>Home</a></li></ul><div id=a><div><p>{LONG}</p><p>{LONG}</p></div></div><div id=b><div><p>The end.</p></div></div>"
    assert extract(page) == f"{LONG}\n{LONG}\nThe end."


def test_articles_side_by_side_stay():
    assert extract(f"<div><article><p>{LONG}</p></article><article><p>Second.</p></article><p>Site</p></div>") == f"{LONG}\nSecond."


def test_headers_outside_the_article_go():
    page = f"<main><header>Site name</header><article><header><h1>Title</h1></header><p>{LONG}</p></article></main>"
    assert extract(page) == f"Title\n{LONG}"


def test_time_grows_with_length_and_not_with_depth():
    for page in ("<div>a" * 20_000, "<b>x<hr>" * 20_000, "<h1>y</i>" * 20_000, "<div><a>z</p>" * 20_000, "<li><ul>q" * 20_000):
        start = time.process_time()
        extract(page)
        assert time.process_time() - start < 1.5
