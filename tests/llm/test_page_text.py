"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from partsyard.llm.page_text import extracted_text, main_text

LONG = "The gearbox was rebuilt last year, and it runs well. Call before you come; we close early."
MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"

PAGES = {
    "article with everything around it": (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>{MENU}<!-- ad --><div class='ad'>Buy now, or never.</div>"
        f"<article><h1>Gearbox &amp; clutch</h1><p><b>{LONG}<br><p>Short.</p><ul><li>one<li>two</ul></article>"
        "<aside>More, of this.</aside><footer>&copy; us</footer></body></html>",
        f"Gearbox & clutch {LONG} Short. one two",
    ),
    "one word beside a longer advert": (f"<body>{MENU}<div class='ad'>Buy now, or never, here.</div><article><h1>Sold</h1></article>", "Sold"),
    "no article element": (
        f"<body><header class='top'><a href='/'>Site</a></header><div class='content has-sidebar'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
        f"<table><tr><td>size<td>4 l</table></div><div class='sidebar-box'><p>{LONG}</p></div><div id='cookie-notice'><p>{LONG}</p></div>",
        f"Title {LONG} {LONG} size 4 l",
    ),
    "reader comments marked up as articles": (
        f"<main><article><h1>Title</h1><p>{LONG}</p><section id='comments'><article class='comment'><p>{LONG}</p></article></section></article></main>",
        f"Title {LONG}",
    ),
    "a form around the whole page": (f"<form id='f'><div><p>{LONG}</p></div></form>", LONG),
    "a form in the article": (f"<article><p>{LONG}</p><form><p>Your mail:</p><input></form><p>End.</p></article>", f"{LONG} End."),
    "links without a menu element": (
        f"<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Contact</a></div><div><a href=1>Cars</a></div><div><h2>T</h2>{f'<p>{LONG}</p>' * 4}</div>",
        " ".join(["T", *[LONG] * 4]),
    ),
    "white space, references and broken markup": ("<article><p>a &lt;b&gt;\n\n  c&nbsp;d &am 1 < 2<p title='x>y'>e<![if x]>f<span hidden>no</span></p>g", "a <b> c d &am 1 < 2 ef g"),
    "plain text": ("no markup at all", "no markup at all"),
    "unclosed comment": ("<p>seen</p><!-- <p>unseen</p>", "seen"),
    "unclosed script": ("<p>seen</p><script>var x = '<p>unseen</p>'", "seen"),
    "empty article": (f"{MENU}<div class='ad'>Buy now.</div><article></article><footer>us</footer>", ""),
    "menu only": (MENU, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_pages_take_one_pass():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000) == " ".join([LONG] * 20_000)
    assert main_text("<p>x</p>" + "<a b=\"" * 50_000) == "x"
    assert main_text("<p>x</p>" + "< " * 100_000).startswith("x < <")


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "<p>x y</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, row string").selectExpr("*", "'old' as text")
    found = extracted_text(pages)
    assert found.columns == ["page_id", "row", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "a", ""), (2, "a", ""), (2, "a", ""), (None, None, "x y")], key=str)
    assert extracted_text(pages.limit(0)).count() == 0
