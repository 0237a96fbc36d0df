"""Main text of pages made up for the test, each with what a reader would call its article."""

import pytest

from marketlens.llm.main_text import extract, main_texts

LONG = "A first paragraph, long enough to read, with commas and a full stop. Another sentence follows, of course."
MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>"

PAGES = {
    "tags": (f"<!DOCTYPE html><title>T</title><style>p{{}}</style><script>var t='</p>';</script><nav>{MENU}</nav>"
             f"<article><h1>Head&amp;line</h1><p><b>{LONG}<br><p>Short.</article><footer>&copy; us, all rights.</footer>",
             f"Head&line\n\n{LONG}\n\nShort."),
    "names": (f"<body class='has-sidebar'><div class=site-header>Site</div><div class=c1><h1>Title</h1><div><p>{LONG}</p>"
              f"<p>No</p><div class='cookie-notice'>We use cookies, ok?</div></div></div><div id=sidebar>{LONG}</div>"
              f"<section class='reader-comments'><article><p>{LONG}</p></article></section>", f"Title\n\n{LONG}\n\nNo"),
    "paths": (f"<div class=x1>{MENU}</div><div class=x2><p>{LONG}</p><p>{LONG}</p><ul><li>point</li></ul></div>"
              f"<div class=x3>{MENU}</div>", f"{LONG}\n\n{LONG}\n\npoint"),
    "form around the page": ("<form><article><h2>x</h2>Loose text<br>next&nbsp;line</article><input></form>",
                             "x\n\nLoose text next line"),
    "never closed": ("<header><a href=/>Site</a><article><p>Body text.<!-- note", "Body text."),
    "cut off": ("<article><p>Body text.</p><p class='la", "Body text."),
    "only a menu": (f"<nav>{MENU}</nav>", ""),
    "plain text": ("a < b  and\n c", "a < b and c"),
}


@pytest.mark.parametrize("name", PAGES)
def test_article(name):
    html, text = PAGES[name]
    assert extract(html) == text


def test_table_with_odd_rows(spark):
    rows = [(1, "u1", None, "clash"), (2, None, "", None), (None, "u3", "<p>Text.", "x"), (None, "u3", "<p>Text.", "x"),
            (4, "u4", "<article>" + "<p>Word, word.</p>" * 30_000 + "</article>", "x"), (5, "u5", "<div>" * 50_000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id or 0), r.url, r.text) for r in main_texts(pages).collect() if r.url)
    assert got == [(0, "u3", "Text."), (0, "u3", "Text."), (1, "u1", ""), (4, "u4", "\n\n".join(["Word, word."] * 30_000)),
                   (5, "u5", "deep")]
    assert main_texts(pages.where("page_id = 2")).first().text == ""
    assert main_texts(pages.limit(0)).count() == 0
