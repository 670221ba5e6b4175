"""Main texts of invented pages: marked-up sites, sites of plain divs, and broken markup."""

from __future__ import annotations

import time

from tallyflow.llm.page_text import main_texts, page_blocks

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav><!-- note --><div class="ad">Buy</div>
<main><article><header><h1>Title &amp; more</h1></header><p><b>First&nbsp; line<br>goes
 on.<br><p>Second &lt;b&gt; &eacute;.</p><ul><li>one<li>two</ul><form>Name <input></form><div class="cookie-notice">Cookies</div>
<table><tr><td>a</td><td>b</td></tr></table><section id="comments"><p>Nice post</p></section></article><p>Outside</p></main>
<aside>More</aside><footer>&copy;</footer>"""


def test_marked_up_article():
    assert [t for t, _ in page_blocks(ARTICLE)] == ["Title & more", "First line goes on.", "Second <b> é.", "one", "two", "a", "b"]


def test_broken_and_empty_pages():
    assert page_blocks("") == [] and page_blocks("<p></p><br>") == []
    assert [t for t, _ in page_blocks("plain &unknown; text <p><i>a</i></div>b <em>c</em>d</p>")] == ["plain &unknown; text", "ab cd"]


def site(host, n, body):
    return [(f"{host}{i}", f"https://{host}/a/{i}?x", body(i)) for i in range(n)]


def test_templates_recur_on_a_host_and_articles_stay(spark):
    plain = lambda i: (f"<div class='x1'><div>Home</div><div>News</div></div><div class='x2'><p>Story number {i} is long enough to be the page.</p>"
                       f"<p>It has a second paragraph, {i * 7}.</p></div><div class='x3'>All rights reserved</div>")
    quoted = lambda i: f"<article><p>A line that all pages quote.</p><p>Own text {i}</p><div class='q'><p>Join us today</p></div></article>"
    copies = [(f"copy{i}", "http://copies.example/", "<div><p>The same page.</p><p>Every time.</p></div>") for i in range(20)]
    odd = [("none", None, None), ("empty", "x", ""), ("alone", "HTTP://other.example", plain(1))]
    pages = site("plain.example", 12, plain) + site("quoted.example", 12, quoted) + copies + odd
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id string, url string, html string").repartition(3)).collect()}
    assert len(got) == len(pages)
    for i in range(12):
        assert got[f"plain.example{i}"] == f"Story number {i} is long enough to be the page.\nIt has a second paragraph, {i * 7}."
        assert got[f"quoted.example{i}"] == f"A line that all pages quote.\nOwn text {i}"
    assert all(got[f"copy{i}"] == "The same page.\nEvery time." for i in range(20))
    assert got["none"] == got["empty"] == "" and got["alone"].startswith("Home\nNews\nStory") and got["alone"].endswith("reserved")


def test_a_damaged_page_with_many_open_elements_parses_quickly():
    started = time.process_time()
    blocks = page_blocks("<div>some words " * 100_000)
    assert len(blocks) == 100_000 and time.process_time() - started < 20
