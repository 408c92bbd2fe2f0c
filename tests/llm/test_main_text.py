"""Main text of pages: what belongs to an article and what surrounds it. All pages are made up for the test."""

import html
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innsight.llm.main_text import best_container, extract_main_text, text_at, text_blocks

LONG = "A first sentence of some length, with commas, to look like running text. And a second one."


def page(article, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'>"
            f"<header class=site-header><h1>Site</h1></header><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"<div class='cookie-notice'>We use cookies. {LONG * 3}</div><!-- <p>old</p> -->"
            f"{article}{extra}<aside>About {LONG}</aside><div id=comments><article><p>{LONG * 9}</p></article></div>"
            f"<form>Mail <input name=q><button>Go</button></form>"
            f"<script>var t = '<p>no</p>';</script><footer>&copy; 2020</footer></body></html>")


def read(html):
    return text_at(html, best_container(text_blocks(html)))


@pytest.mark.parametrize("article, expected", [
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><div class='ad-slot'>Buy</div><p>b &amp; c &lt;d&gt;</p></article>",
     f"Title\n{LONG}\nb & c <d>"),
    (f"<div class='post-17 content'><h2>Title</h2><p>{LONG}<br>more\n\t text<p>un<b>clo</b>sed <i>p<ul><li>one<li>two</ul>"
     f"<div class=share-buttons>Tweet</div></div>", f"Title\n{LONG} more text\nunclosed p\none\ntwo"),
    (f"<main><section><p>{LONG}</p></section><section><p>Two &eacute;&#233;&#xe9;&nbsp;x</p></section></main>",
     f"{LONG}\nTwo ééé x"),
    (f"<div><div class=text>{LONG}<div hidden>secret</div><img alt='a>b' src=x> end</div></div>", f"{LONG}\nend"),
])
def test_article_without_its_surroundings(article, expected):
    assert read(page(article)) == expected


@pytest.mark.parametrize("name, kept", [
    ("share-price", True), ("social-history", True), ("related-work", True), ("comment-on-law", True), ("search-results", True),
    ("share-buttons", False), ("ad-300x250", False), ("ad_slot top", False), ("related-posts", False), ("user-comments", False),
    ("newsletter", False)])
def test_class_names_that_only_contain_a_word_are_kept(name, kept):
    found = read(page(f"<article><p>{LONG}</p><div class='{name}'>More.</div></article>"))
    assert found == (f"{LONG}\nMore." if kept else LONG)


def test_article_spread_over_containers():
    menu = "<div class=links><a href=1>One thing</a> <a href=2>Another thing</a></div>"
    parts = f"<h1>Title</h1><div class=intro>In short.</div><div class=wrap><div class=body><p>{LONG}</p><p>{LONG}</p></div></div>"
    assert read(page(f"<div class=page>{parts}</div>{menu}")) == f"Title\nIn short.\n{LONG}\n{LONG}"
    assert read(f"<body><h1>Title</h1>{menu}<div class=body><p>{LONG}</p></div></body>") == f"Title\n{LONG}"


BLOCK = st.lists(st.sampled_from(["a", "<b>", "&amp;", "é", "x > y", '"', "nav", "  ", "\n", "\xa0", "😀"]), max_size=9).map(" ".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p", "h2", "blockquote", "div", "li", "pre"]), BLOCK), max_size=8))
def test_written_articles_are_read_back(blocks):
    article = "".join(f"<{tag}>{html.escape(text)}</{tag}>" for tag, text in [("p", LONG), *blocks])
    expected = [" ".join(text.split()) for _, text in [("p", LONG), *blocks]]
    assert read(page(f"<article>{article}</article>")) == "\n".join(t for t in expected if t)


def test_many_unclosed_elements_take_seconds():
    started = time.process_time()
    assert read("<div>" * 100_000 + "</span>" * 100_000 + "deep" + "<b>" * 100_000 + "</i>" * 100_000) == "deep"
    assert time.process_time() - started < 10


@pytest.mark.parametrize("html, expected", [
    ("", ""), ("plain & simple", "plain & simple"), ("<p>a<p>b", "a\nb"), ("<nav>menu</nav>", ""), ("a < b <", "a < b <"),
    ("<p>x<!-- open", "x"), ("<script>open", ""), ("</div></p>x</b>", "x"), ("<a href='unclosed>x", "<a href='unclosed>x"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"),
])
def test_odd_markup(html, expected):
    assert read(html) == expected


def test_deep_nesting_and_long_text():
    assert read("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert read(f"<article><p>{'word ' * 200_000}</p></article>") == ("word " * 200_000).strip()


def test_host_agrees_on_where_articles_are(spark):
    def post(number, text, teaser):
        return f"<body><div class=teasers{number}><p>{teaser}</p></div><div class='post p-{number}'><p>{text}</p></div></body>"

    rows = [(i, f"https://a.org/{i}", post(i, LONG + str(i), "Short."), "kept") for i in range(5)]
    # On this page the teaser is longer than the article; elsewhere the host keeps its text in the post.
    rows.append((5, "http://A.org/5?x", post(5, "Brief news.", LONG), "kept"))
    rows += [(6, "https://b.org/", f"<div class=other><p>{LONG}</p></div>", None), (7, None, None, None),
             (7, None, None, None), (8, "no host", "<p>x</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _host string").repartition(3)
    found = extract_main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = sorted((r["page_id"], r["text"]) for r in found.collect())
    assert texts == [*((i, LONG + str(i)) for i in range(5)), (5, "Brief news."), (6, LONG), (7, ""), (7, ""), (8, "x")]
    assert extract_main_text(pages.limit(0)).count() == 0
