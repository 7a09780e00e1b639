"""The main text of pages whose article is known. All pages are made up for the tests."""

from __future__ import annotations

import html
import random
import time

import pytest

from roadfit.llm.page_text import article_text, main_text, page_texts

AROUND = [
    '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News, all of it</a></li></ul></nav>',
    '<header class="site"><p>The Daily Example, founded long ago, read by everyone, every day.</p></header>',
    '<div class="sidebar"><p>A very long note on something else, with commas, many commas, and more words than needed.</p></div>',
    '<aside><p>Read next, or do not.</p></aside>',
    '<div id="cookie-notice"><p>We keep cookies, as all do, and ask you to agree, now.</p><button>Agree</button></div>',
    '<div class="top-ad"><p>Buy this, buy that, buy everything, at once.</p></div>',
    '<form action="/s"><label>Search for</label><input name="q"><textarea>what <b>you</b> want</textarea></form>',
    '<script>if (a < b) { document.write("<p>no text</p>") }</script><style>p > a { color: red }</style>',
    '<section id="comments"><article class="comment"><p>' + "I agree, wholly, with all of it, and more. " * 40 + "</p></article></section>",
    '<ul class="links"><li><a href="/1">One story</a></li><li><a href="/2">Another story</a></li><li><a href="/3">A third one</a></li></ul>',
    "<!-- a comment, <p>with markup</p> --><noscript><p>Turn scripts on.</p></noscript>",
    "<footer>&copy; Example, all rights kept.</footer>",
]
FRAMES = ["<article>{}</article>", '<main><div class="part">{}</div></main>', '<div id="content">{}</div>', '<div class="has-sidebar"><div>{}</div></div>',
          '<form id="page"><article>{}</article></form>']


@pytest.mark.parametrize("frame", FRAMES)
def test_only_the_article_is_left(frame):
    draw = random.Random(frame)
    for _ in range(20):
        blocks = [" ".join(draw.choices(["plain", "words,", "a & b", "x < 3", "été", "“so”"], k=draw.randint(20, 80))) for _ in range(draw.randint(2, 6))]
        marked = "".join(f"<p class='t'>{html.escape(b).replace('plain', '<b>plain</b>', 1)}\n</p>" for b in blocks)
        before, after = draw.sample(AROUND, 4), draw.sample(AROUND, 4)
        page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(before)}{frame.format(marked)}{''.join(after)}</body></html>"
        assert article_text(page) == " ".join(blocks)


def test_marks_inside_the_article():
    page = ('<article><header><h1>Title</h1></header><p>One,&nbsp;two.<br>Three<a href="x">four</a></p><div class="ad">Buy!</div><ul><li>a<li>b</ul>'
            '<div class="comments"><p>Me too.</p></div><footer>Tags</footer><p>Last')
    assert article_text(page) == "Title One, two. Threefour a b Last"


def test_sections_without_an_article_element():
    part = '<div class="part"><h2>{0}</h2><p>{1}</p></div>'
    text = "Several words, some commas, and an end. " * 6
    page = f"<body><div>{part.format('A', text * 4)}{part.format('B', text)}{part.format('C', 'Short.')}</div><div>Other</div></body>"
    assert article_text(page) == " ".join(f"A {text * 4} B {text} C Short.".split())


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), (" \n", ""), ("no markup", "no markup"), ("a < b && c", "a < b && c"), ("<p>&amp;lt;b&gt; &#233;&#x1F600;", "&lt;b> é😀"),
    ("<article><h1>T</h1></article>", "T"), ("<article></article><footer>x</footer>", ""), ("<p>open <b>bold <p>next</b> end", "open bold next end"),
    ("<script>never closed <p>text", ""), ("<p title='a > b'>c", "c"), ("<p>cut off <", "cut off <"), ("<!-- open <p>x", ""),
])
def test_odd_pages(page, text):
    assert article_text(page) == text


def test_long_and_broken_pages_take_time_in_proportion():
    began = time.time()
    for piece in ("<div>", "<a ", "<p", "</div>", "<!--", "<", "<a href='", "<b><p></i>", "&amp", "<li>"):
        article_text(piece * 100_000)
    assert time.time() - began < 60


def test_tables_of_pages(spark, small_dir, odd_dir):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, None)], "page_id long, html string, text string")
    assert [r[0] for r in pages.select(main_text()).collect()] == ["a", "a", ""]
    assert pages.limit(0).select(main_text()).collect() == []
    for folder in (small_dir, odd_dir):
        rows = page_texts(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert all(r.n_chars == len(r.text) and r.text == " ".join(r.text.split()) for r in rows) and any(r.text for r in rows)
