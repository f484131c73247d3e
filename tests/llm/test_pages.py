"""Main text is kept whole, everything around it goes."""

from __future__ import annotations

import html as entities
import re

from pyspark.sql import functions as F

from incimart.llm.pages import page_texts, with_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script><style>p{}</style></head><body class="nav-open">
<header><p>Site name</p></header><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this long notice longer than most paragraphs of the text itself.</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld&nbsp;text.<br>Next
line.<p>Short.</p><div class="ad">Buy now</div><ul><li>one<li>two</ul><section id="comments"><p>Nice article, I liked it a lot.</p></section></article>
<aside><p>See also</p></aside><form><label>Name</label></form><footer>&copy; 2024</footer></body></html>"""


def _texts(spark, pages):
    rows = [(i, p, "taken") for i, p in enumerate(pages)]
    return [r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).orderBy("page_id").collect()]


def test_article_without_its_surroundings(spark):
    long = "This page has no article element but a paragraph that is long enough to be its main text, with many words in it. " * 2
    got = _texts(spark, [PAGE, None, "", "<p", "<nav>x</nav>", f"<a href=x>Menu</a><p>{long}</p><a href=y>More</a>"])
    assert got == ["A & B First bold text. Next line. Short. one two", "", "", "", "", long.strip()]


def test_names_of_wrappers_do_not_hide_the_article(spark):
    post = "<article class='post comment-open'><h1>Title</h1><p>Text.</p><div class=promo><article>Buy</article></div></article>"
    replies = "<div id=comments><ol><li class=comment><article class=comment-body><p>Nice.</p></article></ol></div>"
    long = "A page without an article element whose paragraph is long enough to be the main text of it, all in all. " * 2
    pages = [f"<div class=content-sidebar-wrap>{post}<div class=sidebar>Links</div></div>", f"<div class=has-sidebar>{post}</div>{replies}",
             f"<main><div class=menu-layout>{post}</div>{replies}</main>", f"<form id=page><div class=sidebar-page><main><p>Title Text.</main></div></form>",
             f"<div class=has-sidebar><p>{long}</p></div>", f"<aside>{post}</aside>", f"<div class=nav-page>{post}</div><div class=nav-page>{post}</div>"]
    assert _texts(spark, pages) == ["Title Text."] * 4 + [long.strip(), "", "Title Text. Title Text."]


def test_articles_keep_parts_named_after_their_subject(spark):
    long = "Sentences of some length make up most of this made-up page, and each of them says a little about nothing much at all. " * 2
    formula = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>"
    side = ("<section id=comments><p>Nice.</p></section><p class=ad>Buy</p><div class='social-share'>Tell others</div><nav><a href=x>Next</a></nav>"
            "<div class=related-posts><a href=y>More</a></div>")
    pages = [f"<main><section id=search-algorithms><h2 id=search>Search</h2><p>Text.</p></section>{side}</main>",
             f"<article><header class=entry-header><h1>Title</h1></header><h2 id=related-work>Related work</h2><p class=share-price>It rose.</p>{side}</article>",
             f"<article><div class=post-header><h1>Title</h1></div>{formula}{side}</article>",
             f"<body><nav><a href=x>Home</a></nav><p>{long}</p><p>He said no.</p><p>{long}</p><footer>Contact us</footer>",
             f"<section id=search-engines><p>{long}</p></section>"]
    assert _texts(spark, pages) == ["Search Text.", "Title Related work It rose.", "Title So x=2 holds.", f"{long}He said no. {long.strip()}", long.strip()]


def test_empty_table(spark):
    assert with_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_head_without_end_tag(spark):
    head, text = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>\n", "<article><p>First.<p>Second.</article>"
    assert _texts(spark, [f"{head}<body>{text}", head + text, f"{head}Loose words {text}</body>", f"{head}</head><body>{text}"]) == ["First. Second."] * 4


def test_every_page_gives_its_article(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    assert page_texts(spark, odd).count() == pages.count()
    for r in with_main_text(pages).where(F.col("html").isNotNull()).collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        want = re.sub(r"<(?!/?b>)[^>]*>", " ", article)
        assert r.text == " ".join(entities.unescape(re.sub(r"</?b>", "", want)).split())
