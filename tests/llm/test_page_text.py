"""Main text of made-up pages, and of the stored ones against their article element."""

import html
import re

from labelscope.llm.page_text import extract_text, main_text, page_texts

LONG = "Sentences of an article run on for a while, as this one does, and say something about the world that readers came for."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="<p>x</p>";</script></head>
    <body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
    <div class="cookie-notice">We use cookies, and this long notice says so in as many words as it can find for it.</div>
    <article><header><h1>A &amp; B</h1></header><p>{LONG}<p><b>Short<br>one</b>, a &lt;tag&gt;&nbsp;here
    <aside>Aside {LONG}</aside><div class="ad">Buy {LONG}</div><p title="a > b">Last<!-- <p>no</p> --> part.</p></article>
    <section id="comments"><article><p>I say: {LONG}</p></article></section>
    <form><p>{LONG}</p></form><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == f"A & B {LONG} Short one, a <tag> here Last part."


def test_unmarked_page_is_told_by_words_and_links():
    links = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(5))
    page = f"<div><ul>{links}</ul></div><h1>The title</h1><div>{LONG}</div><div>{LONG} <a href='x'>more</a></div><div>{links}</div>"
    assert main_text(page) == f"The title {LONG} {LONG} more"


def test_names_about_the_page_do_not_empty_it():
    for name in ("page has-sidebar", "wrapper with-header", "page-sidebar-left", "no-sidebar widget-free"):
        page = f"""<body><div class="{name}"><h1>The title</h1><p>{LONG}</p><p>{LONG}</p>
        <div class="sidebar"><p>Short notes on something else.</p></div></div></body>"""
        assert main_text(page) == f"The title {LONG} {LONG}", name


def test_compound_names():
    for name in ("main-navigation", "post-share", "entry-related", "content-sidebar", "articleFooter", "story_promo"):
        page = f"""<div id="content"><div class="{name}"><p>Something that readers did not come for.</p></div>
        <div class="entry-header"><h1>The title</h1></div><div class="entry-content"><p>{LONG}</p><p>{LONG}</p></div></div>"""
        assert main_text(page) == f"The title {LONG} {LONG}", name


def test_links_to_other_stories_inside_an_article():
    links = "".join(f'<li><a href="/{i}">Another story {i}</a></li>' for i in range(4))
    page = f'<article><h1>Title</h1><p>{LONG}</p><ul>{links}</ul><p>{LONG}</p><p><a href="/x">One source of it</a></p><p>{LONG}</p></article>'
    assert main_text(page) == f"Title {LONG} {LONG} One source of it {LONG}"


def test_sections_named_after_their_titles():
    links = "".join(f'<li><a href="/{i}">Another article {i}</a></li>' for i in range(3))
    page = f"""<article><h1>Title</h1><p>{LONG}</p><section id="related-work"><h2>Related work</h2><p>{LONG}</p><p>Short one.</p></section>
    <h2 id="privacy">Privacy</h2><p>{LONG}</p><section id="comments-in-python"><h2>Comments</h2><p>{LONG}</p></section>
    <section id="related-articles"><h2>Read on</h2><ul>{links}</ul></section><section id="comments"><p>I say: {LONG}</p></section>
    <div class="related">{LONG}</div></article>"""
    assert main_text(page) == f"Title {LONG} Related work {LONG} Short one. Privacy {LONG} Comments {LONG}"


def test_broken_markup():
    assert main_text("<nav><a>Home</a><article><p>1 < 2 and <b>bold</p><script>never closed <p>x") == "1 < 2 and bold"
    assert main_text("<article>" + '<p class="x>' * 3000 + "</article>") == main_text("<article><p") == main_text(None) == ""
    assert len(main_text("<article>" + "<div>word " * 100_000)) == 500_000 - 1


def test_rows_and_stored_pages(spark, sf001):
    rows = [(1, "u", None, "x"), (None, None, "<article>é😀</article>", "y"), (1, "u", "", "z")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(df).collect()] == [(1, "u", "", 0), (None, None, "é😀", 2), (1, "u", "", 0)]
    assert extract_text(df.where("false")).collect() == []
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        assert got[page.page_id] == " ".join(html.unescape(re.sub(r"</?(p|h1|br)>", " ", article).replace("<b>", "")).split())
