"""Main text of small pages that the tests build."""

from __future__ import annotations

import time

from strata.llm.main_text import blocks, extract_main_text

PAGES = "page_id long, url string, html string"
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{x:"</p>"}</style></head><body class="has-sidebar">
<script>var t="<article>no</article>";</script><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><header>Site</header>
<article class="post"><h1>Title &amp; more</h1><p>One<b>bold</b>&nbsp;  word<br>next<p>Two &lt;tags&gt; &#233;
<div class="ad">Buy</div><aside>See also</aside><form><input value="x>y">Name</form><ul><li>first<li>second</ul>
<section id="comments"><article><p>I disagree</p></article></section><p>End</article>
<footer>&copy; site</footer></body></html>"""


def test_article_is_kept_without_boilerplate():
    found, marked = blocks(PAGE)
    assert marked
    assert " ".join(found) == "Title & more Onebold word next Two <tags> é first second End"


def test_broken_markup():
    assert blocks("<article><p>a < b &amp; c <b>open") == (["a < b & c open"], True)
    assert blocks("plain text") == (["plain text"], False)
    assert blocks("") == ([], False)
    assert blocks("</div></p><article>x</section>y</article>")[0] == ["x", "y"]
    assert blocks("<article>x<script>never closed <p>y")[0] == ["x"]


def test_quotes_and_open_tags_lose_no_text():
    assert blocks("<article><p data-x=it's>One isn't lost</p><p a = \"x>y\" b='>'>Two</article>") == (["One isn't lost", "Two"], True)
    assert blocks("<article>x</article><p unclosed")[0] == ["x"]
    for broken in ("<a ", "<a b='", '<a b="x ', "<a b=c ", "<!-", "</a "):
        started = time.process_time()
        blocks("<p>text</p>" + broken * 100_000)
        assert time.process_time() - started < 5, broken


def test_headings_of_an_articles_own_header_stay():
    page = "<header><h1>Site</h1></header><article><header><h1>My <i>title</i></h1><p>by Ann</p><nav><h2>Menu</h2></nav></header><p>Text</p></article>"
    assert blocks(page) == (["My title", "Text"], True)


def test_names_never_hide_an_article():
    for page in ('<article class="post category-social">{}</article>', '<article class="post comments-open">{}</article>',
                 '<div class="content has-sidebar"><article>{}</article></div>', '<article class="social">{}</article>',
                 '<div class="sidebar"><p>Before</p><div id="widget"><article>{}</article></div></div>',
                 '<article><div class="text social-enabled">{}</div></article>'):
        assert blocks(page.format("<p>Text<p>more")) == (["Text", "more"], True), page
    for name in ("sidebar", "post sidebar", "cookie-notice", "comment-list", "comment-17", "site_footer"):
        assert blocks(f'<article>Text<div class="{name}">x</div></article>') == (["Text"], True), name
    comment = "<article>I disagree</article>"
    assert blocks(f'<article>Text</article><div class="comments-area">{comment}</div>') == (["Text"], True)
    assert blocks(f'<p>Text</p><ol class="comment-list"><li>{comment}</ol>') == (["Text"], False)


def test_pages(spark):
    shared = "<div>Read our latest offers and news here</div><p>{}</p><div>All rights belong to the example site</div>"
    own = ["the first speaks about bees", "a second one is on how to build boats", "and here are only numbers 1 2 3"]
    rows = [(i, "http://a.example/x?" + str(i), shared.format(text)) for i, text in enumerate(own)]
    rows += [(10, "http://b.example/", shared.format("other host")), (11, "http://b.example/", PAGE), (12, None, None),
             (13, "http://b.example/2", ""), (13, "http://b.example/2", ""), (None, "odd url", "<main>m</main>")]
    found = sorted(((r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()), key=str)
    assert len(found) == len(rows)
    texts = dict(found)
    assert [texts[i] for i in range(3)] == own
    assert texts[10] == "Read our latest offers and news here other host All rights belong to the example site"
    assert texts[11].startswith("Title & more") and texts[12] == texts[13] == "" and texts[None] == "m"
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_shared_phrases_stay_in_their_blocks(spark):
    page = "<ul><li>Home<li>All news<li>About us</ul><p>{} said that to be or not to be is the question, {}.</p>"
    rows = [(i, f"http://a.example/{i}", page.format(*own)) for i, own in enumerate([("Ann", "again"), ("Lee", "once")])]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {0: "Ann said that to be or not to be is the question, again.",
                     1: "Lee said that to be or not to be is the question, once."}


def test_what_few_pages_share_stays(spark):
    page = "<div>Read our latest offers and news here</div><p>{}</p>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Two pages of the host tell this story {i // 2}") + f"<p>{i}</p>") for i in range(20)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Two pages of the host tell this story {i // 2} {i}" for i in range(20)}


def test_pages_that_only_name_the_tag_are_compared(spark):
    page = "<div>Read our latest offers and news here</div><p>{}</p>{}"
    rest = ["<section class='comments'><article>I disagree</article></section>", "<script>'<article>'</script>",
            "<!-- <main> -->", "<article></article>"]
    rows = [(i, f"http://a.example/{i}", page.format(f"Text {i}", end)) for i, end in enumerate(rest)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Text {i}" for i in range(len(rest))}


def test_marked_articles_are_compared_with_others_of_their_host(spark):
    page = "<nav>Home</nav><article><p>{}</p><div>Read our latest offers and news here</div></article>"
    few = "<article><p>Two authors may quote the same passage</p><p>{}</p></article>"
    rows = [(i, f"http://a.example/{i}", page.format(f"Text {i}")) for i in range(6)]
    rows += [(i, f"http://b.example/{i}", few.format(i)) for i in range(10, 14)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Text {i}" for i in range(6)} | {
        i: f"Two authors may quote the same passage {i}" for i in range(10, 14)}
