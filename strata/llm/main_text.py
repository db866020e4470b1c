"""The main text of web pages.

Markup comes first.  Of a page that marks its article (``article`` or ``main``
elements) only text inside counts, and on any page what stands in menus, headers, footers,
sidebars, notices, adverts, forms and reader comments is left out.

Then every page is compared with the other pages of its host.  Their sequences of text
blocks go into one suffix array (``suffixes``); runs of whole blocks with at least
``REPEATED_WORDS`` words that stand on many of the host's pages are boilerplate and
removed.  Pages with and without a marked article are compared among themselves.  Many is
``HOST_SHARE`` of the pages, and two.  Within marked articles, where a run is more likely
the author's, it is ``ARTICLE_SHARE`` of them, and ``ARTICLE_PAGES``.  What fewer pages share
stays, and so do phrases that pages share inside their blocks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import small, stored
from strata.llm.suffixes import INTERVAL, repeated_intervals, shortest_runs

REPEATED_WORDS = 5
HOST_SHARE = 0.2
ARTICLE_SHARE = 0.5
ARTICLE_PAGES = 5

# A quote opens a value only after an equals sign.  Nothing is tried twice, so broken markup takes no longer.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>][^\s>]*+)?+)*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp "
                    "rt s samp small span strike strong sub sup time tt u var wbr".split())
# Opening one of these closes an open element of the same kind.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OUTSIDE = frozenset("nav header footer aside form button dialog head menu".split())
# Names in class, id and role that mark reader comments, and those that mark other boilerplate.
_COMMENTS = frozenset("comment comments disqus replies reply respond".split())
_MARKS = _COMMENTS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
# Names may join marks with these: "comment-list" is a mark, "comments-open" and "has-sidebar" are not.
_PARTS = frozenset("area bar box buttons form links list section site".split())

# Why an element may hold something other than the article.
_NO, _NAMED, _SURE = range(3)


def _mark(tag: str, attributes: str) -> int:
    """``_SURE`` for boilerplate tags and reader comments, ``_NAMED`` if only a name tells."""
    if tag in _OUTSIDE:
        return _SURE
    if not attributes or tag in ("html", "body", "main"):
        return _NO
    found = _NO
    for _, value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = set(re.split(r"[-_0-9]+", name)) - {""}
            if parts & _MARKS and parts <= _MARKS | _PARTS:
                if parts & _COMMENTS:
                    return _SURE
                found = _NAMED
    return _NO if tag == "article" else found


def _tokens(page: str) -> Iterator[tuple[str | None, re.Match | None]]:
    """Texts and other tokens of a page.  After the last ``>`` there is only text, whatever it looks like."""
    end, token = page.rfind(">") + 1, None
    for token in _TOKEN.finditer(page, 0, end):
        yield token["text"], token
    if token is None or token["open_comment"] is token["open_raw"] is None:
        yield page[end:], None


def blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page without boilerplate elements, and whether the page marks its article.

    If it does, only blocks inside are returned.  An element that holds an
    article is no boilerplate, whatever its name, and of an article's own header the
    headings stay.  Character references are
    decoded, white space is one space, and empty blocks are left out.
    """
    # Of each element, after its parents: the parent's index, its mark, its tag, and whether it is an article element.
    parents, marks, tags, articles = [0], [_NO], [""], [False]
    found: list[tuple[int, list[tuple[int, str]]]] = []  # blocks: element at the end, and texts with their elements
    words: list[tuple[int, str]] = []
    stack: list[tuple[str, int, bool]] = []  # tag, index, is surely outside the article
    at = 0

    for text, token in _tokens(page):
        tag = token["tag"] if token else None
        if text is not None:
            words.append((at, text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE and words:
            found.append((at, words))
            words = []
        if token["close"]:
            names = [entry[0] for entry in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag):]
        elif tag not in _VOID:
            if tag in _SIBLINGS and stack:
                # Formatting left open inside the earlier sibling ends with it.
                top = len(stack) - 1
                while top > 0 and stack[top][0] in _INLINE:
                    top -= 1
                if stack[top][0] == tag:
                    del stack[top:]
            _, parent, outside = stack[-1] if stack else ("", 0, False)
            mark = _mark(tag, token["attributes"])
            outside = outside or mark == _SURE
            article = tag in ("article", "main") and not outside
            if article:
                for _, above, _ in stack:
                    marks[above] = _NO
            stack.append((tag, len(parents), outside))
            parents.append(parent)
            marks.append(mark)
            tags.append(tag)
            articles.append(article)
        at = stack[-1][1] if stack else 0
    found.append((at, words))

    outside, inside, headed = [False], [False], [False]
    for parent, mark, tag, article in zip(parents[1:], marks[1:], tags[1:], articles[1:]):
        # Within an article's own header and nothing else that is left out.
        header = tag == "header" and inside[parent] and not outside[parent]
        headed.append(header or (headed[parent] and mark == _NO))
        outside.append((outside[parent] or mark != _NO) and not (headed[parent] and mark == _NO and tag in _HEADINGS))
        inside.append(inside[parent] or article)
    everything = [(inside[end], " ".join(html.unescape("".join(text for i, text in texts if not outside[i])).split()))
                  for end, texts in found]
    marked = any(within and text for within, text in everything)
    return [text for within, text in everything if text and (within or not marked)], marked


def _parsed(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``blocks`` and ``marked``: whether the page marks its article."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([x for x, _ in found], pa.list_(pa.string())),
                 pa.array([marked for _, marked in found], pa.bool_())], names=["page_id", "url", "blocks", "marked"])
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id bigint, url string, blocks array<string>, marked boolean")


def _without_boilerplate(pages: DataFrame) -> DataFrame:
    """Remove the blocks that many pages of a host share.  Pages of one host with equal blocks are one page."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seq, texts in zip(batch.column("seq"), batch.column("blocks").to_pylist()):
                host = f"{seq['host'].as_py() or ''}\n{seq['marked']}".encode()
                tokens = [xxhash.xxh3_128_digest(host + b"\n" + text.encode("utf-8", "surrogatepass")) for text in texts]
                ahead, behind = shortest_runs([len(text.split()) for text in texts], REPEATED_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(seq, len(tokens)), *(pa.array(x, pa.int32()) for x in
                                                    (np.arange(len(tokens)), ahead, behind)),
                     pa.array(tokens, pa.binary())], names=["seq", "pos", "ahead", "behind", "token"])

    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    key = F.struct(host.alias("host"), "marked", F.xxhash64("blocks").alias("text_hash"))
    texts = pages.select(key.alias("seq"), "blocks").where(F.size("blocks") > 0)
    kind = texts.schema["seq"].dataType.simpleString()
    tokens = stored(texts.mapInArrow(hashed, f"seq {kind}, pos int, ahead int, behind int, token binary"), "page-blocks")
    found = repeated_intervals(tokens)
    compared = ["host", "marked"]
    hosts = tokens.select("seq").distinct().groupBy("seq.host", "seq.marked").agg(F.count("*").alias("pages"))
    many = F.when(F.col("marked"), F.greatest(F.lit(ARTICLE_PAGES), F.col("pages") * F.lit(ARTICLE_SHARE))).otherwise(
        F.greatest(F.lit(2), F.col("pages") * F.lit(HOST_SHARE)))
    shared = (found.select("seq", *INTERVAL).distinct().groupBy("seq.host", "seq.marked", *INTERVAL).agg(F.count("*").alias("n"))
              .join(hosts, compared).where(F.col("n") >= many).select(*compared, *INTERVAL))
    covered = stored(found.select("seq.host", "seq.marked", "*").join(shared, [*compared, *INTERVAL])
                     .select("seq", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))
                     .groupBy("seq").agg(F.collect_set("pos").alias("covered")), "boilerplate")
    if covered.isEmpty():
        return pages.select("page_id", "url", "blocks")
    unique = F.filter("blocks", lambda _, i: ~F.array_contains(F.coalesce("covered", F.array().cast("array<int>")), i))
    return (pages.withColumn("seq", key).join(small(covered), "seq", "left")
            .select("page_id", "url", unique.alias("blocks")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are in page order, joined by one space; a page without main text, or
    with NULL html, has an empty text.  Repeated rows are kept.
    """
    found = _without_boilerplate(stored(_parsed(pages), "parsed-pages"))
    return found.select("page_id", "url", F.array_join("blocks", " ").alias("text"))
