"""The main text of web pages, without what a site repeats around it.

All visible text outside a page's article is a stream of words with marks between blocks. The
streams of a host's pages are put into one suffix order, and long strings that two different
pages have are boilerplate: menus, notices, legal lines. What is left of a page are its unique
runs. Of these, markup tells the rest of the surroundings (an advert shown once, a search
form) from the main text. Pages that mark an article keep exactly that, also where another
page has the same paragraph, so copies of an article stay whole.

The suffix order is that of ``repeats``, which is cut by content over many tasks. It is asked
twice, with the pages in rising and in falling order, to find the first page of a string too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from changerisk.config import run_dir
from changerisk.llm.repeats import cut_repeats
from changerisk.sources.tables import read_table

LONG = 7  # words of a repeated string
_CODE = 8  # characters of a word's code in a stream, of which the suffix order compares at least 50

# Elements whose content is never text of the page.
HIDDEN = "head script style noscript template svg iframe object canvas select textarea button".split()
# Elements around the article, also where an article holds or follows them.
AROUND = "nav footer aside form dialog menu".split()
ARTICLE = "article main".split()
BLOCKS = ("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
          "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
          "tbody tfoot thead title tr ul").split()
# Parts of class names, ids and roles of surroundings.
SIGNS = ("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
         "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice popup promo "
         "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget").split()
REPLIES = "comment comments disqus discussion replies responses".split()

_MARKUP = re.compile(
    r"<(?:(?:(script|style|svg|iframe|template|noscript|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z))"
    r"|(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|!--.*?(?:-->|\Z)"
    r"|[a-z/!?][^>]*(?:>|\Z))", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_GAPS, _EMPTY = {"br", "td", "th", "img"}, {"br", "hr", "img", "input", "link", "meta", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS, _HIDDEN, _AROUND, _ARTICLE, _SIGNS, _REPLIES = map(frozenset, (BLOCKS, HIDDEN, AROUND, ARTICLE, SIGNS, REPLIES))

# What an element says about the text in it; the larger of two nested ones holds, but an
# article within an element of doubtful name (such as "with-sidebar") is an article.
OPEN, DOUBTFUL, MAIN, OUTSIDE, INVISIBLE = range(5)


def _meaning(tag: str, attributes: str, around: int) -> int:
    if tag in _HIDDEN:
        return INVISIBLE
    if tag in _AROUND:
        return OUTSIDE
    names = {part for found in _NAMES.findall(attributes) for part in re.split(r"[^a-z]+", "".join(found).lower())} if attributes else ()
    if names and tag != "body" and not _REPLIES.isdisjoint(names):
        return OUTSIDE if tag not in _ARTICLE or "comment" in names else MAIN
    if tag in _ARTICLE or "main" in names and "role" in attributes:
        return MAIN
    if tag == "header":
        return DOUBTFUL if around != MAIN else OUTSIDE
    if names and tag not in ("html", "body") and not _SIGNS.isdisjoint(names):
        return OUTSIDE if around == MAIN else DOUBTFUL
    return OPEN


def page_blocks(html: str | None, article: bool = True) -> list[tuple[int, str]]:
    """The blocks of visible text in page order, each with what its elements say about it.

    Without ``article``, those of the article are left out.
    """
    blocks, text, state = [], [], OPEN
    inside: list[tuple[str, int]] = []  # open elements, and what held outside of them

    def end_block():
        if text and (article or state != MAIN):
            words = unescape("".join(text)).split()
            if words:
                blocks.append((state, " ".join(words)))
        text.clear()

    html, at = html or "", 0
    for tag in _MARKUP.finditer(html):
        if state != INVISIBLE:
            text.append(html[at:tag.start()])
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        block = name in _BLOCKS or name in _HIDDEN
        if block:
            end_block()
        elif name in _GAPS:
            text.append(" ")
        if tag[2]:
            depth = len(inside) - 1
            while depth >= 0 and inside[depth][0] != name:
                depth -= 1
            if depth >= 0 and (block or depth == len(inside) - 1):
                end_block()
                state = inside[depth][1]
                del inside[depth:]
            continue
        if not block and not tag[4] or name in _EMPTY:
            continue
        if block and inside and (inside[-1][0] == "p" or inside[-1][0] == name == "li"):  # ends unsaid
            state = inside.pop()[1]
        meaning = _meaning(name, tag[4], state)
        headline = name in _HEADINGS and inside and inside[-1] == ("header", MAIN)
        larger = meaning > state
        if block or larger:
            end_block()
            inside.append((name, state))
            state = MAIN if headline else max(meaning, state)
    if state != INVISIBLE:
        text.append(html[at:])
    end_block()
    return blocks


def surroundings(html: str | None, host: str | None) -> str:
    """Codes of all words outside the article, and of the ends of their blocks."""
    seed, codes = crc32((host or "").encode("utf-8", "surrogatepass")), []
    for _, text in page_blocks(html, article=False):
        codes += [f"{crc32(word.encode('utf-8', 'surrogatepass'), seed):08x}" for word in text.split(" ")]
        codes.append(f"{seed:08x}")
    return "".join(codes)


def _long_runs(covered: np.ndarray) -> np.ndarray:
    """Leave out short ends of repeats that reach in from a neighbouring block."""
    if covered.all() or not covered.any():
        return covered
    turns = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    out = np.zeros(len(covered), bool)
    for start, end in turns.tolist():
        out[start:end] = end - start >= LONG
    return out


def parse_page(html: str | None) -> dict:
    """The text of a marked article, or else the other blocks with their places in the stream of words around it."""
    blocks = page_blocks(html)
    article = [text for state, text in blocks if state == MAIN]
    if article:
        return {"article": "\n\n".join(article), "rest": None}
    places = np.cumsum([0] + [text.count(" ") + 2 for _, text in blocks]).tolist()
    return {"article": None, "rest": [{"place": k, "text": text} for k, (state, text) in zip(places, blocks) if state == OPEN]}


def unique_text(blocks: list[dict] | None, spans: list[dict]) -> tuple[str | None, int]:
    """What a page's blocks have for themselves, and how many words and ends of blocks are repeats.

    ``spans`` are the repeated parts of :func:`surroundings`.
    """
    words = [(-(-s["start"] // _CODE), s["end"] // _CODE) for s in spans]
    edges = np.zeros(max((end for _, end in words), default=0) + 1, np.int32)
    for start, end in words:
        if start < end:
            edges[start] += 1
            edges[end] -= 1
    covered, kept = np.cumsum(edges) > 0, []
    for block in blocks or ():
        text = block["text"].split(" ")
        gone = np.zeros(len(text), bool)
        over = covered[block["place"]:block["place"] + len(text)]
        gone[:len(over)] = over
        gone = _long_runs(gone)
        if not gone.all():
            kept.append(" ".join(w for w, g in zip(text, gone.tolist()) if not g))
    return None if blocks is None else "\n\n".join(kept), int(covered.sum())


_PAGE = pa.struct([("article", pa.string()), ("rest", pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())])))])


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``text``, the main text of every page, and ``n_repeated``.

    Blocks are joined by an empty line, white space within them is one blank. A page that marks
    its article (``article``, ``main``) keeps all of it but menus, forms, adverts and comments
    in it. Any other page keeps the text that no other page of its host has and whose elements
    aren't named for surroundings. ``n_repeated`` counts the words and ends of blocks outside
    articles that another page of the host repeats. A null or empty page has an empty text.
    Equal rows are one page. Addresses without a host share one. Existing columns of these
    names are replaced.
    """

    @arrow_udf("string")
    def codes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for page, host in batches:
            yield pa.array([surroundings(p, h) for p, h in zip(page.to_pylist(), host.to_pylist())], pa.string())

    @arrow_udf("struct<article: string, rest: array<struct<place: int, text: string>>>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for page in batches:
            yield pa.array([parse_page(p) for p in page.to_pylist()], _PAGE)

    @arrow_udf("struct<text: string, n_repeated: bigint>")
    def unique(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            found = [unique_text(blocks, [*(up or ()), *(down or ())]) for blocks, up, down in zip(*(c.to_pylist() for c in columns))]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                                             names=["text", "n_repeated"])

    keep = [c for c in pages.columns if c not in ("text", "n_repeated")]
    host = F.lower(F.regexp_extract(url, r"^[^/?#]*://([^/?#]*)", 1))
    page = F.xxhash64(url, html).alias("_page")
    streams = pages.select(page, codes(html, host).alias("stream")).where("stream <> ''").dropDuplicates(["_page"])
    folder = run_dir(pages.sparkSession, "page-streams")
    streams.write.option("compression", "zstd").parquet(folder)  # a checkpoint would take twice the space
    streams = pages.sparkSession.read.parquet(folder)
    up = cut_repeats(streams, "_page", "stream").select("_page", F.col("spans").alias("_earlier"))
    down = cut_repeats(streams.withColumn("_page", F.bitwise_not("_page")), "_page", "stream").select(
        F.bitwise_not("_page").alias("_page"), F.col("spans").alias("_later"))
    found = up.where(F.size("_earlier") > 0).join(down.where(F.size("_later") > 0), "_page", "full")
    parsed = pages.select(*keep, page, parse(html).alias("_parsed")).join(found, "_page", "left")
    return parsed.select(*keep, F.col("_parsed.article").alias("_article"), unique("_parsed.rest", "_earlier", "_later").alias("_found")).select(
        *keep, F.coalesce("_article", "_found.text").alias("text"), "_found.n_repeated")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_repeated")
