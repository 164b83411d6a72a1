"""Main text of web pages: markup first, then what a site's pages repeat.

A page is read as a sequence of text blocks. Blocks in menus, forms, adverts and
the like are known by their tags and class names, unless they wrap the page's own text.
An ``article`` or ``main`` element names its own text. Pages without one keep what is
theirs alone. For that, the token streams of all pages of a host are taken together.
Their suffixes are ordered by the first ``REPEATED_TOKENS`` tokens, and runs that begin
alike on a large share of the host's distinct pages are the site's boilerplate. Blocks
that lie in such a run go. Pages with equal text count once, so an article served under
several URLs stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored
from orderlens.llm.url_filter import host_of

REPEATED_TOKENS = 6
#: Boilerplate is on one in so many of a host's distinct pages, and on so many at least.
REPEATED_SHARE, REPEATED_PAGES = 3, 3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Parts of class names that tell what a page's layout has or lacks, not what the element is.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\S+")

#: Elements that hold no main text; only a form may wrap a whole page.
SITE_ELEMENTS = frozenset("nav aside footer form button select dialog menu head".split())
#: Parts of class, id and role names that mark site furniture.
SITE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer menu modal nav navbar navigation "
    "newsletter notice notices popup promo promotion related search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
#: The names that count on a section of the main text, whose id is often its topic.
COMMENT_NAMES = frozenset(("comments", "disqus"))
#: Elements whose names count inside the main text: boxes, not headings, paragraphs or parts of a sentence.
BOXES = frozenset("div dl figure ol table ul".split())
#: Elements that name the page's own text.
MAIN_ELEMENTS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin and end a block of text.
BLOCK_ELEMENTS = SITE_ELEMENTS | MAIN_ELEMENTS | HEADINGS | frozenset(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "header hr html li ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Counts as so many furniture elements: one that can't be a wrapper.
CLOSED = 1 << 20
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())


def is_site_element(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds menus, notices or other furniture rather than text."""
    if tag in SITE_ELEMENTS or tag == "header" and not in_main:
        return True
    if tag in MAIN_ELEMENTS or tag in ("html", "body") or "=" not in attributes:
        return False
    if tag not in BLOCK_ELEMENTS or tag in HEADINGS or in_main and tag not in BOXES and tag != "section":
        return False
    marks = COMMENT_NAMES if in_main and tag == "section" else SITE_NAMES
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return not marks.isdisjoint(re.split(r"[^a-z]+", _LAYOUT.sub("", names.lower())))


def own_text(blocks: list[tuple[str, int, int | None]], mains: list[int]) -> list[tuple[str, bool]]:
    """The blocks outside site furniture, and whether each is in a main element.

    Each of ``blocks`` has the number of furniture elements around it and around its main
    element; ``mains`` has the latter for every main element. If all main elements are inside
    furniture, a single one with more text than stands outside is the page's own, and what is
    around it a wrapper. So is what holds all text of a page.
    """
    outside = [(text, main == 0) for text, depth, main in blocks if depth == 0]
    if any(in_main for _, in_main in outside):
        return outside
    depth = min((d for _, d, main in blocks if main == d < CLOSED), default=0)
    wrapped = [(text, True) for text, d, main in blocks if main == d == depth] if depth else []
    if wrapped and (not outside or mains.count(depth) == 1
                    and sum(len(text) for text, _ in wrapped) > sum(len(text) for text, _ in outside)):
        return wrapped
    depth = min((d for _, d, _ in blocks if d < CLOSED), default=0)
    return outside or [(text, False) for text, d, _ in blocks if d == depth < CLOSED]


def page_blocks(page: str | None) -> list[tuple[str, bool]]:
    """The page's text blocks outside site furniture, and whether each is in a main element."""
    blocks: list[tuple[str, int, int | None]] = []
    mains: list[int] = []
    text: list[str] = []
    #: Open elements, each with the furniture elements around its text and around its main element.
    open_elements: list[tuple[str, int, int | None]] = [("", 0, None)]

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((joined, *open_elements[-1][1:]))

    at, page = 0, page or ""
    for found in _MARKUP.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        site = tag and not found["close"] and is_site_element(
            tag, found["attributes"], open_elements[-1][2] is not None)
        if not tag or tag not in BLOCK_ELEMENTS and not site and (
                found["close"] == "" or not any(e[0] == tag for e in open_elements)):
            continue
        end_block()
        names = [e[0] for e in open_elements]
        if found["close"]:
            if tag in names:
                del open_elements[len(names) - 1 - names[::-1].index(tag):]
            continue
        if names[-1] == "p" and tag in BLOCK_ELEMENTS:
            open_elements.pop()
        if tag not in VOID_ELEMENTS:
            _, depth, main = open_elements[-1]
            if site:
                depth += CLOSED if tag in SITE_ELEMENTS and tag != "form" or tag == "header" else 1
            if tag in MAIN_ELEMENTS and main != depth:
                main = depth
                mains.append(depth)
            open_elements.append((tag, depth, main))
    text.append(page[at:])
    end_block()
    return own_text(blocks, mains)


def repeated_starts(tokens: DataFrame) -> DataFrame:
    """The rows of ``tokens`` whose ``window`` is in at least ``needed`` distinct contents of its ``host``."""
    # Contents are counted from one row per content and window, so a common window
    # is summed where it is read.
    common = stored(tokens.select("host", "needed", "window", "content").distinct()
                    .groupBy("host", "needed", "window").agg(F.count("*").alias("pages"))
                    .where("pages >= needed").select("host", "window"))
    return tokens.join(common, ["host", "window"]).select("page_id", "at")


def own_blocks(blocks: list[str], starts: list[int]) -> list[str]:
    """``blocks`` without those that lie in one run of repeated windows.

    In a long block every window must repeat: phrases that are common each for itself don't
    make a paragraph boilerplate. A block shorter than a window must lie in a repeated one.
    """
    repeated = set(starts)
    kept, at = [], 0
    for block in blocks:
        stop = at + block.count(" ") + 1
        last = stop - REPEATED_TOKENS
        if not (repeated.issuperset(range(at, last + 1)) if last >= at
                else not repeated.isdisjoint(range(last, at + 1))):
            kept.append(block)
        at = stop
    return kept


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Blocks are joined in page order by a blank line. A null or empty page, or one
    with no text of its own, has an empty text. ``page_id`` must be unique. Pages with a null
    URL count as one host.
    """
    @F.pandas_udf("main array<string>, other array<string>")
    def read(page: pd.Series) -> pd.DataFrame:
        rows = []
        for found in map(page_blocks, page):
            main = [text for text, in_main in found if in_main]
            rows.append((main, [] if main else [text for text, _ in found]))
        return pd.DataFrame(rows, columns=["main", "other"])

    read_pages = stored(pages.select("page_id", "url", read("html").alias("blocks"))
                        .select("page_id", "url", "blocks.*"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, host, blocks, content, needed in zip(
                    batch.page_id, batch.host, batch.other, batch.content, batch.needed, strict=True):
                words = " ".join(blocks).split(" ")
                starts = range(len(words) - REPEATED_TOKENS + 1)
                hashes = [xxhash.xxh3_64_intdigest(" ".join(words[i:i + REPEATED_TOKENS])) - (1 << 63)
                          for i in starts]
                yield pd.DataFrame({"host": host, "needed": needed, "window": hashes, "content": content,
                                    "page_id": page_id, "at": starts}, index=starts)

    undecided = read_pages.where(F.size("other") > 0).select(
        "page_id", host_of("url").alias("host"), "other", F.xxhash64("other").alias("content"))
    share = F.ceil(F.count_distinct("content") / REPEATED_SHARE)
    hosts = stored(undecided.groupBy("host").agg(F.greatest(share, F.lit(REPEATED_PAGES)).alias("needed")))
    tokens = undecided.join(hosts, "host").mapInPandas(
        windows, "host string, needed long, window long, content long, page_id long, at int")
    starts = repeated_starts(tokens).groupBy("page_id").agg(F.collect_list("at").alias("starts"))

    @F.pandas_udf("array<string>")
    def without_repeats(blocks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([own_blocks(list(b), [] if s is None else list(s))
                          for b, s in zip(blocks, starts, strict=True)], dtype=object)

    # Pages that markup decides need no join, so their texts stay where they are.
    decided = read_pages.where(F.size("other") == 0).select("page_id", "url", F.col("main").alias("blocks"))
    others = read_pages.where(F.size("other") > 0).join(starts, "page_id", "left").select(
        "page_id", "url", without_repeats("other", "starts").alias("blocks"))
    return decided.union(others).select("page_id", "url", F.array_join("blocks", "\n\n").alias("text"))
