"""Main text of web pages by structure and by differencing with the nearest page.

Pages are ordered by host and URL path, so that a page stands next to the page with the
nearest address on its host. A page becomes a sequence of text lines, one per block of its
markup. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by their elements and class names. If the page marks its
article, the lines inside it are the main text. Otherwise the lines are aligned with those
of the neighbouring page by longest common subsequence, and shared lines are deleted.

A null page has an empty text. White space inside a line becomes one space, and lines are
joined by one space. A null address belongs to no host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.tables import read_table

# A tag ends at the latest where the next one starts, so that an unclosed one can't swallow the rest of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^<>])*+)>?""", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
AROUND = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
AROUND_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget"}
MAIN = {"article", "main"}
BESIDE = {"nav", "aside", "footer"}          # articles in these are never the page's own
# Elements that end where one of the others starts beside them.
ROW_PARTS, TERMS = {"td", "th"}, {"dt", "dd"}
ENDED_BY = {"li": {"li"}, "option": {"option"}, "tr": {"tr"} | ROW_PARTS, **dict.fromkeys(ROW_PARTS, ROW_PARTS), **dict.fromkeys(TERMS, TERMS)}


def text_lines(html: str | None) -> tuple[list[str], bool]:
    """Text lines of a page without what surrounds its content, and whether they come from a marked article.

    A surrounding element ends with its own end tag, with that of an element around it, or where markup
    implies its end. One that turns out to hold the page's article is not left out.
    """
    html = html or ""
    lines: list[str] = []
    in_main: list[bool] = []
    line: list[str] = []
    opened: list[str] = []                       # block elements, and inline ones that are left out
    times: Counter[str] = Counter()              # how often each of them is open
    skipped: int | None = None                   # place of the element that is being left out

    def end_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append(text)
            in_main.append(any(times[name] for name in MAIN))

    def close(down_to: int) -> None:
        nonlocal skipped
        times.subtract(opened[down_to:])
        del opened[down_to:]
        if skipped is not None and skipped >= down_to:
            skipped = None

    at = 0
    while tag := TAG.search(html, at):
        if skipped is None:
            line.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name not in INLINE and skipped is None:
            end_line()
        if tag[1]:
            if times[name]:
                last = len(opened) - 1
                while opened[last] != name:
                    last -= 1
                close(last)
            continue
        if name in VOID:
            continue
        if name == "body":
            close(0)
        elif name not in INLINE:
            while opened and (opened[-1] == "p" or opened[-1] in INLINE):
                close(len(opened) - 1)
            while opened and opened[-1] in ENDED_BY.get(name, ()):
                close(len(opened) - 1)
        if skipped is not None and name in MAIN and not any(in_main) and not any(times[beside] for beside in BESIDE):
            skipped = None
        inside = any(times[main] for main in MAIN)
        around = skipped is None and name not in ("html", "body", "main") and (name != "article" or inside) and (
            name in AROUND or name == "header" and not inside or _is_around(tag[3]))
        if around:
            end_line()
            skipped = len(opened)
        if around or name not in INLINE or skipped is not None and name == opened[skipped]:
            opened.append(name)
            times[name] += 1
    if skipped is None:
        line.append(html[at:])
    end_line()
    marked = any(in_main)
    return [text for text, inside in zip(lines, in_main) if inside or not marked], marked


def _is_around(attributes: str) -> bool:
    if "=" not in attributes:
        return False
    return not AROUND_NAMES.isdisjoint(" ".join(chain.from_iterable(NAMES.findall(attributes))).lower().split())


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """The lines that are not part of the longest common subsequence with ``other``.

    Each row of the comparison is one integer with a bit per line of ``other``, so whole rows are computed at once.
    """
    places: dict[str, int] = {}
    for n, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << n
    full = (1 << len(other)) - 1
    row, rows = full, []
    for line in lines:
        rows.append(row)
        found = places.get(line, 0) & row
        row = ((row + found) | (row - found)) & full
    rows.append(row)
    own, at = [], len(other)                     # a zero bit marks where the common length grows
    for n in range(len(lines) - 1, -1, -1):
        mask = (1 << at) - 1
        if at and (~rows[n + 1] & mask).bit_count() > (~rows[n] & mask).bit_count():
            matches = places[lines[n]] & mask
            at = matches.bit_length() - 1
        else:
            own.append(lines[n])
    return own[::-1]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page (page_id, url, html).

    The neighbour is the page before in the order of addresses, or the one after for a host's first page
    in a partition; a page alone on its host is compared with none.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts(rows: Iterator[tuple]) -> Iterator[tuple]:
            """Ids, addresses and texts; the first page of a host waits for the second."""
            host, before, waiting = None, None, None
            for page_id, url, html, own_host in rows:
                lines, marked = text_lines(html)
                if waiting:
                    neighbour = lines if own_host == host and host is not None else []
                    yield (*waiting[:2], " ".join(without_shared(waiting[2], neighbour)))
                    waiting = None
                if marked or not lines:
                    yield page_id, url, " ".join(lines)
                elif own_host == host and host is not None:
                    yield page_id, url, " ".join(without_shared(lines, before))
                else:
                    waiting = (page_id, url, lines)
                host, before = own_host, lines
            if waiting:
                yield (*waiting[:2], " ".join(waiting[2]))

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = texts(rows)
        while part := list(islice(results, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in
                                              zip(zip(*part), (pa.int64(), pa.string(), pa.string()))], names=["page_id", "url", "text"])

    address = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:www\.)?([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1)
    return (pages.select("page_id", "url", "html", address.alias("host"), path.alias("path"))
            .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .select("page_id", "url", "html", "host")
            .mapInArrow(extract, "page_id long, url string, text string"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return (extract_text(read_table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
