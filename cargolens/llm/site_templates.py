"""Main text of web pages, by removing what recurs across the pages of a site.

Every element is hashed with all it holds, text included. The hashes are
counted by host, and elements that recur in different surroundings on
several pages go. What a page itself names as a menu, an advert or the like
goes too, which also covers hosts of few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import pages
from cargolens.llm.words import text_slices

#: An element is part of the template if so many pages of the host have it in different surroundings, however many pages there are.
MIN_PAGES = 3
#: Shorter texts (in UTF-8) recur by chance.
MIN_BYTES = 24

MAIN = frozenset(("article", "main"))
#: An article so named, or in an element so named, is not the page's main text.
MINOR = frozenset("card cards comment comments disqus excerpt preview related replies reply teaser teasers".split())
#: These introduce what follows, so in an article they are template only if that goes.
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "dt"))
#: Elements of running text.
PROSE = frozenset(("p", "li", "dt", "dd", "td", "th", "tr", "blockquote", "pre", "caption", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"))
UNREAD = frozenset(("script", "style", "noscript", "template", "iframe", "svg", "object", "textarea", "title"))
FURNITURE = frozenset(("nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "img", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
#: A start tag of the key ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Parts of class, id and role values that name page furniture.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: These are furniture outside the article only, where they introduce the site.
SITE_NAMES = frozenset(("header", "masthead", "topbar"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>" + "|".join(sorted(UNREAD)) + r")\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MAIN_TAG = re.compile(r"<(article|main)\b([^>]*)>", re.IGNORECASE)
_TEXT_NEXT = re.compile(r"\s*[^\s<]")


def _names(attrs: str) -> frozenset[str]:
    found = " ".join("".join(m) for m in _NAMED.findall(attrs)) if "=" in attrs else ""
    return frozenset(re.split(r"[^a-z0-9]+", found.lower())) if found else frozenset()


def _mark(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\x00".join(parts)) >> 1


class _Element:
    __slots__ = ("tag", "names", "text", "marks", "parts", "size", "bare", "own", "units", "gone", "waiting", "minor", "is_main", "in_main", "in_text", "holds_main")

    def __init__(self, tag: str, attrs: str, parent: _Element | None = None) -> None:
        self.tag, self.names, self.holds_main = tag, _names(attrs), False
        self.minor = parent is not None and (parent.minor or tag not in ("html", "body") and bool(self.names & MINOR))
        self.is_main = tag in MAIN and not self.minor
        self.in_main = parent is not None and (parent.in_main or parent.is_main)
        self.in_text = self.is_main or tag == "p" or parent is not None and parent.in_text
        self.text: list[str] = []
        self.marks: list[str] = []
        self.parts: list[int] = []  # hashes of the elements directly in this one that may be template
        self.size, self.bare = 0, False  # bytes of text; whether some of it is in no element of its own
        self.own = 0  # bytes of text that is in no other block
        self.units, self.gone = 0, 0  # blocks of running text, and those of them that are template
        self.waiting: list[int] = []  # places in ``text`` of recurring headings, until it is known what follows them

    def is_furniture(self) -> bool:
        if self.tag in FURNITURE:
            return True
        if self.holds_main or self.tag in ("html", "body"):
            return False
        return bool(self.names & NAMES) or not self.in_main and (self.tag == "header" or bool(self.names & SITE_NAMES))


def read_page(page: str, templates: frozenset[int] = frozenset()) -> tuple[str, dict[int, int]]:
    """The page's text without furniture and the elements in ``templates``, and the hashes of its elements, each with that of what it stands in.

    Short texts recur by chance, so elements of running text and those in
    the article need a longer one to count. Beside an article, a short text
    in a named element, such as a counter, counts by the name alone. A
    heading in an article stays unless what it introduces goes. Where more
    than half of the blocks of running text recur, however long they are,
    the pages are versions of one text, which stays.
    """
    mains = [m[1].lower() for m in _MAIN_TAG.finditer(page) if not _names(m[2]) & MINOR]
    has_main = "main" in mains or len(mains) == 1
    stack, hashes = [_Element("", "")], {}
    lost = set()

    def close() -> None:
        element, parent = stack.pop(), stack[-1]
        parent.holds_main |= element.holds_main or element.is_main
        parent.size += element.size
        drop = element.is_furniture()
        heading = element.tag in HEADINGS and parent.in_text
        if element.tag in INLINE:
            parent.own += element.own
        elif element.in_text and not heading and (element.bare or element.tag in PROSE):
            element.units += element.own >= MIN_BYTES // 2
        waits = False
        mark = _mark(element.tag, *sorted(element.names), *element.marks)
        parent.marks.append(f"{mark:x}")
        if not drop:
            hashes.update(dict.fromkeys(element.parts, mark))
            if may_be_template(element, parent):
                if element.size < MIN_BYTES and has_main and element.names:
                    mark = _mark("name", element.tag, *sorted(element.names))
                parent.parts.append(mark)
                drop = mark in templates
                if drop and element.in_text:
                    lost.add(mark)
                    element.gone = element.units
                waits = drop and heading
            parent.units += element.units
            parent.gone += element.gone
        gap = "" if element.tag in INLINE else " "
        parent.text.append(gap)
        if waits:
            parent.waiting.append(len(parent.text))
            parent.text.append("".join(element.text))
        elif drop:
            for place in parent.waiting:
                parent.text[place] = ""
        else:
            parent.text.extend(element.text)
        if element.size and not waits:
            parent.waiting = []
        parent.text.append(gap)

    def may_be_template(element: _Element, parent: _Element) -> bool:
        if not element.size or element.holds_main or element.is_main or element.tag in ("html", "body"):
            return False
        if element.tag in INLINE and (parent.bare or parent.tag in PROSE or parent.tag in INLINE or _TEXT_NEXT.match(page, at)):
            return False  # a part of a sentence
        return element.size >= MIN_BYTES or not element.in_main and element.tag not in PROSE

    def add_text(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            stack[-1].text.append(text)
            if words := " ".join(text.split()):
                stack[-1].marks.append(words)
                size = len(words.encode(errors="replace"))
                stack[-1].size += size
                stack[-1].own += size
                stack[-1].bare = True
                stack[-1].waiting = []

    at = 0
    for token in _TOKEN.finditer(page):
        add_text(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            stack[-1].text.append("" if tag in INLINE else " ")
        elif token["end"]:
            if any(e.tag == tag for e in stack):
                while stack[-1].tag != tag:
                    close()
                close()
        else:
            ended = ENDS.get(tag, {"p"} if tag not in INLINE else ())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ended:
                    while len(stack) > depth:
                        close()
                    break
                if stack[depth].tag not in INLINE:
                    break
            stack.append(_Element(tag, token["attrs"], stack[-1]))
    add_text(page[at:])
    while len(stack) > 1:
        close()
    if 2 * stack[0].gone > stack[0].units:
        return read_page(page, templates - lost)
    hashes.update(dict.fromkeys(stack[0].parts, _mark(*stack[0].marks)))
    return " ".join("".join(stack[0].text).split()), hashes


def host_of(url: str = "url"):
    """The lower-case host of an address; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1)), F.lit(""))


def element_hashes(pages: DataFrame) -> DataFrame:
    """Columns page_id, host, element, around: the hashes of each page's elements and of what they stand in."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            found = [read_page(h or "")[1] for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"), "host": part.column("host"),
                "elements": pa.array([list(f) for f in found], pa.list_(pa.int64())), "arounds": pa.array([list(f.values()) for f in found], pa.list_(pa.int64())),
            })

    hashed = pages.select("page_id", host_of().alias("host"), "html").mapInArrow(run, "page_id long, host string, elements array<long>, arounds array<long>")
    return hashed.select("page_id", "host", F.inline(F.arrays_zip("elements", "arounds")).alias("element", "around"))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Columns page_id, url, text, one row per row of ``pages`` (page_id, url, html).

    Pages without an address share a host of their own. A null page has no
    text; copies of a page count once.
    """
    elements = element_hashes(pages)
    counts = elements.groupBy("host", "element").agg(F.count_distinct("around").alias("found"))
    templates = counts.where(F.col("found") >= min_pages).select("host", "element")
    by_page = elements.join(templates, ["host", "element"]).groupBy("page_id").agg(F.collect_set("element").alias("templates"))
    joined = pages.select("page_id", "url", "html").join(by_page.withColumnRenamed("page_id", "of_page"), F.expr("page_id <=> of_page"), "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            rows = zip(part.column("html").to_pylist(), part.column("templates").to_pylist())
            texts = [read_page(page or "", frozenset(found or ()))[0] for page, found in rows]
            yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})

    return joined.select("page_id", "url", "html", "templates").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return main_text(pages(spark, source_dir)).select("*", F.length("text").cast("long").alias("n_chars"))
