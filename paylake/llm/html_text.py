"""Main text of web pages.

Menus, headers, footers, adverts, forms and the like go by their elements and
class names, and text inside an article stays.  For text that markup does not
settle, pages are compared with their neighbour: within each host, pages are
ordered by URL path, and each is paired with the nearest page of different
content before or after it, whichever shares the longer start of the path.
Copies of a page in a row are passed over, as they share its own text too.  The open lines of both are aligned by longest
common subsequence, and lines they share are page furniture and are deleted.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.common import range_offsets, small_batches, staged, texts, with_row_index
from paylake.llm.url_filters import host_and_path

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre "
    "section summary table tbody tfoot thead tr ul".split())
#: Elements that never hold the page's own text; a header does inside an article.
FURNITURE = frozenset(
    "head nav footer aside form menu dialog button select svg canvas object audio video".split())
#: Of these, the ones that pages also wrap their whole content in.
WRAPPERS = frozenset(["form"])
#: Class names, ids and roles that mark the same.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo promotion banner cookie cookies "
    "consent gdpr notice alert sidebar side-bar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments disqus share sharing social related recommended newsletter subscribe "
    "signup login popup modal overlay toolbar pagination pager search".split())
#: Last words of a name that say only what kind of box it is, as in "share-buttons".
BOX_WORDS = frozenset(
    "area articles bar block box buttons container content form group inner items label links list "
    "panel posts section slot text title unit widget wrap wrapper".split())
#: First words of a name that describes the layout around something, as in "with-sidebar".
LAYOUT_WORDS = frozenset("has is no with without".split())


#: Share of characters in equal lines from which two pages are copies.
COPY_SHARE = 0.95
LENGTH_BITS = 20


class Line(NamedTuple):
    text: str
    settled: bool  # inside an article


def _marks_furniture(name: str, in_article: bool) -> bool:
    """Whether a class name, id or role as a whole names page furniture.

    What a name is about stands last, boxes aside: "cookie-banner" and
    "comment-list" do, "related-work" and "comment-enabled" don't.
    """
    words = re.split(r"[-_]+", name)
    while len(words) > 1 and words[-1] in BOX_WORDS:
        words.pop()
    return name in FURNITURE_NAMES or words[0] not in LAYOUT_WORDS and (
        words[-1] in FURNITURE_NAMES or not in_article and words[-1] == "header")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return any(_marks_furniture(name, in_article) for match in NAMES.finditer(attributes)
               for value in match.groups() if value for name in value.lower().split())


def page_lines(page: str) -> list[Line]:
    """Blocks of text outside page furniture, in page order, without empty ones.

    References are decoded and white space inside a block is one space.
    Elements left open end with the element around them.  A form or a box with
    the name of furniture may be wrapped around the page's first article, which
    then stays.
    """
    lines: list[Line] = []
    parts: list[str] = []
    stack: list[str] = []
    hidden = article = 0  # depth at which furniture, or an article, began
    wrapper = 0  # depth of furniture around the article
    seen = soft = False  # an article; furniture that may hold one
    at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, bool(article)))
        parts.clear()

    while match := MARKUP.search(page, at):
        if not hidden:
            parts.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in BLOCKS:
            end_block()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag in VOID:
            continue
        if closing:
            if tag in stack:
                while stack.pop() != tag:
                    pass
        else:
            if tag in BLOCKS and "p" in stack[-3:]:  # a paragraph ends where a block begins
                del stack[len(stack) - 1 - stack[::-1].index("p"):]
            hidden, article = _still(hidden, stack), _still(article, stack)
            stack.append(tag)
            if not hidden and _is_furniture(tag, attributes, bool(article)):
                hidden, soft = len(stack), tag in WRAPPERS or tag not in FURNITURE and tag != "header"
            elif hidden and tag in FURNITURE - WRAPPERS:
                soft = False
            if not article and tag in ("article", "main"):
                if hidden and soft and not seen:
                    hidden, wrapper = 0, hidden
                article, seen = len(stack), seen or not hidden
        hidden, article, wrapper = _still(hidden, stack), _still(article, stack), _still(wrapper, stack)
        if wrapper and not article:
            hidden, wrapper = wrapper, 0
    if not hidden:
        parts.append(page[at:])
    end_block()
    return lines


def _still(depth: int, stack: list[str]) -> int:
    return depth if len(stack) >= depth else 0


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    Works in rows of bits, one integer for each line of ``own``, so long pages
    take little time.
    """
    places: dict[int, int] = {}
    for at, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        row, match = rows[-1], places.get(line, 0)
        rows.append((row + (row & match) | row & ~match) & full)
    found, column = [], len(other)
    for at in range(len(own), 0, -1):
        common = _common(rows[at], column)
        if common > _common(rows[at - 1], column):
            found.append(at - 1)
            while common == _common(rows[at], column):
                column -= 1
    return found[::-1]


def _common(row: int, column: int) -> int:
    """Lines in common with the first ``column`` lines: the zeros among as many bits."""
    return column - (row & ((1 << column) - 1)).bit_count()


def line_code(text: str) -> int:
    """A line's checksum, with its length in the low bits."""
    return crc32(text.encode("utf-8", "replace")) << LENGTH_BITS | min(len(text), (1 << LENGTH_BITS) - 1)


def are_copies(own: list[int], other: list[int]) -> bool:
    """Whether two pages, as codes of lines, are equal but for a few characters."""
    chars = lambda lines: sum(code & (1 << LENGTH_BITS) - 1 for code in lines)
    shared = chars((Counter(own) & Counter(other)).elements())
    return 2 * shared >= COPY_SHARE * (chars(own) + chars(other))


def _with_runs(ordered: DataFrame) -> DataFrame:
    """Stored ``ordered`` with a number ``run`` for each row of copies next to each other on a host."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [int(not before or not are_copies(lines, before)) for lines, before in zip(
                batch.column("lines").to_pylist(), batch.column("before").to_pylist())]
            yield batch.drop_columns(["before"]).append_column("starts", pa.array(starts, pa.int64()))

    before = ordered.select((F.col("place") + 1).alias("place"), "host", F.col("lines").alias("before"))
    kinds = "page_id bigint, url string, path string, lines array<bigint>"
    marked = staged(ordered.join(before, ["place", "host"], "left")
                    .select("place", "host", "page_id", "url", "path", "lines", "before")
                    .mapInArrow(compare, f"place bigint, host string, {kinds}, starts bigint")
                    .withColumn("_part", F.expr("place div 100000")), "marked")
    upto = Window.partitionBy("_part").orderBy("place")
    return staged(marked.withColumn("run", F.sum("starts").over(upto))
                  .join(range_offsets(marked, {"_before": F.sum("starts")}), "_part")
                  .withColumn("run", F.col("run") + F.col("_before"))
                  .drop("_part", "_before", "starts"), "runs")


def _beside(pages: DataFrame) -> DataFrame:
    """``run, host, chunk, side, other``: the pages next to each run, for each thousand places of it."""
    runs = staged(pages.groupBy("run", "host").agg(F.min("place").alias("first"), F.max("place").alias("last")),
                  "run-ends")
    ends = runs.select("host", (F.col("run") + 1).alias("run"), F.col("last").alias("place"),
                       F.lit(-1).alias("side")).union(
        runs.select("host", (F.col("run") - 1).alias("run"), F.col("first").alias("place"), F.lit(1).alias("side")))
    return (ends.join(runs, ["run", "host"])
            .join(pages.select("place", F.struct("path", "lines").alias("other")), "place")
            .select("run", "host", "side", "other",
                    F.explode(F.expr("sequence(first div 1000, last div 1000)")).alias("chunk")))


def _furniture(pages: DataFrame) -> DataFrame:
    """``page_id, url, drop``: places of open lines that a page shares with its neighbour."""
    def open_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            found = [[line_code(line.text) for line in page_lines(page)
                      if not line.settled] for page in texts(batch, "html")]
            yield batch.drop_columns(["html"]).append_column(
                "lines", pa.array(found, pa.list_(pa.int64())))

    host, path = host_and_path(F.col("url"))
    outlines = (pages.select("page_id", "url", host.alias("host"), path.alias("path"), "html")
                .mapInArrow(open_lines, "page_id bigint, url string, host string, path string, "
                                        "lines array<bigint>"))
    some = staged(outlines.where(F.size("lines") > 0), "outlines")
    placed = _with_runs(with_row_index(some, ["host", "path", "page_id"], "place"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                near = max(row["others"], key=lambda o: (
                    len(os.path.commonprefix([row["path"], o["other"]["path"]])), -o["side"]))
                rows.append({"page_id": row["page_id"], "url": row["url"],
                             "drop": shared_lines(row["lines"], near["other"]["lines"])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("drop", pa.list_(pa.int32()))]))

    paired = (placed.withColumn("chunk", F.expr("place div 1000"))
              .join(_beside(placed), ["run", "host", "chunk"]).groupBy("place")
              .agg(F.first("page_id").alias("page_id"), F.first("url").alias("url"),
                   F.first("path").alias("path"), F.first("lines").alias("lines"),
                   F.collect_list(F.struct("side", "other")).alias("others")))  # two at most
    drops = paired.mapInArrow(compare, "page_id bigint, url string, drop array<int>")
    return staged(drops.where(F.size("drop") > 0).dropDuplicates(["page_id", "url"]), "furniture")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page, a line for each block.

    Null and empty pages have an empty text.  Repeated rows are all kept.
    Pages without a neighbour of different content on their host keep all
    their open lines.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            found = []
            for page, drop in zip(texts(batch, "html"), batch.column("drop").to_pylist()):
                open_place, gone, kept = 0, set(drop or ()), []
                for line in page_lines(page):
                    if line.settled or open_place not in gone:
                        kept.append(line.text)
                    open_place += not line.settled
                found.append("\n".join(kept))
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(found, pa.string()))

    furniture = _furniture(pages).withColumnsRenamed({"page_id": "_page", "url": "_url"})
    return (pages.select("page_id", "url", "html")
            .join(furniture, F.col("page_id").eqNullSafe(F.col("_page"))
                  & F.col("url").eqNullSafe(F.col("_url")), "left")
            .select("page_id", "url", "html", "drop")
            .mapInArrow(extract, "page_id bigint, url string, text string"))
