"""Main text of web pages: markup roles, and line by line differences between neighbouring pages."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_table

# Comments, elements whose content is no text, and tags.  Quotes count after "=" only and may hold
# ">"; outside them no tag reaches past the next "<", so unclosed tags cost no second look.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?>=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
SPACED = frozenset(("br", "td", "th"))
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
APART = frozenset("nav footer aside form button select dialog menu".split())
# Elements whose end tag may be left out, and the tags that end them then.
ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split()),
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",)),
    "tr": frozenset(("tr", "tbody", "tfoot")), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Parts of a class, id or role that name what surrounds an article, those of an article's own
# heading, and first parts that turn a name into its opposite.
SURROUNDING = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|"
    r"notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|complementary|contentinfo|search")
HEADING = frozenset(("header", "masthead", "banner"))
OWN = frozenset("article content entry post story".split())
OPPOSITE = frozenset("has hide no not with without".split())
# Neighbours whose articles hold less than this share of text of their own are copies of each other.
OWN_SHARE = 0.1


# What is compared of a page: its lines' hashes, lengths, and whether an article element holds them.
PAGE = pa.struct([("hashes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("main", pa.list_(pa.bool_()))])


@lru_cache(maxsize=4096)
def surrounds(attributes: str) -> bool:
    """Whether an element's class, id or role says that it holds no part of an article."""
    for name in " ".join("".join(found) for found in NAMED.findall(attributes)).lower().replace("side-bar", "sidebar").split():
        parts = re.split("[-_]+", name)
        found = {part for part in parts if SURROUNDING.fullmatch(part)}
        if found and parts[0] not in OPPOSITE and not (found <= HEADING and OWN.intersection(parts)):
            return True
    return False


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's text blocks outside menus, adverts and the like, each with whether an article element holds it.

    Character references are decoded and white space becomes one space.
    """
    lines: list[tuple[str, bool]] = []
    words: list[str] = []
    inside = at = 0
    skip = ""
    # Elements opened within the skipped one, and how many there are of each.
    opened: list[str] = []
    count: Counter[str] = Counter()

    def end_block() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            lines.append((line, inside > 0))
        words.clear()

    for m in MARKUP.finditer(html):
        if not skip and m.start() > at:
            words.append(html[at : m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag, close = m["tag"].lower(), bool(m["close"])
        if skip:
            if close and count[tag]:
                while (last := opened.pop()) != tag:
                    count[last] -= 1
                count[tag] -= 1
                continue
            if close and tag == skip:
                skip = ""
                continue
            if skip not in ENDED_BY or (tag in INLINE if close else opened or tag not in ENDED_BY[skip]):
                if not close and tag not in EMPTY:
                    opened.append(tag)
                    count[tag] += 1
                continue
            skip = ""
        apart = not close and tag not in EMPTY and bool(m["more"]) and surrounds(m["more"])
        if tag in INLINE and not apart:
            continue
        if tag in SPACED and not apart:
            words.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if tag in ARTICLE:
            inside = max(0, inside + (-1 if close else 1))
        elif not close and tag not in ("html", "body") and (apart or tag in APART or tag == "header" and not inside):
            skip = tag
            opened.clear()
            count.clear()
    if not skip:
        words.append(html[at:])
    end_block()
    return lines


def shared_lines(mine: list[int], other: list[int]) -> list[tuple[int, int]]:
    """Positions in ``mine`` and in ``other`` of a longest common subsequence.

    The n-th occurrence of a line only meets the n-th one of the other page,
    so each line has one partner at most, and the longest increasing run of
    partners is found by bisection.
    """
    def numbered(lines: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    places = {line: i for i, line in enumerate(numbered(other))}
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int | None] = {}
    for i, line in enumerate(numbered(mine)):
        if (place := places.get(line)) is not None:
            k = bisect_left(ends, place)
            before[i] = last[k - 1] if k else None
            ends[k:k + 1], last[k:k + 1] = [place], [i]
    out, i = [], last[-1] if last else None
    partners = [places.get(line) for line in numbered(mine)]
    while i is not None:
        out.append((i, partners[i]))
        i = before[i]
    return out[::-1]


def own_share(sizes: list[int], main: list[bool], shared: set[int]) -> float:
    """The share of a page's article text, or of all its text if no element marks one, outside the ``shared`` lines."""
    body = [i for i, inside in enumerate(main) if inside] or range(len(sizes))
    return sum(sizes[i] for i in body if i not in shared) / max(1, sum(sizes[i] for i in body))


def frame_lines(page: dict, other: dict) -> list[int]:
    """Positions of the lines that belong to the frame around both pages' texts.

    These are the shared lines.  Where both articles are shared too, the
    pages are copies, and only what stands outside the articles is frame.
    """
    shared = shared_lines(page["hashes"], other["hashes"])
    own = (own_share(page["sizes"], page["main"], {i for i, _ in shared}), own_share(other["sizes"], other["main"], {j for _, j in shared}))
    if max(own) >= OWN_SHARE:
        return [i for i, _ in shared]
    return [i for i, _ in shared if any(page["main"]) and not page["main"][i]]


def with_neighbour(pages: DataFrame) -> DataFrame:
    """Rows of (row, host, path, page) plus ``near``, the page next to it by path.

    That is the page before it on the same host, or for the first page the
    one after it.  Pages are sorted over the whole cluster; the last row of each
    sorted part is also shown to the next part, so hosts of any size are
    spread and every neighbour is found.
    """
    ordered = materialize(pages.orderBy("host", "path", "row").withColumn("_at", F.monotonically_increasing_id()), "page-order")
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33)).withColumn("_guest", F.lit(0))
    # One row per sorted part.
    edge = ordered.groupBy("_part").agg(F.min_by(F.struct("host", "page", "_at"), "_at").alias("_first"),
                                        F.max_by(F.struct("host", "page", "_at"), "_at").alias("_last"))
    parts = Window.orderBy("_part")
    guests = (edge.select(F.lead("_part").over(parts).alias("_part"), F.col("_last").alias("_row"))
              .unionByName(edge.select(F.lag("_part").over(parts).alias("_part"), F.col("_first").alias("_row")))
              .where("_part IS NOT NULL").select("_part", "_row.*", F.lit(1).alias("_guest")))
    order = Window.partitionBy("_part").orderBy("_at")
    page = F.struct("host", "page")
    return (ordered.unionByName(guests, allowMissingColumns=True)
            .withColumn("_before", F.lag(page).over(order)).withColumn("_after", F.lead(page).over(order))
            .where("_guest = 0")
            .withColumn("near", F.when(F.col("_before.host") == F.col("host"), F.col("_before.page"))
                        .when(F.col("_after.host") == F.col("host"), F.col("_after.page")))
            .drop("_at", "_part", "_guest", "_before", "_after"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of each page, one line per block.

    Needs page_id, url and html.  Lines that a page shares, in order, with its
    neighbour by URL are its frame and go; of two copies, each keeps its article.
    NULL and empty pages have an empty text; a page without URL, or alone on
    its host, loses no lines by comparison.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [page_lines(h or "") for h in part["html"].to_pylist()]
                lines = [[line for line, _ in x] for x in found]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(lines, pa.list_(pa.string())),
                     pa.array([{"hashes": [xxhash.xxh3_64_intdigest(s) >> 1 for s in x], "sizes": [len(s) for s in x],
                                "main": [inside for _, inside in y]} for x, y in zip(lines, found, strict=True)], PAGE)],
                    ["page_id", "url", "lines", "page"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["page"].to_pylist(), batch["near"].to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([frame_lines(*r) for r in rows], pa.list_(pa.int32()))], ["row", "frame"])

    found = materialize(
        pages.select(F.col("page_id").cast("long"), "url", "html")
        .mapInArrow(parse, "page_id long, url string, lines array<string>, page struct<hashes: array<long>, sizes: array<int>, main: array<boolean>>")
        .withColumn("row", F.monotonically_increasing_id()), "page-lines")
    place = F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    narrow = found.select("row", F.lower(F.substring_index(place, "/", 1)).alias("host"), place.alias("path"), "page")
    frames = with_neighbour(narrow).where("near IS NOT NULL").select("row", "page", "near").mapInArrow(compare, "row long, frame array<int>")
    frames = materialize(frames.where(F.size("frame") > 0), "page-frames")
    kept = F.filter("lines", lambda x, i: ~F.coalesce(F.array_contains("frame", i), F.lit(False)))
    return found.join(bounded_broadcast(frames), "row", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
