"""Main text of web pages, from their markup and from what neighbouring pages share.

Elements that declare themselves menus, headers, footers, adverts, forms or comments are
left out. Every page is then paired with the nearest URL path of its host, and the lines of both
are aligned by a longest common subsequence: shared lines are part of the site's template.
Where a page marks its article, the rest of the page is left out too, and lines inside the article
stay although a neighbour has them; but a marked part that is nothing but template, such as a
promoted article on every page, is not the page's article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import add_running_total, ship_library, store, texts
from sluice.sources.tables import load_table

_LEFT_OUT = set("""head nav footer aside form script style noscript template iframe object svg canvas button select
    textarea menu dialog title audio video""".split())
_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar".split())
# Words in a class or id that mark an element as something other than the article.
_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo
    promoted promotion related replies reply respond share sharing sidebar signup skip social sponsor sponsored
    subscribe toolbar widget""".split())
_COMMENTS = set("comment comments disqus replies reply".split())
_BY_PART, _WHOLLY = 1, 2  # left out because of a part of a class or id name, or because of the element itself
_INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp small
    source span strike strong sub sup td th time tt u var wbr""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class _Reader(HTMLParser):
    """Collects a page's blocks of text as (zone, text): 2 in an article, 1 in the main part, 0 elsewhere."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # element, why it is left out (0: it is not), zone
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.zone = 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.zone, text))
            self.parts = []

    def close_open(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            if tag in ("br", "td", "th"):
                self.parts.append(" ")
        else:
            self.end_block()
            if tag == "body":
                self.open = []
            elif tag == "li":
                self.close_open("li", ("ul", "ol", "menu"))
            else:
                self.close_open("p", ("article", "main", "div", "section", "td", "li", "blockquote"))
        if tag in _VOID:
            return
        _, left_out, zone = self.open[-1] if self.open else ("", 0, 0)
        own = {name: (value or "").lower() for name, value in attrs} if attrs else {}
        whole = set(f"{own.get('class', '')} {own.get('id', '')}".split()) if own else set()
        parts = set(re.split(r"[^a-z]+", " ".join(whole))) if whole else whole
        marked = 0
        if tag == "article" or own.get("itemprop") == "articlebody" or tag == "main" or own.get("role") == "main":
            if left_out == _BY_PART:
                left_out = 0  # a wrapper called "with-sidebar" does not hide its article
            zone = 2 if tag == "article" or own.get("itemprop") == "articlebody" else max(zone, 1)
            marked = _WHOLLY if parts & _COMMENTS else 0
        elif tag not in ("html", "body"):
            if tag in _LEFT_OUT or whole & _NAMES or own.get("role") in _ROLES or (tag == "header" and zone < 2):
                marked = _WHOLLY
            elif zone < 2 and parts & _NAMES:  # in an article, "share-price" and "notice-period" are part of it
                marked = _BY_PART
        self.open.append((tag, max(left_out, marked, _WHOLLY if "hidden" in own else 0), zone))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.close_open(tag, () if tag not in _INLINE else ("article", "main", "div", "p", "li", "td"))

    def handle_data(self, data: str) -> None:
        _, left_out, zone = self.open[-1] if self.open else ("", 0, 0)
        if not left_out:
            if zone != self.zone:
                self.end_block()
                self.zone = zone
            self.parts.append(data)


def page_parts(html: str) -> list[list[str]]:
    """Blocks of text in articles, in the rest of the main part, and elsewhere; each in page order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return [[text for zone, text in reader.blocks if zone == wanted] for wanted in (2, 1, 0)]


def page_blocks(html: str) -> tuple[int, list[str]]:
    """The highest zone in which a page has text, and that zone's blocks in page order."""
    return next(((2 - i, part) for i, part in enumerate(page_parts(html)) if part), (0, []))


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of both lists.

    Each line of ``one`` updates a number whose bits stand for the lines of ``other``, so long pages stay fast.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << i
    everything = (1 << len(other)) - 1
    rows = [everything]  # a zero bit: the common subsequence grows by one at this line of ``other``
    for line in one:
        row, match = rows[-1], places.get(line, 0)
        rows.append(((row + (row & match)) | (row & ~match)) & everything)
    found, j = set(), len(other)
    for i in range(len(one), 0, -1):
        here, above = ((~row & ((1 << j) - 1)).bit_count() for row in (rows[i], rows[i - 1]))
        if here > above:  # without this line the subsequence is shorter
            found.add(i - 1)
            while j and (~rows[i] & ((1 << (j - 1)) - 1)).bit_count() == here:
                j -= 1
            j -= 1
    return found


def template_lines(pages: list[tuple[str, str, list]]) -> list[set[int]]:
    """Places of the lines that each page, given as (host, path, lines) in order of host and path, shares with the
    nearer of its neighbours on the same host."""

    def common(a: str, b: str) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    out = []
    for i, (host, path, lines) in enumerate(pages):
        near = [pages[j] for j in (i - 1, i + 1) if 0 <= j < len(pages) and pages[j][0] == host]
        out.append(shared_lines(lines, max(near, key=lambda page: common(path, page[1]))[2]) if near else set())
    return out


def main_lines(sizes: list[list[int]], template: set[int]) -> tuple[int, list[int]]:
    """Which part of a page is its main text, and the places of the lines to keep of it.

    ``sizes`` has the lengths of the lines of each part, as in :func:`page_parts`; ``template`` counts the lines of all parts
    in that order. A marked part is kept whole, unless it is all template and shorter than what the page has of its own in
    later parts. A page with nothing of its own, such as a copy, keeps its lines.
    """
    starts = [sum(map(len, sizes[:i])) for i in range(len(sizes))]
    own = [[at for at in range(len(part)) if start + at not in template] for start, part in zip(starts, sizes)]
    for i, part in enumerate(sizes[:-1]):
        later = sum(sizes[j][at] for j in range(i + 1, len(sizes)) for at in own[j])
        if part and (own[i] or sum(part) >= later):
            return i, list(range(len(part)))
    return len(sizes) - 1, own[-1] or list(range(len(sizes[-1])))


def _parts_of(html: Column) -> Column:

    def read(batch: pa.Array) -> pa.Array:
        return pa.array([page_parts(page) for page in texts(batch)], pa.list_(pa.list_(pa.string())))

    return F.arrow_udf(read, "array<array<string>>").asNondeterministic()(html)


def _compare_neighbours(pages: DataFrame, group: int = 1000) -> DataFrame:
    """``_row``, ``_part`` and ``_keep`` of the pages whose main text is not simply the first part that has any.

    ``pages`` has a hash and the length of every line, so no text is moved. They are compared in the order of host and path.
    Runs of ``group`` pages are compared in one task, with one page more at each end, so a large host is no larger task.
    """
    address = F.coalesce(F.col("_url"), F.lit(""))
    ordered = store(pages.select("_row", "_hashes", "_sizes",
                                 F.regexp_extract(address, r"^(?:[a-zA-Z]+://)?(?:www\.)?([^/?#]*)", 1).alias("_host"),
                                 F.regexp_extract(address, r"^(?:[a-zA-Z]+://)?[^/?#]*([^?#]*)", 1).alias("_path"))
                    .sort("_host", "_path").withColumn("_at", F.monotonically_increasing_id()), "pages")
    ranked = add_running_total(ordered.withColumn("_one", F.lit(1)), "_one", "_rank", "_at").drop("_one", "_at")
    home, place = F.floor(F.col("_rank") / group), F.col("_rank") % group
    visits = (F.when(place == 0, F.array(home, home - 1)).when(place == group - 1, F.array(home, home + 1))
              .otherwise(F.array(home)))
    runs = ranked.withColumn("_home", home).withColumn("_run", F.explode(visits))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.sort_by("_rank").to_pylist()
        template = template_lines([(row["_host"], row["_path"], row["_hashes"]) for row in rows])
        found = []
        for row, shared in zip(rows, template):
            if row["_home"] == row["_run"]:
                part, keep = main_lines(row["_sizes"], shared)
                if any(row["_sizes"][:part]) or len(keep) < len(row["_sizes"][part]):
                    found.append((row["_row"], part, keep))
        row, part, keep = zip(*found) if found else ((), (), ())
        return pa.table({"_row": pa.array(row, pa.int64()), "_part": pa.array(part, pa.int32()),
                         "_keep": pa.array(keep, pa.list_(pa.int32()))})

    return runs.groupBy("_run").applyInArrow(compare, "_row long, _part int, _keep array<int>")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text: blocks in page order, joined by an empty line.

    A null or empty page has an empty text; a null URL counts as a host of its own. Repeated rows are kept. An input column
    called ``text`` is replaced. All pages with text are compared with their neighbours.
    """
    ship_library(pages.sparkSession)
    rest = [name for name in pages.columns if name not in (html, "text")]
    read = store(pages.select(F.struct(*rest).alias("_own"), F.col(url).alias("_url"), _parts_of(F.col(html)).alias("_parts"))
                 .withColumns({"_row": F.monotonically_increasing_id(),
                               "_hashes": F.transform(F.flatten("_parts"), lambda line: F.xxhash64(line)),
                               "_sizes": F.transform("_parts", lambda part: F.transform(part, lambda line: F.length(line)))}),
                 "page-blocks")
    # Stored, so that few such pages are sent to the texts and not the texts to them.
    other = store(_compare_neighbours(read.where("size(_hashes) > 0")), "page-templates")
    marked = F.coalesce(F.try_element_at(F.filter("_parts", lambda part: F.size(part) > 0), F.lit(1)), F.array().cast("array<string>"))
    kept = F.transform("_keep", lambda at: F.col("_parts")[F.col("_part")][at])
    return read.join(other, "_row", "left").select(
        "_own.*", F.array_join(F.when(F.col("_part").isNull(), marked).otherwise(kept), "\n\n").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
