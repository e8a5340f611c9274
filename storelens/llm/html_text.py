"""Extracting the main text of web pages.

A page is cut into blocks of text.  Where its markup says what a block is (an
article, a menu, a footer, an advert), that decides.  Blocks that the markup leaves
open are compared over all pages of their host, by a suffix array of their words.
What a good share of the host's different pages repeats is boilerplate and is
removed; what occurs on a few pages alone is kept, as are the texts of pages that
were fetched twice.

Stretches of ``run`` words settle the matter for longer ones too, which are covered
by their parts.  A task has the suffix array of some pages at a time and counts each
stretch once with its number of pages; these counts are then added up per host.
So no task needs all pages of a host.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shared import columns_of, sent_if_small, slices, stored
from storelens.llm.suffixes import pages_per_stretch
from storelens.sources.catalog import read_table

#: Elements whose text is no part of the page's content.
HIDDEN = frozenset("head script style template noscript iframe object svg math canvas audio video".split())
#: Elements around the content: menus, page headers and footers, sidebars, forms.
CHROME = frozenset("nav header footer aside form button select textarea dialog menu".split())
#: Words in a class, id or role that mark such parts where the element doesn't.
CHROME_WORDS = frozenset((
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter "
    "subscribe alert menu nav navbar navigation breadcrumb breadcrumbs sidebar header footer masthead comment comments "
    "disqus related share sharing social login signup search pagination complementary contentinfo").split())
#: Words that say no more than where such a part is, or what kind of box.
BOX_WORDS = frozenset((
    "area bar block bottom box button buttons col column container content form inner item items left link links list main outer "
    "page panel post posts right section site slot top unit widget wrap wrapper").split())
CONTENT = frozenset(("article", "main"))
#: First words of classes that name the subject of an article, or what stands beside an element.
SUBJECT_WORDS = frozenset("category cat tag topic subject series has with no".split())
#: What shows that a part called comments has those of readers: who wrote them, when, and how to answer.
READER_ELEMENTS = frozenset("time form textarea cite address".split())
READER_WORDS = frozenset("author avatar byline comment commenter date reply respond user username vcard".split())
#: Elements whose ids are usually made from the titles of the text.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Elements that end a line of text before and after them.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th "
    "thead title tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An end of one of these is implied by the start of another of the same line.
IMPLIED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
WORD = re.compile(r"[a-z]+")


def names_chrome(name: str, in_content: bool) -> bool:
    """Whether a class, id or role such as ``site-footer`` or ``ad_3`` names a part around the content.

    Names like ``with-sidebar`` describe an element by what is beside it, and those like
    ``category-cookies`` by its subject.  A header inside an article has its title, unless it is the site's.
    """
    words = WORD.findall(name)
    if not words or words[0] in SUBJECT_WORDS or (in_content and "header" in words and "site" not in words):
        return False
    return bool({words[0], words[-1]} & CHROME_WORDS)


def names_only_chrome(name: str, in_content: bool) -> bool:
    """Whether the whole of an id says so, as ``related-posts`` does and ``related-work`` doesn't: ids can come from titles."""
    words = set(WORD.findall(name))
    return bool(words & CHROME_WORDS) and words <= CHROME_WORDS | BOX_WORDS and not (in_content and "header" in words)


def may_name_comments(name: str) -> bool:
    words = set(WORD.findall(name))
    return bool(words & {"comment", "comments"}) and words <= BOX_WORDS | {"comment", "comments"}


class Blocks(HTMLParser):
    """The text blocks of a page in order: ``found`` has pairs of a place and a text.

    The place is ``content`` inside an article or main element, ``open`` where the markup
    doesn't tell.  Blocks of other places are left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str]] = []
        self._open: list[tuple[str, str]] = [("", "open")]
        self._text: list[str] = []
        # Parts whose id may be that of the readers' comments: depth, blocks before them, signs of readers so far.
        self._unsure: list[list[int]] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._leave(1)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text = []
        if text and self._open[-1][1] in ("content", "open"):
            self.found.append((self._open[-1][1], text))

    def _leave(self, depth: int) -> None:
        """Close all elements from a depth on; comments of readers are taken back."""
        del self._open[depth:]
        while self._unsure and self._unsure[-1][0] >= depth:
            _, n_before, signs = self._unsure.pop()
            if signs > 1:
                del self.found[n_before:]

    def _place(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        place = self._open[-1][1]
        names = [(key, name) for key, value in attributes if key in ("class", "id", "role") for name in (value or "").lower().split()]
        if self._unsure:
            self._unsure[-1][2] += tag in READER_ELEMENTS or any(not READER_WORDS.isdisjoint(WORD.findall(name)) for _, name in names)
        if place == "none" or tag in HIDDEN or any(key == "hidden" for key, _ in attributes):
            return "none"
        if tag in CHROME and not (tag == "header" and place == "content"):
            return "none"
        if tag not in ("html", "body"):
            in_content = place == "content" or tag in CONTENT
            is_titled = tag in TITLED or ("class", "section") in names
            if any((names_only_chrome if key == "id" else names_chrome)(name, in_content)
                   for key, name in names if not (key == "id" and is_titled)):
                return "none"
            if is_titled and any(key == "id" and may_name_comments(name) for key, name in names):
                self._unsure.append([len(self._open), len(self.found), 0])
        return "content" if tag in CONTENT else place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS or tag in HIDDEN:
            self._end_block()
        if tag in VOID:
            return
        for i in range(len(self._open) - 1, 0, -1):
            name = self._open[i][0]
            if tag in IMPLIED.get(name, ()):
                self._leave(i)
                break
            if name in BLOCKS:
                break
        self._open.append((tag, self._place(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in HIDDEN:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._leave(i)
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] != "none":
            self._text.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks that can be main text: those of its articles if the page has any, else those left open."""
    found = Blocks(html).found
    return [b for b in found if b[0] == "content"] or found


def _hashed_runs(run: int):
    """Per block, a hash of each stretch of ``run`` of its words on this host, or of all its words if there are fewer."""
    return F.transform(F.transform("blocks", lambda block: F.split(block, " ")), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - run + 1, F.lit(1))), lambda i: F.xxhash64("host", F.slice(words, i, run))))


def common_runs(pages: DataFrame, run: int, share: float) -> DataFrame:
    """Hashes of the stretches on at least ``share`` of their host's different pages, and on three: ``start``.

    ``pages`` has ``page_key``, ``host``, ``url``, ``blocks``, ``stream`` (a hash of all words) and ``starts``.  Pages are
    different if neither their url nor their stream is the same: a page fetched again, or under a second path,
    doesn't show what the host repeats.
    """
    of_url = pages.groupBy("host", "url").agg(F.min(F.struct("stream", "page_key")).alias("page"))
    different = stored(of_url.groupBy("host", "page.stream").agg(F.min("page.page_key").alias("page_key")), "different-pages")
    hosts = stored(different.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).where("n_pages >= 3"), "hosts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            starts, n, page = pages_per_stretch(*batch.columns[1:], run)
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array(n, pa.int64()), batch.column(0).take(pa.array(page))],
                                             names=["start", "n", "n_pages"])

    # Words of different hosts have different numbers, so one array can hold several small hosts, and a large host takes many.
    words = F.transform("blocks", lambda block: F.transform(F.split(block, " "), lambda word: F.xxhash64("host", word)))
    counts = (pages.join(different.select("page_key"), "page_key", "left_semi").join(sent_if_small(hosts), "host")
              .repartitionByRange("host", "page_key").sortWithinPartitions("host").select("n_pages", words.alias("words"), "starts")
              .mapInArrow(counted, "start long, n long, n_pages long").groupBy("start", "n_pages").agg(F.sum("n").alias("n")))
    return stored(counts.where((F.col("n") >= 3) & (F.col("n") >= F.col("n_pages") * share)).select("start"), "common-runs")


def repeated_blocks(pages: DataFrame, run: int, share: float) -> DataFrame:
    """The blocks of which more than half lies in stretches that their host repeats: ``page_key``, ``repeated`` (numbers from 0)."""
    starts = (pages.select("page_key", F.posexplode("starts").alias("block", "starts"))
              .select("page_key", "block", F.size("starts").alias("n_starts"), F.posexplode("starts").alias("at", "start")))
    found = starts.join(sent_if_small(common_runs(pages, run, share)), "start", "left_semi").groupBy("page_key", "block", "n_starts").agg(
        F.array_sort(F.collect_set("at")).alias("found"))
    # Stretches can overlap.  A block of fewer words counts as one stretch, found or not.
    covered = F.aggregate(F.transform("found", lambda at, i: F.when(i == 0, run).otherwise(
        F.least(F.lit(run), at - F.get("found", i - 1)))), F.lit(0), lambda total, n: total + n)
    return found.where(covered * 2 > F.col("n_starts") + run - 1).groupBy("page_key").agg(F.collect_set("block").alias("repeated"))


def extract_text(pages: DataFrame, run: int = 12, share: float = 0.5) -> DataFrame:
    """The main text of each page (``page_id``, ``url``, ``html``): these ids and urls with ``text`` and ``n_chars``.

    Blocks are joined by line ends; white space inside a block becomes one blank.  A null
    or empty page has an empty text.  Repeated rows and null ids give a row each.  An open
    block is dropped if more than half of its words lie in stretches of ``run`` words, or of
    the whole block if that is shorter, which at least ``share`` of the host's different pages
    with open blocks have, and three at least.  A page whose url names no host keeps all of them.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, urls, htmls = columns_of(batch)
            found = [page_blocks(html or "") for html in htmls]
            texts = [[text for _, text in blocks] for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.list_(pa.string())),
                 pa.array([any(place == "open" for place, _ in blocks) for blocks in found])],
                names=["page_id", "url", "blocks", "is_open"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]+)", 1))
    blocks = stored(pages.select("page_id", "url", "html").mapInArrow(
        parsed, "page_id long, url string, blocks array<string>, is_open boolean").withColumn("host", host), "page-blocks")
    is_compared = F.col("is_open") & (F.col("host") != "")
    settled = blocks.where(~is_compared).select("page_id", "url", F.array_join("blocks", "\n").alias("text"))
    undecided = stored(blocks.where(is_compared).select(
        F.expr("uuid()").alias("page_key"), "page_id", "url", "host", "blocks",
        F.xxhash64(F.array_join("blocks", " ")).alias("stream"), _hashed_runs(run).alias("starts")), "open-blocks")
    repeated = F.coalesce("repeated", F.expr("cast(array() as array<int>)"))
    decided = undecided.join(repeated_blocks(undecided, run, share), "page_key", "left").select(
        "page_id", "url", F.array_join(F.filter("blocks", lambda _, i: ~F.array_contains(repeated, i)), "\n").alias("text"))
    return settled.unionByName(decided).withColumn("n_chars", F.length("text").cast("long"))


def extract_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
