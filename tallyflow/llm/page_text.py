"""Main text of web pages, without what belongs to the site.

Elements that say what they are (menus, footers, forms, adverts, comments) go
by their markup.  What is left of a site's template gives itself away by
recurring: the element subtrees of all pages are hashed, counted per host, and
cut where many different pages of the host have them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import text_slices
from tallyflow.session import new_run_dir
from tallyflow.sources.tables import read_table

# A subtree belongs to the template if so many different pages of its host, and so large a share of them, have it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.3

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = set("p li h1 h2 h3 h4 h5 h6 blockquote pre td th dt dd figcaption caption tr".split())
CONTAINERS = set("address article aside body center details div dl fieldset figure footer form header hgroup html main menu "
                 "nav ol section summary table tbody tfoot thead ul".split())
BLOCKS = PARAGRAPHS | CONTAINERS | {"hr"}
# Elements, roles and words of class names or ids that never hold an article's text.
DROPPED_TAGS = set("aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg "
                   "template textarea video".split())
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
DROPPED_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies disclaimer disqus footer login menu modal nav navbar navigation newsletter notice notices notification "
                    "pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored "
                    "subscribe toolbar widget".split())
# These close an open element of the same family, up to the element that holds the family.
FAMILIES = [({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"table", "tr"}), ({"tr"}, {"table"})]


class PageParser(HTMLParser):
    """Collects a page's text blocks and the subtrees that enclose them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, whether their text is dropped, the kind of article element around, first block.
        self.open: list[tuple[str, bool, str, int]] = [("", False, "", 0)]
        self.open_tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.subtrees: list[tuple[str, int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.close_element({"p"}, {"table", "button"})
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        for family, holders in FAMILIES:
            if tag in family:
                self.close_element(family, holders)
        _, dropped, article, _ = self.open[-1]
        dropped = dropped or self.is_dropped(tag, dict(attrs), article)
        if not dropped and (tag == "article" or tag == "main" and not article):
            article = tag
        self.open.append((tag, dropped, article, len(self.blocks)))
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.close_element({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)

    def is_dropped(self, tag: str, attrs: dict[str, str | None], article: str) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag in DROPPED_TAGS or tag == "header" and not article:
            return True
        if not attrs:
            return False
        style = (attrs.get("style") or "").replace(" ", "").lower()
        names = set(re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{attrs.get('class')} {attrs.get('id')}").lower()))
        return (attrs.get("role") in DROPPED_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style
                or not names.isdisjoint(DROPPED_NAMES) or not article and "header" in names)

    def close_element(self, tags: set[str], holders: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless a holder stands between."""
        # Damaged pages nest deeply, so open elements are only searched for what is there.
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                if any(element[0] in BLOCKS for element in self.open[i:]):
                    self.end_block()
                for tag, dropped, _, first in self.open[i:]:
                    self.open_tags[tag] -= 1
                    if tag in BLOCKS and not dropped and first < len(self.blocks):
                        self.subtrees.append((tag, first, len(self.blocks)))
                del self.open[i:]
                return
            if self.open[i][0] in holders:
                return

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text.clear()
            if text:
                self.blocks.append((text, self.open[-1][2]))

    def result(self) -> list[tuple[str, list[int]]]:
        """The blocks of the article, else of the main element, else of the page, each with the hashes of subtrees around it."""
        self.end_block()
        self.close_element({self.open[1][0]} if len(self.open) > 1 else set(), set())
        kinds = {kind for _, kind in self.blocks}
        kind = next((k for k in ("article", "main") if k in kinds), "")
        size = sum(len(text) for text, k in self.blocks if k == kind)
        lengths = [0, *accumulate(len(text) for text, _ in self.blocks)]
        within: list[list[int]] = [[] for _ in self.blocks]
        for tag, first, end in self.subtrees:
            # Paragraphs of a marked article are its own even where other pages quote them, and so is the bulk of any page.
            if tag in ("article", "main", "body", "html") or kind and tag in PARAGRAPHS or 2 * (lengths[end] - lengths[first]) > size:
                continue
            name = xxhash.xxh64_intdigest("\x1f".join([tag, *(t for t, _ in self.blocks[first:end])])) - (1 << 63)
            for i in range(first, end):
                within[i].append(name)
        return [(text, w) for (text, k), w in zip(self.blocks, within) if k == kind]


def page_blocks(html: str) -> list[tuple[str, list[int]]]:
    """Text blocks of a page in order, each with the hashes of the subtrees that enclose it."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    return parser.result()


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page: the id, the url and ``text``, one line per block.

    White space within a block is one space.  A page without html has an empty
    text.  Pages whose url has no host count as one site.  Ids must be unique.
    The parsed blocks are written to the shared checkpoint folder, so that
    counting templates doesn't parse every page again.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    folder = new_run_dir(pages.sparkSession, "pages")
    (rows.mapInArrow(_parse, f"id {kind}, url string, blocks array<struct<text:string,within:array<bigint>>>")
     .write.parquet(folder))
    parsed = pages.sparkSession.read.parquet(folder)
    enclosed = F.exists("blocks", lambda b: F.size(b["within"]) > 0)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    # Copies of a page say nothing about the template, so they count once.
    different = (parsed.select(host.alias("host"), F.xxhash64("blocks.text").alias("page"), "id",
                               F.array_distinct(F.flatten("blocks.within")).alias("subtrees")))
    counted = different.groupBy("host", "page").agg(F.min_by("subtrees", "id").alias("subtrees"))
    sites = counted.groupBy("host").agg(F.count("*").alias("pages"))
    template = (counted.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("seen"))
                .filter(F.col("seen") >= TEMPLATE_PAGES).join(sites, "host").filter(F.col("seen") >= TEMPLATE_SHARE * F.col("pages"))
                .select("host", "subtree"))
    cut = (different.select("id", "host", F.explode("subtrees").alias("subtree")).join(template, ["host", "subtree"])
           .groupBy("id").agg(F.collect_list("subtree").alias("cut")))
    joined = parsed.filter(enclosed).join(cut, "id", "left")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["within"], F.col("cut")), F.lit(False)))
    text = lambda blocks: F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")
    out = (parsed.filter(~enclosed).select("id", "url", text(F.col("blocks")).alias("text"))
           .union(joined.select("id", "url", text(left).alias("text"))))
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))])
    for rows, _, _ in text_slices(batches, "html"):
        blocks = [[{"text": t, "within": w} for t, w in page_blocks(html or "")] for html in rows.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(blocks, pa.list_(block))], ["id", "url", "blocks"])


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_texts(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
