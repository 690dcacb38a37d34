"""Main text of web pages, without what a site repeats on its pages.

Each element is hashed with all it holds. Spark counts on how many pages of a
host a hash occurs; subtrees found on many of them, and on a fair share of all,
are the site's template and are deleted. Copies of a page count as one, so a
text published at several addresses is no template. Elements whose kind or name
says that they are no text (menus, adverts, forms) go in any case, since small
sites repeat too little to tell. If a page marks its article, only the article
counts; what many different articles of a host repeat is template as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeform.llm.storage import stored
from lakeform.llm.url_filter import host

#: A subtree on this many different pages of a host belongs to its template,
TEMPLATE_PAGES = 10
#: if these are at least this share of the host's pages.
TEMPLATE_SHARE = 0.2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
ARTICLE = {"article", "main"}
#: Elements that never hold article text.
DROPPED = set("aside button canvas dialog footer form head header iframe input nav noscript object script select style svg template textarea title".split())
#: Whole names in an element's class, id or role that say the same; longer names, such as entry-header, say nothing.
DROPPED_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related "
    "replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
_CLOSES = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_SCOPE = {"p": {"table", "td", "article", "main", "nav", "footer", "header", "aside", "div", "section"}, "li": {"ul", "ol"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}


class _Part:
    """A page or an article, without the articles inside it."""

    __slots__ = ("article", "edition", "filled", "subtrees")

    def __init__(self, article: bool):
        self.article, self.edition, self.filled = article, 0, False
        self.subtrees: set[int] = set()


class _Element:
    __slots__ = ("tag", "dropped", "part", "digest", "blocks_from")

    def __init__(self, tag: str, dropped: bool, part: _Part, blocks_from: int):
        self.tag, self.dropped, self.part, self.blocks_from = tag, dropped, part, blocks_from
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)

    def name(self) -> int:
        return int.from_bytes(self.digest.digest(), "little", signed=True)


class PageParser(HTMLParser):
    """Collects a page's text blocks, each with its part of the page and the hashes of the subtrees around it in that part.

    Dropped elements are left out of the hashes, so parts with the same hash
    (``edition``) hold the same subtrees.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts = [_Part(False)]
        self.stack: list[_Element] = [_Element("", False, self.parts[0], 0)]
        self.blocks: list[tuple[str, _Part, list[int]]] = []
        self.text: list[str] = []

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            part = self.stack[-1].part
            part.filled = True
            self.blocks.append((text, part, []))

    def _close(self) -> None:
        top = self.stack[-1]
        if top.tag in BLOCKS:
            self._flush()
        self.stack.pop()
        if top.dropped:
            return
        self.stack[-1].digest.update(top.digest.digest())
        if top.part is not self.stack[-1].part:
            top.part.edition = top.name()
        elif top.tag not in ("html", "body"):
            # The last bit tells articles from what is around them: each has a template of its own.
            name = top.name() & ~1 | top.part.article
            for _, part, around in self.blocks[top.blocks_from :]:
                if part is top.part:
                    around.append(name)
                    part.subtrees.add(name)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for k in range(len(self.stack) - 1, 0, -1):
            old = self.stack[k].tag
            if tag in _CLOSES.get(old, ()):
                while len(self.stack) > k:
                    self._close()
                break
            if tag in _CLOSES and old in _SCOPE.get(tag, ()) or old in _SCOPE["p"]:
                break
        if tag in BLOCKS:
            self._flush()
        if tag in VOID:
            return
        above = self.stack[-1]
        named = {name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()}
        dropped = above.dropped or tag in DROPPED or (tag not in ARTICLE and tag not in ("html", "body") and bool(named & DROPPED_NAMES))
        if tag in ARTICLE and not dropped:
            self.parts.append(_Part(True))
        self.stack.append(_Element(tag, dropped, self.parts[-1] if tag in ARTICLE and not dropped else above.part, len(self.blocks)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.stack[1:]):
            while self.stack[-1].tag != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if not top.dropped:
            top.digest.update(data.encode("utf-8", "replace"))
            self.text.append(data)

    def finish(self) -> None:
        self.close()
        while len(self.stack) > 1:
            self._close()
        self._flush()
        self.parts[0].edition = self.stack[0].name()


def parse(html: str) -> tuple[list[tuple[str, list[int]]], list[_Part]]:
    """The blocks that may be main text, each with its subtrees, and the parts of the page that hold text of their own."""
    page = PageParser()
    page.feed(html)
    page.finish()
    marked = any(part.article for _, part, _ in page.blocks)
    return [(text, around) for text, part, around in page.blocks if part.article or not marked], [p for p in page.parts if p.filled]


_PARSED = "k1 long, k2 long, host string, blocks array<struct<text:string,around:array<long>>>, parts array<struct<article:boolean,edition:long,subtrees:array<long>>>"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("text", pa.string()), ("around", pa.list_(pa.int64()))]))
    part_kind = pa.list_(pa.struct([("article", pa.bool_()), ("edition", pa.int64()), ("subtrees", pa.list_(pa.int64()))]))
    for batch in batches:
        for lo in range(0, len(batch), 256):
            part = batch.slice(lo, 256)
            pages = [parse(h or "") for h in part.column("html").to_pylist()]
            blocks = pa.array([[{"text": t, "around": a} for t, a in blocks] for blocks, _ in pages], kind)
            parts = pa.array([[{"article": p.article, "edition": p.edition, "subtrees": sorted(p.subtrees)} for p in found] for _, found in pages], part_kind)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in part.schema.names if c != "html"), blocks, parts],
                [*(c for c in part.schema.names if c != "html"), "blocks", "parts"],
            )


def _template(outline: DataFrame, least: int, share: float) -> DataFrame:
    """(host, subtree): what many of a host's different pages repeat, or many of its articles."""
    parts = outline.select("host", F.explode("parts").alias("part")).select("host", "part.*")
    different = parts.groupBy("host", "article", "edition").agg(F.first("subtrees").alias("subtrees"))
    different = stored(different.select("host", "article", "subtrees"), "parts")
    found = different.select("host", "article", F.explode("subtrees").alias("subtree")).groupBy("host", "article", "subtree").agg(F.count(F.lit(1)).alias("n"))
    sizes = different.groupBy("host", "article").agg(F.count(F.lit(1)).alias("of"))
    return found.where(F.col("n") >= least).join(sizes, ["host", "article"]).where(F.col("n") >= share * F.col("of")).select("host", "subtree")


def extract_text(
    pages: DataFrame, template_pages: int = TEMPLATE_PAGES, url_col: str = "url", html_col: str = "html", template_share: float = TEMPLATE_SHARE
) -> DataFrame:
    """``pages`` without ``html_col``, with the main text as ``text``; a column of that name is replaced.

    Blocks are joined by one line feed in page order, white space inside a
    block is one space, and character references are decoded. NULL and empty
    pages have an empty text. Pages without a host share one template count.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    keyed = pages.select(
        *[F.col(c).alias(f"c{k}") for k, c in enumerate(kept)],
        F.xxhash64(url_col, html_col).alias("k1"), F.xxhash64(F.lit(1), url_col, html_col).alias("k2"),
        host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"),
    )
    own = ", ".join(f"c{k} {t.dataType.simpleString()}" for k, t in enumerate(pages.select(*kept).schema))
    schema = f"{own}, {_PARSED}" if own else _PARSED
    # Pages are parsed once for the hashes, which are few, and once more for the texts, so no text is stored in between.
    outline = stored(
        keyed.select("k1", "k2", "host", "html").mapInArrow(_parsed, _PARSED)
        .select("k1", "k2", "host", "parts"),
        "outline",
    )
    # Stored, so that its size is known: it is small and then needs no shuffle of the subtrees.
    template = stored(_template(outline, template_pages, template_share), "template")
    around = outline.select("k1", "k2", "host", F.explode(F.flatten("parts.subtrees")).alias("subtree"))
    hits = around.join(template, ["host", "subtree"]).groupBy("k1", "k2").agg(F.collect_set("subtree").alias("gone"))
    parsed = keyed.mapInArrow(_parsed, schema)
    left = F.filter("blocks", lambda b: ~F.arrays_overlap(b["around"], F.coalesce("gone", F.array().cast("array<bigint>"))))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n")
    return parsed.join(hits, ["k1", "k2"], "left").select(*[F.col(f"c{k}").alias(c) for k, c in enumerate(kept)], text.alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
