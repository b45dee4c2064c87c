"""Main text of web pages, by the ratio of text to tags.

A parser turns a page into blocks, its lines: text between block-level tags,
with the number of tags seen on the way. Text is dense in an article and thin among links
and widgets. The ratios are smoothed with a Gaussian, so that a short
paragraph counts with its neighbours, and a threshold parts content from the
rest. The region around content is kept whole. Elements that say themselves
that they are furniture (menus, adverts, forms, comments) never count. An article
inside a form or an oddly named wrapper does, unless it is a teaser, a comment or not shown.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_REGIONS = frozenset("article main section div body td".split())
_BLOCKS = _REGIONS | frozenset(
    "address blockquote center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li ol p pre summary table tbody "
    "tfoot th thead tr ul".split())
_INLINE = frozenset("a b button em i iframe img noscript object script select small span strong style svg template textarea".split())
_WHOLE = frozenset("html body article main".split())
_FURNITURE = frozenset(
    "aside button dialog fieldset footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "login masthead menu nav navbar navigation newsletter notice pagination popup promo related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comment-respond comment-section comments-area "
    "comments-section cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets main-menu main-nav main-navigation "
    "nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation related-articles related-posts share-buttons "
    "sidebar-widget site-footer site-nav site-navigation social-links social-share top-bar top-nav widget-area".split())
#: Furniture in which even an article is no main text.
_SEALED = frozenset("aside button footer head iframe nav noscript object script select style svg template textarea title".split())
_SEALED_NAMES = frozenset(
    "ad ads advert advertisement comment comments comment-list comment-section comments-area comments-section footer nav navigation "
    "page-footer related related-articles related-posts site-footer sponsored".split())
_HEADER_NAMES = frozenset("header page-header site-header".split())
#: Blocks on each side that a block's ratio is smoothed with, in standard deviations of the Gaussian and in all.
_SIGMA, _WIDTH = 1.0, 3


class _Blocks(HTMLParser):
    """Collects (text, tags, region) for each block of a page outside its furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # element, region, inside furniture, sealed
        self._articles = 0
        self._regions = 0
        self._tags = 0
        self._text: list[str] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, self._tags, self._open[-1][1]))
        self._tags, self._text = 0, []

    def _close(self, depth: int) -> None:
        self._articles -= sum(tag in ("article", "main") for tag, *_ in self._open[depth:])
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().replace("_", "-").split()
        header = tag == "header" or not _HEADER_NAMES.isdisjoint(names)
        furniture = tag not in _WHOLE and (
            tag in _FURNITURE or not _FURNITURE_NAMES.isdisjoint(names) or header and not self._articles)
        if tag in _BLOCKS or furniture and tag not in _INLINE or header:
            self._end_block()
            if self._open[-1][0] == "p":
                self._close(-1)
        self._tags += 1
        if tag in _VOID or not (tag in _BLOCKS or furniture):
            return
        _, region, inside, sealed = self._open[-1]
        inside = inside and (sealed or tag not in ("article", "main"))
        sealed = sealed or furniture and (tag in _SEALED or not _SEALED_NAMES.isdisjoint(names))
        if tag in ("article", "main") or tag in _REGIONS and not self._articles:
            self._regions += 1
            region = self._regions
        self._articles += tag in ("article", "main")
        self._open.append((tag, region, inside or furniture, sealed))

    def handle_endtag(self, tag: str) -> None:
        depth = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
        if tag not in _INLINE and (tag in _BLOCKS or depth):
            self._end_block()
        self._tags += 1
        if depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def main_text(html: str | None) -> str:
    """The page's content blocks in order, parted by a blank line; empty if it has none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    if not blocks:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in blocks])
    kernel = np.exp(-0.5 * (np.arange(-_WIDTH, _WIDTH + 1) / _SIGMA) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[_WIDTH:-_WIDTH]
    dense = smooth >= min(smooth.std(), smooth.max())
    regions = {region for (_, _, region), is_dense in zip(blocks, dense, strict=True) if is_dense}
    return "\n\n".join(text for text, _, region in blocks if region in regions)


def extract_text(html: Column) -> Column:
    """Main text of each page of a column; a null or empty page has an empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
