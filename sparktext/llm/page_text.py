"""Main text of web pages by tag-path ratios.

Each block of text has a path of block-level tags from the root. Blocks on
the same path play the same part in the page, so the text length and the
punctuation are summed per path and divided by its number of blocks. The two
ratios are fused into one score per path, smoothed along the page, and paths
with a high score are content. The page's article is the innermost element
that holds all content; headings, lists and short blocks inside it belong to
it. An ``article`` element is never cut. Where only the page's body holds all
content, the article is the element with almost all of it, and content
outside stays too.
Elements whose tag, role or class says that they are something else (menus,
headers, footers, sidebars, notices, adverts, forms, comments) never count.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm.workers import prepare_workers
from sparktext.sources.tables import table_path

# Elements whose content is never shown as text of the page.
_RAW = r"script|style|noscript|template|textarea|svg|iframe|title|select"
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    rf"|<({_RAW})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|([^<]++|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.I)

# Elements without content, and inline elements, which do not start a block.
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var nobr ruby rb rt rp".split())
# An opening tag on the left closes an open element on the right.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "tbody": {"tr", "td", "th", "thead"}, "body": {"head"}}
_SCOPES = {"ul", "ol", "dl", "table"}
# Elements, roles and words of class names that mark what is not the article.
_OTHER_TAGS = frozenset("head nav header footer aside form button dialog menu object".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_OTHER_WORDS = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
                         "navigation breadcrumb breadcrumbs header masthead footer sidebar aside widget notice notices cookie cookies "
                         "consent gdpr alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
                         "related recommended comment comments commentlist respond disqus reply replies pagination pager skip".split())
_NOT_OTHER = frozenset("has with no without".split())  # "has-sidebar" names the page beside a sidebar
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")


def _is_other(tag: str, attributes: str) -> bool:
    if tag in _OTHER_TAGS:
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "role" and value.lower() in _OTHER_ROLES:
            return True
        for part in value.split() if name in ("class", "id") else ():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", part).lower())
            if not _NOT_OTHER & set(words) and _OTHER_WORDS & set(words):
                return True
    return False


def _blocks(page: str) -> list[tuple[tuple[int, ...], str, str]]:
    """Blocks in page order: elements that hold them, tag path, and text."""
    stack: list[tuple[str, int, bool]] = []
    blocks, text, made = [], [], 0

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined and not (stack and stack[-1][2]):
            blocks.append((tuple(e[1] for e in stack), ">".join(e[0] for e in stack), joined))

    for part in _PART.finditer(page):
        raw, closing, tag, attributes, run = part.groups()
        if run is not None:
            text.append(run)
            continue
        tag = (tag or "").lower()
        if not tag or tag in _VOID or tag in _INLINE:
            if tag in ("br", "hr", "wbr"):
                text.append(" ")
            continue
        end_block()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()  # a paragraph ends where the next block starts
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in _CLOSES.get(tag, ()):
                del stack[k:]
            elif stack[k][0] in _SCOPES:
                break
        made += 1
        stack.append((tag, made, bool(stack and stack[-1][2]) or _is_other(tag, attributes)))
    end_block()
    return blocks


def _content_paths(blocks: list[tuple[tuple[int, ...], str, str]]) -> set[str]:
    """Paths whose smoothed, fused ratios of text and punctuation are high for this page."""
    length, marks, number = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, path, text in blocks:
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        number[path] += 1
    fused = {p: (length[p] / number[p]) * (1 + marks[p] / number[p]) for p in number}
    row = [fused[path] for _, path, _ in blocks]
    smooth = [(row[max(i - 1, 0)] + 2 * row[i] + row[min(i + 1, len(row) - 1)]) / 4 for i in range(len(row))]
    total = defaultdict(float)
    for (_, path, _), value in zip(blocks, smooth):
        total[path] += value
    score = {p: total[p] / number[p] for p in number}
    weight = sum(length.values())
    mean = sum(score[p] * length[p] for p in score) / weight
    return {p for p in score if score[p] >= 0.3 * mean}


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there are none."""
    blocks = _blocks(page or "")
    if not blocks:
        return ""
    inside = [b for b in blocks if re.search(r"(?:^|>)(?:article|main)(?:>|$)", b[1])]
    if 2 * sum(len(b[2]) for b in inside) >= sum(len(b[2]) for b in blocks):
        blocks = inside
    paths = _content_paths(blocks)
    weight, total = defaultdict(int), 0
    for elements, path, text in blocks:
        if path in paths:
            total += len(text)
            for e in elements[:-1]:  # what holds the block, not the block's own element
                weight[e] += len(text)

    def innermost(least: float) -> tuple[int | None, dict[int, str]]:
        """The inner element with so much content, and the tags on the way to it."""
        found = max((e for e, w in weight.items() if w >= least), default=None)  # inner elements have higher numbers
        return found, next((dict(zip(elements, path.split(">"))) for elements, path, _ in blocks if found in elements), {})

    article, tags = innermost(total)
    if tags.get(article) in (None, "html", "body"):
        article, tags = innermost(0.9 * total)
    if tags.get(article) != "article":
        article = max((e for e, tag in tags.items() if tag == "article" and e < article), default=article)
    return " ".join(text for elements, path, text in blocks if article is None or article in elements or path in paths)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages(page_id, url, html)``: ``(page_id, url, text, n_chars)``.

    The whole page is read. Character references are decoded, white space
    inside a block becomes one space. A null, empty or text-free page has an
    empty text. Repeated rows are returned each; other columns are ignored;
    an empty table gives an empty result.
    """
    prepare_workers(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None).astype(object)

    return (pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return page_texts(spark.read.parquet(table_path(folder, "pages")))
