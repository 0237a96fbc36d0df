"""Main text of web pages by the ratios of their tag paths.

A page is read as blocks of text, each with the path of tags from the root to it.
Per path the text length and the punctuation of its blocks are added up: an
article's paragraphs share a path with long, punctuated text, a menu's entries one
with short text. The two ratios are fused, smoothed over neighbouring blocks and
held against their spread. The blocks of the paths above it show where the
article is; all that stands inside it comes out, short lines and headings too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import read_table

#: The element that holds this share of the selected text is taken to be the article.
ARTICLE_SHARE = 0.85

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p
    pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that are no part of an article's text.
APART = frozenset("""aside audio button canvas datalist dialog footer form head menu nav noscript object search select
    svg template video""".split())
# The same by role.
APART_ROLES = frozenset("""alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split())
# Words in the class or id of such elements.
APART_NAMES = frozenset("""ad ads advert advertisement advertisements advertising adverts alert banner breadcrumb
    breadcrumbs comment comments consent cookie cookies disclaimer discussion disqus footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo
    promotion recommended related replies respond responses share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget widgets""".split())
# First words of names that only tell what a page has, as in "has-sidebar".
ABOUT_PAGE = frozenset("has is no with without".split())
# With one of these words a header belongs to the article.
ARTICLE_NAMES = frozenset("article content entry page post story".split())
# Names like "content-sidebar-wrap" hold the article and more.
WRAPPERS = frozenset("container layout wrap wrapper".split())
# An open element of the first kind ends where one of the second begins, unless the third lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
        "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "tbody": ("thead tbody tfoot", "table"), "tfoot": ("thead tbody tfoot", "table")}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""", re.S | re.X)
_OPENING = re.compile(r"<[a-zA-Z/!?]")
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s]++)))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？؟،।]")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}


@dataclass
class Element:
    """An element of a page; ``path`` numbers its tag path, ``place`` the element itself in page order."""

    tag: str
    place: int = 0
    parent: Element | None = None
    apart: bool = False
    path: int = 0
    depth: int = 0
    link: bool = False
    in_article: bool = False


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _apart_by_name(names: str) -> bool:
    for name in names.split():
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        found = APART_NAMES.intersection([*words, name.lower()])
        if not found or words[0] in ABOUT_PAGE or WRAPPERS.intersection(words) and "content" in words:
            continue
        if found != {"header"} or not ARTICLE_NAMES.intersection(words):
            return True
    return False


def _is_apart(tag: str, attributes: dict[str, str], parent: Element | None) -> bool:
    """Whether an element lies outside the article, by its kind, role, names or the one around it."""
    if tag in ("article", "main") and parent and parent.apart:
        # An article may lie in a form or in an element that was never closed, but comments hold articles too.
        return parent.tag not in ("nav", "header", "form")
    if parent and parent.apart:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return (tag in APART or tag == "header" and not (parent and parent.in_article)
            or attributes.get("role", "").lower() in APART_ROLES or "hidden" in attributes
            or attributes.get("aria-hidden") == "true" or bool(_HIDDEN.search(attributes.get("style", "")))
            or _apart_by_name(f"{attributes.get('class', '')} {attributes.get('id', '')}"))


def page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text outside menus, forms and the like, and all elements, in page order."""
    blocks, stack, at = [], [Element("")], 0
    elements, paths, open_tags = [stack[0]], {}, Counter()
    current = Block(stack[0])

    def end_block() -> None:
        nonlocal current
        current.text = " ".join("".join(current.pieces).split())
        if current.text:
            blocks.append(current)
        holder = stack[-1]
        while holder.parent and holder.tag not in BLOCKS:
            holder = holder.parent
        current = Block(holder)

    def close(tags: tuple[str, ...] | list[str], stop: tuple[str, ...] | list[str] = ()) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                open_tags.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in stop:
                return

    def add(text: str) -> None:
        if text and not stack[-1].apart:
            text = unescape(text)
            current.pieces.append(text)
            if stack[-1].link:
                current.link_chars += len(text)

    last = html.rfind(">") + 1
    while found := _MARKUP.search(html, at, last):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["name"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            close([tag])
            if tag in BLOCKS:
                end_block()
            continue
        if tag in BLOCKS:
            close(["p"], ["table", "button"])
            if tag in ENDS:
                close(*(kinds.split() for kinds in ENDS[tag]))
        if tag in RAW:
            end = _RAW_END[tag].search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID:
            add(" " if tag == "br" else "")
            if tag == "hr":
                end_block()
            continue
        attributes = {a[1].lower(): unescape(a[2] or a[3] or a[4] or "") for a in _ATTRIBUTE.finditer(found["rest"])}
        parent = stack[-1]
        element = Element(tag, len(elements), parent, _is_apart(tag, attributes, parent), parent.path, parent.depth + 1,
                          parent.link or tag == "a", parent.in_article or tag in ("article", "main"))
        if tag in BLOCKS:
            step = (parent.path, tag, *sorted(attributes.get("class", "").split()))
            element.path = paths.setdefault(step, len(paths) + 1)
        elements.append(element)
        stack.append(element)
        open_tags[tag] += 1
        if tag in BLOCKS:
            end_block()
    # A tag or comment that the page's end cuts off is no text.
    cut_off = _OPENING.search(html, at)
    add(html[at:cut_off.start() if cut_off else len(html)])
    end_block()
    return blocks, elements


def selected_blocks(blocks: list[Block]) -> np.ndarray:
    """Which blocks lie on paths whose fused ratio of text and punctuation is above the spread of all."""
    _, place = np.unique([b.element.path for b in blocks], return_inverse=True)
    times = np.bincount(place)
    chars = np.array([len(b.text) - b.link_chars for b in blocks]).clip(0)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks])
    fused = (np.bincount(place, chars) / times * (1 + np.bincount(place, marks) / times))[place]
    around = np.pad(fused, 1, mode="edge")
    smooth = (around[:-2] + 2 * fused + around[2:]) / 4
    ratio = np.bincount(place, smooth) / times
    return (ratio >= min(ratio.max(), smooth.std()))[place]


def extract(html: str) -> str:
    """Main text of one page, its blocks joined by an empty line."""
    blocks, elements = page_blocks(html)
    if not blocks:
        return ""
    held = np.zeros(len(elements), np.int64)
    for block, selected in zip(blocks, selected_blocks(blocks)):
        held[block.element.place] += selected * len(block.text)
    for element in reversed(elements[1:]):
        held[element.parent.place] += held[element.place]
    # The deepest element that holds enough; a lone paragraph's text belongs to what is around it.
    enough = [e for e, chars in zip(elements, held) if chars >= ARTICLE_SHARE * held[0]]
    article = max(enough, key=lambda e: e.depth)
    if article.tag in ("p", "li", "blockquote", "pre", "td", "tr", "tbody"):
        article = article.parent
    marked = article
    while marked and marked.tag != "article":
        marked = marked.parent
    article = marked or article
    inside = np.zeros(len(elements), bool)
    for element in elements[article.place:]:
        inside[element.place] = element is article or inside[element.parent.place]
    within = [inside[b.element.place] for b in blocks]
    first = within.index(True)
    titles = [b.text for b in blocks[:first] if b.element.tag == "h1"]
    has_title = any(b.element.tag == "h1" for b, w in zip(blocks, within) if w)
    # Where no tag marks the article, blocks of nothing but links are a menu.
    texts = [b.text for b, w in zip(blocks, within) if w and (marked or b.link_chars < 0.9 * len(b.text))]
    return "\n\n".join(texts if has_title else titles[-1:] + texts)


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page ``page_id``, ``url`` and the main text as ``text``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments, by their tags, roles and names, and what lies apart from the
    article's paths. Character references are decoded and white space in a block becomes one space.
    A page that is null, empty or without an article gives an empty text. Every row
    gives one, repeated ones too. Other columns are left out.
    """
    pages = pages.select("page_id", "url", "html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.mapInArrow(read, pages.select("page_id", "url", F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages and its length in characters."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
