"""Extract the main text of web pages by tag-path ratios.

A page is read once into blocks of text, each under its path of tags from the
root (class names included, as sites tell their boxes apart by them). For every
path, the text length and the punctuation per block are set against each other:
articles have long, punctuated blocks, menus and notices short, bare ones. The
two ratios are smoothed over neighbouring paths in page order and multiplied, and
paths above a threshold that follows from the page's own spread are content. All
their blocks are returned, with the headings and short paragraphs that belong to
them, except for parts that by their tag are never the article's text, or stand
beside it by their name. Where a page marks its parts, nothing outside <main> is
returned and nothing after the end of the <article>, as replies and further articles
follow there, while a title or lead can stand before it. As layouts name
wrappers after what they hold, a name or a form doesn't exclude an element with
most of the page's content.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"?|=\s*'[^']*'?|[^>])*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: "has-sidebar" says what stands beside a box, not what the box is.
_BESIDE = re.compile(r"\b(?:has|with|no|without|hide|show)[-_]\w+", re.I)

#: Elements whose content is raw text, up to their own end tag.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements without content.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a block's text; all others begin a new block.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are part of the flow of text in the box around them.
_FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that belong to the text between whose paragraphs they stand, in boxes of their own too.
_INSERTS = {"pre", "blockquote", "figcaption", "caption", "td", "th", "dt", "dd"}
#: Elements that are never part of the main text.
_OTHER = set(
    "head script style noscript template nav header footer aside button select option textarea input "
    "iframe object embed applet canvas svg math audio video map menu dialog noembed noframes title xmp".split()
)
#: Roles of boxes that are never part of the main text.
_OTHER_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Words in class names and ids of boxes that stand beside the main text, unless they are wrapped around it.
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notification popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social comment comments disqus respond replies reply "
    "related recommended widget toolbar pagination pager skip legal disclaimer copyright teaser discussion feedback".split()
)
#: Of these names, those that hold for an ``article`` element too.
_OTHER_ARTICLES = set("ad ads advert advertisement sponsored promo comment comments reply replies related recommended teaser".split())
#: Of these names, those of boxes that come after an article and can be longer than it.
_AFTER_NAMES = set("comment comments disqus respond replies reply related recommended discussion feedback".split())
#: A start tag ends open elements of these names, up to the nearest element of the second set.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？؟،।]")


def _names(value: str) -> set[str]:
    return {w.lower() for w in _NAME.findall(_BESIDE.sub("", value))}


def _is_other(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _OTHER or "hidden" in attributes or attributes.get("aria-hidden") == "true"
        or attributes.get("role", "").lower() in _OTHER_ROLES
    )


def _aside_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """What tells that an element stands beside the main text, if it isn't wrapped around it."""
    if tag in ("html", "body", "main"):
        return set()
    names = _names(f"{attributes.get('class', '')} {attributes.get('id', '')}") & (_OTHER_ARTICLES if tag == "article" else _OTHER_NAMES)
    return names | {"form"} if tag in ("form", "fieldset") or attributes.get("role", "").lower() == "form" else names


class _Node:
    __slots__ = ("tag", "path", "parent", "other", "named", "after", "below", "at", "linked", "held", "own", "texts", "heads", "free", "over", "out", "inside", "box", "article", "header")

    def __init__(self, tag: str, path: int, parent: _Node | None, other: bool, names: set[str] = frozenset(), at: int = 0) -> None:
        self.tag, self.path, self.parent, self.at = tag, path, parent, at
        self.named, self.after = bool(names), bool(names & _AFTER_NAMES)
        self.below = self.after or (parent is not None and parent.below)
        self.other = other or (parent is not None and parent.other)
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.free = not other and not names and (parent is None or parent.free)
        self.held, self.own, self.texts, self.heads, self.over = 0, 0, 0, 0, 0
        self.out = False
        self.inside = tag == "main" or (parent is not None and parent.inside)
        self.article = (parent.article if parent else None) or (self if tag == "article" else None)
        self.header = tag == "header" or (parent is not None and parent.header)
        self.box = parent.box if parent and (tag in _FLOW or tag in _INLINE) else id(self)


def _blocks(page: str) -> tuple[list[_Node], list[tuple[_Node, str, bool]]]:
    """A page's elements, and its blocks of text: the element each stands in, the text, and whether all of it is links."""
    paths: dict[tuple[int, str], int] = {}
    node = _Node("", 0, None, False)
    nodes, out = [node], []
    text: list[str] = []
    bare = False

    def enter(tag: str, label: str, other: bool, names: set[str] = frozenset()) -> _Node:
        nodes.append(_Node(tag, paths.setdefault((node.path, label), len(paths) + 1), node, other, names, len(out)))
        return nodes[-1]

    def read(piece: str) -> None:
        nonlocal bare
        text.append(piece)
        bare = bare or (not node.linked and not piece.isspace())

    def flush() -> None:
        nonlocal bare
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                holder = node
                while holder.tag in _INLINE and holder.parent and not holder.named:
                    holder = holder.parent
                if not holder.header or holder.tag in _HEADINGS:  # an article's own header has its title, and notes about it
                    out.append((holder, joined, not bare))
            bare = False

    at = 0
    while match := _TOKEN.search(page, at):
        if not node.other and match.start() > at:
            read(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            up, named = node, node.named
            while up.parent and up.tag != tag:
                up = up.parent
                named = named or up.named
            if up.parent:
                if tag not in _INLINE or named or up.other != up.parent.other:
                    flush()
                node = up.parent
            continue
        attributes = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(match[3])} if match[3].strip(" /") else {}
        own_header = tag == "header" and node.article is not None
        other, names = _is_other("" if own_header else tag, attributes), _aside_names(tag, attributes)
        if tag in _INLINE and not other and not names:
            if tag == "br":
                text.append(" ")
            if tag not in _VOID:
                node = enter(tag, tag, False)
            continue
        flush()
        if tag not in _INLINE:  # a block ends an open paragraph and the styles left open in it
            up = node
            while up.parent and up.tag in _INLINE:
                up = up.parent
            if up.tag == "p":
                node = up.parent
        if tag in _CLOSES:
            ended, limit = _CLOSES[tag]
            up, last = node, None
            while up.parent and up.tag not in limit:
                last = up if up.tag in ended else last
                up = up.parent
            node = last.parent if last else node
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        label = f"{tag}.{'.'.join(sorted(attributes['class'].split()))}" if attributes.get("class") else tag
        node = enter(tag, label, other, names)
    if not node.other and at < len(page):
        read(page[at:])
    flush()
    return nodes, out


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean of each value and its neighbours."""
    wide = np.concatenate([values[:1], values, values[-1:]])
    return (wide[:-2] + 2 * values + wide[2:]) / 4


#: Length and punctuation from which a block counts as a full paragraph, so that one very long block doesn't hide others.
_FULL = (200, 5)


def _content_paths(blocks: list[tuple[_Node, str, bool]]) -> set[int]:
    """Paths whose blocks are long and punctuated for this page."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, text, _ in blocks:
        length[node.path] += len(text)
        marks[node.path] += len(_PUNCTUATION.findall(text))
        count[node.path] += 1
    ratios = np.array([[length[p] / count[p], (1 + marks[p]) / count[p]] for p in length], dtype=float)
    ratios = np.minimum(ratios, _FULL)
    smooth = _smooth(ratios[:, 0]) * _smooth(ratios[:, 1])
    fused = np.sqrt(smooth * ratios.prod(axis=1))
    limit = min(fused.std(), fused.max() / 2)
    return {p for p, score in zip(length, fused) if score >= limit}


def _leave_out(nodes: list[_Node], blocks: list[tuple[_Node, str, bool]]) -> None:
    """Mark what stands beside the main text by its name.

    These are boxes with half of the page's content or less, discussions and the
    like that follow other content, and boxes without an article or a title on
    pages that have an article elsewhere, as an article can be shorter than an advert.
    """
    paths = _content_paths(blocks)
    content = [len(text) if node.path in paths else 0 for node, text, _ in blocks]
    for (node, _, _), size in zip(blocks, content):
        node.held += size
        node.own += 0 if node.below else size
        node.texts += 1
    for node in reversed(nodes[1:]):  # parents come before their children
        node.heads += node.tag in ("article", "main", "h1")
        node.parent.held += node.held
        node.parent.own += node.own
        node.parent.texts += node.texts
        node.parent.heads += node.heads
    page, before, at = nodes[0], 0, 0
    for node in nodes[1:]:  # articles around the node, itself among them
        node.over = node.parent.over + (node.free and node.texts > 0 and node.tag in ("article", "main"))
    articles = sum(node.over - node.parent.over for node in nodes[1:])
    for node in nodes[1:]:
        while at < node.at:
            before += 0 if blocks[at][0].out else content[at]
            at += 1
        most = 2 * node.held > page.held if node.after or not page.own else 2 * node.own > page.own
        elsewhere = articles > node.over and not node.heads
        node.out = node.parent.out or (node.named and (not most or elsewhere or (node.after and before > 0)))


def _chosen(blocks: list[tuple[_Node, str, bool]], paths: set[int], article: _Node | None) -> list[bool]:
    """Which blocks are the article's.

    These are all blocks on content paths, and short ones that aren't links and
    stand in the same box as such a block or as the title right before the first, or right in the <article>;
    also tables, quotations and the like between them, and headings of what follows.
    """
    content = [node.path in paths for node, _, _ in blocks]
    places = [k for k, own in enumerate(content) if own]
    boxes = {blocks[k][0].box for k in places} | {id(article)}
    title = next((node for node, _, _ in reversed(blocks[: places[0]]) if node.tag in _HEADINGS), None)
    if title and title.tag == "h1":
        boxes.add(title.box)
    chosen = [
        content[k] or (not links and (node.box in boxes or (node.tag in _INSERTS and places[0] < k < places[-1])))
        for k, (node, _, links) in enumerate(blocks)
    ]
    for k in range(len(blocks) - 2, -1, -1):
        chosen[k] = chosen[k] or (blocks[k][0].tag in _HEADINGS and chosen[k + 1])
    return chosen


def _marked(blocks: list[tuple[_Node, str, bool]]) -> tuple[list[tuple[_Node, str, bool]], _Node | None]:
    """The blocks in <main>, if it has content, up to the end of the first <article> and those beside it; and that element.

    An <article> that ends before the page's title belongs to something else. Without a title, one without content does.
    """
    paths = _content_paths(blocks)
    if any(node.inside and node.path in paths for node, _, _ in blocks):
        blocks = [block for block in blocks if block[0].inside]
    title = next((k for k, (node, _, _) in enumerate(blocks) if node.tag == "h1"), None)
    ends = {id(node.article): k for k, (node, _, _) in enumerate(blocks)}
    belongs = lambda node, links: node.path in paths if title is None else not links and ends[id(node.article)] >= title
    first = next((node.article for node, _, links in blocks if node.article and belongs(node, links)), None)
    if first is None:
        return blocks, None
    return blocks[: 1 + max(k for k, (node, _, _) in enumerate(blocks) if node.article and node.article.parent is first.parent)], first


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty for a page without one."""
    nodes, blocks = _blocks(page or "")
    if any(node.named for node in nodes) and blocks:
        _leave_out(nodes, blocks)
        blocks = [block for block in blocks if not block[0].out]
    if not blocks:
        return ""
    blocks, article = _marked(blocks)
    paths = _content_paths(blocks)
    return "\n".join(text for (_, text, _), kept in zip(blocks, _chosen(blocks, paths, article)) if kept)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``id``, ``text`` and ``carried`` (a struct of all other columns) for every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one line feed. A null or empty
    page, and one with nothing but menus, headers and the like, has an empty text.
    Rows are independent, so repeated ids and null ids come back as they are.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (id_column, html_column)]
    pages = pages.select(
        F.col(id_column).alias("id"), F.col(html_column).alias("text"), F.struct(*others or [F.lit(True).alias("row")]).alias("carried")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pa.array([main_text(page) for page in batch.column("text").to_pylist()], batch.column("text").type)
            yield pa.RecordBatch.from_arrays([batch.column("id"), texts, batch.column("carried")], names=["id", "text", "carried"])

    return pages.mapInArrow(extract, pages.schema)
