"""Web pages as trees of block elements and text blocks, with features for each node."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from math import log1p

#: A comment, a declaration, or a tag with its attributes; a quote counts as one only after an equals sign.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)(?:>|\Z)", re.S)
#: Elements whose content is no text of the page, up to their end tag.
UNSEEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "iframe", "title", "textarea")}
#: Elements without main text that can't hold blocks: where the end tag is missing, the next block ends them.
HIDDEN = frozenset("head svg select button".split())
IN_HEAD = frozenset("base link meta".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul""".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these closes an open one of the same name.
ALONE = frozenset("p li dt dd tr td th option".split())
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words in tag names and attributes that mark page furniture.
FURNITURE = frozenset("""ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright discussion dialog disclaimer disqus footer form gdpr header legal login masthead
    menu menubar modal nav navbar navigation newsletter notice pager pagination popup privacy promo promotion recommended related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar warning
    widget""".split())
HEADINGS = frozenset(["h1", "h2", "h3"])
#: Words in tag names and attributes that mark the main text.
MAIN = frozenset("article articlebody blogpost body content entry main post story text".split())
FEATURES = ("furniture", "furniture_above", "main", "main_above", "depth", "text", "link_density", "subtree_density",
            "sibling_share", "siblings", "place", "paragraphs", "marks", "is_text", "heading", "article")


@dataclass
class Node:
    """A block element, or a block of text (``tag`` is empty)."""

    tag: str
    attributes: str = ""
    parent: int = -1
    text: str = ""
    linked: int = 0  # characters inside links
    children: list[int] = field(default_factory=list)


def parse_page(html: str | None) -> list[Node]:
    """Nodes in page order, the page itself first. Never fails; unclosed elements end with their parent."""
    nodes, open_, parts, links = [Node("html")], [0], [], [0, 0]  # links: open, characters

    def close_text() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            nodes[open_[-1]].children.append(len(nodes))
            nodes.append(Node("", parent=open_[-1], text=text, linked=min(links[1], len(text))))
        parts.clear()
        links[1] = 0

    def add_text(text: str) -> None:
        if text:
            parts.append(text)
            links[1] += len(text) * (links[0] > 0)

    at, html, hidden = 0, html or "", ""
    while match := MARKUP.search(html, at):
        if not hidden:
            add_text(html[at:match.start()])
        at = match.end()
        tag, ends = (match[2] or "").lower(), bool(match[1])
        if not tag:
            continue
        if tag in UNSEEN and not ends:
            end = UNSEEN[tag].search(html, at)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
            continue
        if hidden:
            if tag == hidden or tag in BLOCKS or hidden == "head" and tag not in IN_HEAD:
                ends, hidden = ends and tag != hidden, ""
            if hidden or match[1] and not ends:
                continue
        if tag in HIDDEN or tag in UNSEEN:
            if not ends and not match[3].endswith("/"):
                hidden = tag
            continue
        if tag in INLINE:
            if tag == "a":
                links[0] = 0 if ends else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close_text()
        links[0] = 0
        same = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag), 0)
        if ends:
            if same:
                del open_[same:]
            continue
        if tag in ALONE and same and same == len(open_) - 1:
            del open_[same:]
        if tag not in VOID and tag not in ("html", "body"):
            nodes[open_[-1]].children.append(len(nodes))
            nodes.append(Node(tag, match[3], open_[-1]))
            open_.append(len(nodes) - 1)
    if not hidden:
        add_text(html[at:])
    close_text()
    return nodes


def words_of(node: Node) -> set[str]:
    """Words of a node's tag name and of its naming attributes."""
    found = {node.tag}
    if node.attributes:
        for value in ATTRIBUTE.findall(node.attributes):
            found.update(part.lower() for part in PART.findall(value))
    return found


def node_features(nodes: list[Node]) -> list[list[float]]:
    """The ``FEATURES`` of each node. Names above an article or main element don't count below it."""
    size, linked, inside, paragraphs, marks = ([0] * len(nodes) for _ in range(5))
    for i in range(len(nodes) - 1, -1, -1):  # children come after their parents
        node = nodes[i]
        size[i] += len(node.text)
        linked[i] += node.linked
        inside[i] += 1
        paragraphs[i] += node.tag == "p"
        marks[i] += sum(map(node.text.count, ".,;:!?"))
        if i:
            for total in (size, linked, inside, paragraphs, marks):
                total[node.parent] += total[i]
    rows: list[list[float]] = []
    depth, before = [0] * len(nodes), 0
    for i, node in enumerate(nodes):
        words, above = words_of(node), rows[node.parent] if i else [0.0] * len(FEATURES)
        depth[i] = depth[node.parent] + 1 if i else 0
        siblings = nodes[node.parent].children if i else [0]
        rows.append([
            float(not words.isdisjoint(FURNITURE)), 0.0 if above[-1] else max(above[0], above[1]), float(not words.isdisjoint(MAIN)), max(above[2], above[3]),
            float(min(depth[i], 12)), log1p(size[i]), linked[i] / max(size[i], 1), log1p(size[i] / inside[i]),
            size[i] / max(size[node.parent] if i else size[i], 1), log1p(len(siblings)), before / max(size[0], 1),
            log1p(paragraphs[i]), marks[i] / max(size[i], 1), float(not node.tag), float(any(nodes[j].tag in HEADINGS for j in (i, node.parent, *node.children))),
            float(node.tag in ("article", "main"))])
        before += len(node.text)
    return rows
