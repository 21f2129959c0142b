"""Main text of web pages by composite text density.

Every element gets a density: characters outside links, per tag. The element whose children
have the largest sum of densities lies in the article; from it the selection widens towards
the page's body as long as the elements passed are denser than the body itself.

Menus, notices and the like are left out by their tags and names. Names can mislead, though, so an
element that holds most of the page's text or its longest article goes only if density finds the
article elsewhere.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from html import unescape

from pyspark.sql import DataFrame

from landalloc.llm.textrows import map_texts

#: Comments, tags and declarations. A quote opens a string, which may hold ">", only after "=".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title noscript template iframe xmp svg math".split())
#: Elements that never hold the article's text.
APART = set("head button select object video audio canvas".split()) | RAW
#: Elements that mostly stand beside the article.
ASIDE = set("nav footer aside form dialog menu".split())
#: Elements within a line; any other element starts and ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that an element of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "select"}
#: Words of which the class, id or role of an element consists that stands beside the article.
BESIDE = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus respond "
    "reply replies cookie cookies consent gdpr notice notices alert sidebar sidebars widget widgets nav navbar navigation menu menus breadcrumb "
    "breadcrumbs footer masthead related recommended share sharing social newsletter subscribe subscription signup login "
    "popup modal overlay pagination pager toolbar complementary contentinfo search".split()
)
#: Words that may stand in such a name too, but not alone.
PLACES = set(
    "site page main top bottom left right primary secondary global local mobile desktop sticky fixed box bar list links link block section "
    "area container wrapper wrap inner outer content item items buttons button icons panel row column col form text header head body "
    "article articles post posts stories story news user users reader readers policy banner".split()
)
WHOLE_PAGE = {"html", "body", "article", "main"}


class Node:
    __slots__ = ("tag", "parent", "dropped", "beside", "own_chars", "chars", "link_chars", "tags", "link_tags", "sum")

    def __init__(self, tag: str, parent: int, dropped: bool, beside: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.beside = tag, parent, dropped, beside
        self.own_chars = 0
        self.reset()

    def reset(self) -> None:
        self.chars = 0 if self.dropped else self.own_chars
        self.link_chars = self.link_tags = 0
        self.tags, self.sum = 1, 0.0

    @property
    def density(self) -> float:
        return max(self.chars - self.link_chars, 0) / max(self.tags - self.link_tags, 1)


def judge(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is never part of the article, and whether its tag or names say that it stands beside it."""
    beside = tag in ASIDE or tag == "header" and not in_article
    if tag in APART:
        return True, beside
    if not attributes or tag in WHOLE_PAGE:
        return False, beside
    for name, *values in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden":
            return True, beside
        if name in ("class", "id", "role") and not beside:
            beside = any(map(stands_beside, "".join(values).split()))
    return False, beside


def stands_beside(name: str) -> bool:
    """Whether a whole name, such as "site-footer" or "relatedPosts", says so; "share-price" and "has-sidebar" do not."""
    words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    return not BESIDE.isdisjoint(words) and words <= BESIDE | PLACES


class OpenElements:
    """The elements that are open, from the page inwards, with the places of each tag among them."""

    def __init__(self) -> None:
        self.stack, self.tags, self.blocks = [0], [""], [0]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, node: int, tag: str) -> None:
        self.places[tag].append(len(self.stack))
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append(node)
        self.tags.append(tag)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all in it."""
        while len(self.stack) > place:
            self.stack.pop()
            self.places[self.tags.pop()].pop()
        while self.blocks[-1] >= place:
            self.blocks.pop()

    def end(self, tag: str) -> None:
        """An end tag closes the last element of its kind; one within a line does not reach beyond its block."""
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.blocks[-1]):
            self.close(self.places[tag][-1])

    def make_room(self, tag: str) -> None:
        """Close what ends where a block begins: a paragraph, or the element before it in a list or table."""
        siblings = SIBLINGS.get(tag)
        if not siblings:
            if self.tags[self.blocks[-1]] == "p":
                self.close(self.blocks[-1])
            return
        around = max((self.places[c][-1] for c in CONTAINERS if self.places[c]), default=0)
        if tag != "tr" and (last := max((self.places[c][-1] for c in siblings if self.places[c]), default=0)) > around:
            self.close(last)
            return
        inside = [places[i] for c in (siblings if tag == "tr" else set()) | {"p"}
                  if (i := bisect_right(places := self.places[c], around)) < len(places)]
        if inside:
            self.close(min(inside))


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, and the texts between tags with their element; a break is a text of None."""
    nodes, texts, opened, at = [Node("", -1, False)], [], OpenElements(), 0

    def add(text: str) -> None:
        if text:
            texts.append((opened.stack[-1], unescape(text)))

    start = 0
    while m := TOKEN.search(html, at):
        add(html[start : m.start()])
        start = at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            opened.end(tag)
            continue
        if tag not in INLINE:
            opened.make_room(tag)
        attributes, parent = m[3], opened.stack[-1]
        apart, beside = judge(tag, attributes, bool(opened.places["article"] or opened.places["main"]))
        nodes.append(Node(tag, parent, nodes[parent].dropped or apart, beside))
        if tag == "br":
            texts.append((parent, "\n"))
        if tag in VOID or attributes.endswith("/") and tag in RAW:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, at)
            start = at = end.end() if end else len(html)
            continue
        opened.push(len(nodes) - 1, tag)
    add(html[start:])
    return nodes, texts


def drop_beside(nodes: list[Node]) -> set[int]:
    """Drop the elements beside the article; return those that hold too much to be judged by their names."""
    held, linked = [0] * len(nodes), [False] * len(nodes)
    for i, n in enumerate(nodes):
        linked[i] = n.tag == "a" or n.parent >= 0 and linked[n.parent]
        held[i] = 0 if n.dropped or linked[i] else n.own_chars
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i].parent] += held[i]
    around: set[int] = set()
    for tag in ("article", "main"):
        longest = max((i for i, n in enumerate(nodes) if n.tag == tag and held[i]), key=held.__getitem__, default=0)
        around.update(path_up(nodes, longest))
    doubtful = {i for i, n in enumerate(nodes) if n.beside and not n.dropped and (i in around or 2 * held[i] > held[0])}
    drop(nodes, {i for i, n in enumerate(nodes) if n.beside} - doubtful)
    return {i for i in doubtful if not nodes[i].dropped}


def drop(nodes: list[Node], chosen: set[int]) -> None:
    """Drop elements and all that is in them."""
    for i, n in enumerate(nodes):
        n.dropped = n.dropped or i in chosen or n.parent >= 0 and nodes[n.parent].dropped


def path_up(nodes: list[Node], i: int) -> set[int]:
    """An element and those around it."""
    path = set()
    while i > 0:
        path.add(i)
        i = nodes[i].parent
    return path


def densest(nodes: list[Node]) -> int:
    """The element whose children have the largest sum of densities."""
    for n in nodes:
        n.reset()
    for i in range(len(nodes) - 1, 0, -1):
        n = nodes[i]
        if n.tag == "a":
            n.link_chars, n.link_tags = n.chars, n.tags
        up = nodes[n.parent]
        up.chars += n.chars
        up.link_chars += n.link_chars
        up.tags += n.tags
        up.link_tags += n.link_tags
        up.sum += n.density
    inside = [i for i in range(len(nodes)) if not nodes[i].dropped and nodes[i].tag != "html"]
    return max(inside, key=lambda i: (nodes[i].sum + nodes[i].density * (nodes[i].tag not in INLINE), -i))


def select(nodes: list[Node], texts: list[tuple[int, str]]) -> int:
    """The element that holds the article; what stands beside it is dropped."""
    for i, text in texts:
        nodes[i].own_chars += len("".join(text.split()))
    doubtful = drop_beside(nodes)
    best = densest(nodes)
    while elsewhere := {i for i in doubtful if not nodes[i].dropped} - path_up(nodes, best):
        drop(nodes, elsewhere)
        best = densest(nodes)
    body = next((i for i, n in enumerate(nodes) if n.tag == "body"), 0)
    threshold = nodes[body].density
    while nodes[best].tag not in WHOLE_PAGE and (up := nodes[best].parent) > 0 and up != body:
        if nodes[up].density < threshold and nodes[best].tag not in INLINE:
            break
        best = up
    return best


def main_text(html: str | None) -> str:
    """The text of a page's article, blocks joined by one space; empty for a null page or one without text."""
    nodes, texts = parse(html or "")
    if not texts:
        return ""
    chosen = select(nodes, texts)
    within = [False] * len(nodes)
    block = [0] * len(nodes)
    for i, n in enumerate(nodes):
        within[i] = not n.dropped and (i == chosen or n.parent >= 0 and within[n.parent])
        block[i] = block[n.parent] if n.tag in INLINE else i
    parts, last, run = [], None, []
    # A block that goes on after an inner one is a block of its own, so it is enough to see where the element changes.
    for i, text in texts:
        if within[i]:
            if block[i] != last:
                parts.append("".join(run))
                run, last = [], block[i]
            run.append(text)
    parts.append("".join(run))
    return " ".join(" ".join(parts).split())


def page_text(df: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """``keys``, ``text`` and its length in code points for every page; null and empty pages have an empty text."""

    def start() -> Callable[[list], list[tuple]]:
        return lambda pages: [(t := main_text(p), len(t)) for p in pages]

    return map_texts(df, keys, html, "text string, n_chars bigint", start)
