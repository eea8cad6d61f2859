"""The main text of web pages: the article without menus, notices, adverts, forms and comments.

Method: minimum-cut labelling. A page is a row of text blocks. A classifier gives
every block a cost for being taken as content or as boilerplate, from the
elements that it stands in, their names, its length and its links. These costs are the
capacities to the two terminals of a flow network. Blocks side by side, and
blocks of one parent element, are joined by smoothness edges, whose capacity is
the price of labelling them differently. The maximum flow finds the cheapest
cut, and the blocks on the source's side are the main text. So a short paragraph
follows the long ones around it, and a long comment doesn't follow the article.

Input rows. A null or empty page has an empty text, and so has one without
content. Unclosed elements end where their parent does; an unclosed comment or
script ends with the page. Pages may be of any length: parsing takes one pass,
and the flow stays near the borders between content and boilerplate. Repeated pages
are judged one by one.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from larder.llm.common import read_corpus

# Comments, and elements whose content is never running text.
_SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|iframe|object|svg|canvas|audio|video|button|select|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I)
_TAG = re.compile(r"""(<[/!?]?[a-zA-Z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[/!?]?[a-zA-Z][^>]*+>)""")
_TAG_NAME = re.compile(r"</?\s*([a-zA-Z][a-zA-Z0-9]*)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""\shidden(?=[\s>=])|display\s*:\s*none""", re.I)

# Elements that begin a new block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_WITHOUT_END = frozenset({"hr"})
# Open elements that a new one of the given name ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_ONLY_WORDS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Elements that are items of their parent.
_ITEMS = _ONLY_WORDS | {"li", "dt", "dd", "td", "th"}

_MAIN = frozenset({"article", "main"})
_ASIDE = frozenset("nav footer aside menu dialog header".split())
# Parts of class names, ids and roles that mark menus, notices, adverts, forms and comments.
_ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead header footer copyright
    sidebar widgets related recommended teaser share sharing social
    cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe subscription signup login search
    comment comments commentlist respond reply replies discussion disqus contentinfo complementary""".split())
# Words of short blocks that speak to the visitor, not of the subject.
_TO_VISITORS = re.compile(
    r"©|\b(?:cookies?|copyright|all rights reserved|subscribe|newsletter|sign up|log ?in|advertisement|sponsored|read more|privacy policy"
    r"|terms of (?:use|service)|share this)\b", re.I)

# Costs, in one unit. A positive sum speaks for content.
MARKED_ASIDE, IN_MAIN, OUTSIDE_MAIN = -24, 8, -9
LONG_TEXT, SENTENCE, PLAIN, MOSTLY_LINKS, TO_VISITORS, HEADING = 5, 2, 1, -8, -8, 4
LONG_LENGTH = 80
# Prices of a border between neighbours in one parent element, and between others.
SAME_PLACE, NEIGHBOURS = 3, 1


class _Element:
    """An open element: whether it is aside from the article by its kind or by its names, and what it holds."""
    __slots__ = ("name", "parent", "aside", "named_aside", "main", "heading", "length")

    def __init__(self, name: str, parent: "_Element | None" = None):
        self.name, self.parent, self.length = name, parent, 0
        self.main = parent is not None and parent.main or name in _MAIN
        self.aside = self.named_aside = self.heading = False


def _element(name: str, tag: str, parent: _Element) -> _Element:
    element = _Element(name, parent)
    element.aside = name in _ASIDE and not (name == "header" and parent.main)
    element.named_aside = name == "form"
    if len(tag) > len(name) + 2 and name not in ("html", "body"):
        element.named_aside = element.named_aside or _HIDDEN.search(tag) is not None or any(
            part.lower() in _ASIDE_NAMES for names in _NAMES.findall(tag) for part in _NAME_PART.findall(names))
    if name in ("h1", "main", "article") and not element.named_aside:
        while parent is not None and not parent.heading:
            parent.heading = True
            parent = parent.parent
    return element


def text_blocks(page: str) -> list[tuple[str, int, _Element]]:
    """(text, characters in links, element) for every block of the page that has text, in page order."""
    root = _Element("")
    stack, elements, blocks, words, linked, in_link = [root], [root], [], [], 0, False

    def end_block():
        nonlocal linked
        if words:
            text = "".join(words)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append((text, linked, stack[-1]))
                stack[-1].length += len(text)
            words.clear()
        linked = 0

    for i, piece in enumerate(_TAG.split(_SKIPPED.sub("", page))):
        if i % 2 == 0:
            if piece:
                words.append(piece)
                linked += len(piece) if in_link else 0
            continue
        found = _TAG_NAME.match(piece)
        name = found[1].lower() if found else ""
        if name == "a":
            in_link = piece[1] != "/"
        elif name == "br":
            words.append(" ")
        elif name in _BLOCKS:
            end_block()
            if piece[1] == "/":
                for at in range(len(stack) - 1, max(0, len(stack) - 200), -1):
                    if stack[at].name == name:
                        del stack[at:]
                        break
            elif name not in _WITHOUT_END:
                while stack[-1].name in _ONLY_WORDS or stack[-1].name in _ENDS.get(name, ()):
                    stack.pop()
                stack.append(_element(name, piece, stack[-1]))
                elements.append(stack[-1])
    end_block()
    for element in reversed(elements[1:]):
        element.parent.length += element.length
    for element in elements:
        # What holds the article's heading and most of the page is a frame around the article, whatever it is called.
        element.aside = element.aside or element.named_aside and not (element.heading and 2 * element.length > root.length)
        element.aside = element.aside or element.parent is not None and element.parent.aside
    return blocks


def block_costs(blocks: list[tuple[str, int, _Element]]) -> list[int]:
    """For each block, what speaks for content less what speaks for boilerplate."""
    has_main = any(element.main and not element.aside for _, _, element in blocks)
    costs = []
    for text, linked, element in blocks:
        cost = PLAIN + (MARKED_ASIDE if element.aside else 0)
        if has_main:
            cost += IN_MAIN if element.main else OUTSIDE_MAIN
        if len(text) >= LONG_LENGTH:
            cost += LONG_TEXT
        elif _TO_VISITORS.search(text):
            cost += TO_VISITORS
        if text[-1] in ".!?…:;\"”»。！？":
            cost += SENTENCE
        if element.name == "h1":
            cost += HEADING
        if 2 * linked > len(text):
            cost += MOSTLY_LINKS
        costs.append(cost)
    return costs


def smoothness_edges(places: list) -> list[tuple[int, int, int]]:
    """(block, other, price) for neighbours, and for each block with the one before in the same place."""
    edges, last = [], {}
    for i, place in enumerate(places):
        if i:
            near = place is places[i - 1]
            edges.append((i - 1, i, SAME_PLACE if near else NEIGHBOURS))
            if not near and place in last:
                edges.append((last[place], i, NEIGHBOURS))
        last[place] = i
    return edges


def source_side(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with a positive cost is joined to the source by that capacity, one with
    a negative cost to the sink. Each node's supply goes along shortest ways to
    nodes that still take some. Where no way is left, all that can be reached is on
    the source's side for good, so no node is searched in vain twice.
    """
    links: list[list[int]] = [[] for _ in costs]
    ends, room = [], []
    for a, b, price in edges:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends += (b, a)
        room += (price, price)
    supply, settled = list(costs), [False] * len(costs)
    for start in range(len(costs)):
        while supply[start] > 0 and not settled[start]:
            came_by, queue, goal = {start: -1}, deque((start,)), -1
            while queue and goal < 0:
                node = queue.popleft()
                for link in links[node]:
                    other = ends[link]
                    if room[link] and other not in came_by and not settled[other]:
                        came_by[other] = link
                        if supply[other] < 0:
                            goal = other
                            break
                        queue.append(other)
            if goal < 0:
                for node in came_by:
                    settled[node] = True
                break
            way, node = [], goal
            while node != start:
                way.append(came_by[node])
                node = ends[came_by[node] ^ 1]
            amount = min(supply[start], -supply[goal], *(room[link] for link in way))
            supply[start] -= amount
            supply[goal] += amount
            for link in way:
                room[link] -= amount
                room[link ^ 1] += amount
    return settled


def page_text(page: str | None) -> str:
    """The main text of one page, a line for each block."""
    blocks = text_blocks(page) if page else []
    places = [element.parent if element.name in _ITEMS else element for _, _, element in blocks]
    kept = source_side(block_costs(blocks), smoothness_edges(places))
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


@F.pandas_udf(T.StringType())
def _page_texts(pages: pd.Series) -> pd.Series:
    return pages.map(page_text, na_action=None)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page's ``html`` and its length in characters."""
    return pages.select("page_id", "url", _page_texts("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def corpus_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return main_text(read_corpus(spark, base_dir, "pages"))
