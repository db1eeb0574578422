"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of running text. What speaks for and against each block (the
elements around it, the words in their class and id, its links and length) becomes its
capacity to the two terminals; blocks that follow each other or share a parent are joined
by smoothness edges. The minimum cut is the labelling with the least total cost, so a short
or odd paragraph follows its neighbours unless its own evidence is stronger. What a page
calls its elements is weak evidence, which neighbours can outvote; where it would condemn
the whole page, it is left out.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "meter output picture progress q rp rt ruby s samp small source span strike strong sub sup "
                   "time tt u var wbr object "
                   "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover "
                   "munderover mtable mtr mtd mstyle mpadded mphantom menclose mfenced".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript title textarea select svg annotation "
                "annotation-xml iframe canvas audio video".split())
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th"}

# Costs in hundredths of a log-odds unit: above zero speaks for boilerplate.
SURE, LIKELY = 800, 300
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disclaimer disqus footer gdpr header hidden login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination popup promo promoted promotion "
    "recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "tags toolbar tracking widget widgets".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names that begin so tell the topic of a post or the layout around it, not what it is.
DESCRIPTIVE = frozenset("category tag topic type format status has with without no is not".split())
NEXT_IN_PARENT, NEXT_ELSEWHERE, SAME_PARENT = 150, 30, 60

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                  r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_WORD = re.compile(r"[a-z]+")


def _named(value: str) -> int:
    """What class names or an id say: LIKELY for boilerplate, the opposite for content, or 0."""
    bad, good = set(), set()
    for name in value.split():
        words = _WORD.findall(name)
        if words and words[0] not in DESCRIPTIVE:
            bad.update(BOILERPLATE_WORDS.intersection(words))
            good.update(CONTENT_WORDS.intersection(words))
    if good and bad <= {"sidebar", "header", "footer", "nav"}:
        return -LIKELY if not bad else 0
    return LIKELY if bad else 0


def _evidence(tag: str, attributes: str, around: int, names: bool) -> int:
    """Cost of all text within an element, given that of what surrounds it. Content inside
    boilerplate stays boilerplate, as in an advert's or a comment's body."""
    cost = 0
    if tag in BOILERPLATE_TAGS or (tag == "header" and around >= 0):
        cost = SURE
    elif tag in CONTENT_TAGS:
        cost = -LIKELY
    if attributes and tag not in ("html", "body"):
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name in ("class", "id"):
                said = _named(value) if names else 0
                cost = max(cost, said) if said > 0 else min(cost, said) if cost <= 0 else cost
            elif name == "role":
                cost = SURE if value in BOILERPLATE_ROLES else -LIKELY if value in CONTENT_TAGS else cost
            elif name == "hidden" or (name == "aria-hidden" and value == "true") or "display:none" in value.replace(" ", ""):
                cost = SURE
    return max(around, cost) if around > 0 or cost > 0 else min(around, cost)


def text_blocks(html: str, names: bool = True) -> list[tuple[str, int, int]]:
    """(text, cost, parent) of each block in page order; white space within one is a single
    space. ``parent`` numbers the enclosing element. Without ``names``, class names and ids
    are no evidence."""
    blocks: list[tuple[str, int, int]] = []
    stack, opened, made = [("", 0, 0)], {}, 0      # (tag, evidence so far, parent)
    pieces: list[str] = []
    size = linked = links = 0
    raw_ends: dict[str, re.Pattern[str]] = {}

    def close_block() -> None:
        nonlocal size, linked
        text = " ".join("".join(pieces).split())
        if text:
            own = 250 * linked // size - min(150, len(text)) if size else 0
            own += 150 if text[0] == "\N{COPYRIGHT SIGN}" else 0
            blocks.append((text, stack[-1][1] + own - 50, stack[-1][2]))
        pieces.clear()
        size = linked = 0

    def leave(names: frozenset[str] | tuple[str, ...]) -> None:
        while True:
            name = stack.pop()[0]
            opened[name] -= 1
            if name in names:
                return

    at, last = 0, html.rfind(">")
    while at < len(html):
        found = _TAG.search(html, at) if at <= last or html.startswith("<!--", at) else None
        text = html[at:found.start() if found else len(html)]
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            size += len(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not end:
            if not attributes.endswith("/"):
                if tag not in raw_ends:
                    raw_ends[tag] = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I)
                closing = raw_ends[tag].search(html, at)
                at = closing.end() if closing else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close_block()
            links = 0 if tag in ("article", "main", "nav", "footer") else links
        if tag == "a":
            links = 0 if end else 1
        if end:
            if opened.get(tag):
                leave((tag,))
        elif tag not in VOID:
            for sibling in CLOSED_BY_NEXT.get(tag, "").split():
                if opened.get(sibling) and any(e[0] == sibling for e in stack[-3:]):
                    leave((sibling,))
            made += 1
            _, around, parent = stack[-1]
            stack.append((tag, _evidence(tag, attributes, around, names), parent if tag in INLINE or tag == "p" else made))
            opened[tag] = opened.get(tag, 0) + 1
    close_block()
    return blocks


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """True for the nodes labelled content in a labelling of least cost: a content node pays
    its cost where above zero, another pays its negated cost, and an edge (a, b, weight)
    pays its weight where the labels differ. Of equal labellings, the one with most content.

    A node whose own cost outweighs all its edges is settled at once and moves its
    neighbours' costs; augmenting paths are only sought among what is left.
    """
    n = len(costs)
    near: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    cost, label = list(costs), [None] * n
    todo = deque(range(n))
    while todo:
        a = todo.popleft()
        if label[a] is None and (abs(cost[a]) > (total := sum(near[a].values())) or (total == 0)):
            label[a] = cost[a] <= 0
            for b, weight in near[a].items():
                cost[b] += -weight if label[a] else weight
                del near[b][a]
                todo.append(b)
            near[a] = {}
    left = [a for a in range(n) if label[a] is None]
    # Flow runs from nodes that lean to boilerplate (above zero) to those that lean to content.
    supply = {a: cost[a] for a in left}
    reached: set[int] = set()      # no path leads from these to a node that can take more
    for a in left:
        while supply[a] > 0 and a not in reached:
            came: dict[int, int] = {a: a}
            queue, goal = deque([a]), None
            while queue and goal is None:
                x = queue.popleft()
                for y, room in near[x].items():
                    if room > 0 and y not in came and y not in reached:
                        came[y] = x
                        if supply[y] < 0:
                            goal = y
                            break
                        queue.append(y)
            if goal is None:
                reached.update(came)
                break
            path = [goal]
            while path[-1] != a:
                path.append(came[path[-1]])
            flow = min(supply[a], -supply[goal], *(near[y][x] for x, y in zip(path, path[1:])))
            for x, y in zip(path, path[1:]):
                near[y][x] -= flow
                near[x][y] += flow
            supply[a] -= flow
            supply[goal] += flow
    return [a not in reached if label[a] is None else label[a] for a in range(n)]


def content_blocks(blocks: list[tuple[str, int, int]]) -> list[str]:
    """The texts that the minimum cut labels as content."""
    edges, last = [], {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_IN_PARENT if blocks[i - 1][2] == parent else NEXT_ELSEWHERE))
        if parent in last and last[parent] != i - 1:
            edges.append((last[parent], i, SAME_PARENT))
        last[parent] = i
    kept = minimum_cut([cost for _, cost, _ in blocks], edges)
    return [text for (text, _, _), keep in zip(blocks, kept) if keep]


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, joined by single spaces."""
    return " ".join(content_blocks(text_blocks(html or "")) or content_blocks(text_blocks(html or "", names=False)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Markup that is never closed is read to the end
    of the page; text without any markup is content. Repeated rows are extracted alike, and
    other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])
    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
