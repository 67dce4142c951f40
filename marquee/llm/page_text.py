"""The main text of web pages, by wrapper induction.

Pages of one host come from one template.  Their element trees are aligned by
simple tree matching; what is the same on every aligned page belongs to the
template, what varies fills its slots.  Elements that are never content (menus,
footers, adverts, forms, comments and the like) are recognised by their tag,
role and class names and removed before.

Pages are sorted by host and dealt in groups of neighbours, so a host of any size
spreads over many tasks and each group learns the template from its own pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import read_table

# Pages that learn a template together, at least, where a host has so many; never twice as many.
GROUP_PAGES = 32
# Template text is only told from content that copies share when this many different pages agree on it.
LEAST_PAGES = 8
# Elements nested deeper hang on the element at this depth, as in browsers.
MOST_DEPTH = 400

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_SPACE = re.compile(r"\s+")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr br".split())
_NEVER = frozenset("head nav header footer aside form button select dialog menu".split())
_NEVER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice notices popup promo promoted related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget complementary contentinfo".split())
# Names ending in one of these, such as site-footer, count too, but for those that begin like has-sidebar.
_NEVER_ENDS = re.compile(r"(?!(?:has|no|with|without|is|show|hide)[-_]).+[-_](?:sidebar|footer|nav|navbar|menu|comments)")
# An open element of the first kind ends where one of the second begins.
_ENDED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                            "ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
             "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}


class Node:
    """An element: its tag, child elements, and text pieces with their place in the page.

    ``shape`` is equal for elements with equal trees of tags below them.
    """

    __slots__ = ("tag", "children", "blocks", "never", "in_article", "shape", "above")

    def __init__(self, tag: str, never: bool, in_article: bool = False, above: Node | None = None):
        self.tag, self.never, self.in_article, self.shape, self.above = tag, never, in_article, 0, above
        self.children: list[Node] = []
        self.blocks: list[list] = []


def _unwanted(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element looks like no content: by its tag, a whole class name, identifier or role, or as it is not shown."""
    if tag in _NEVER:
        return not (tag == "header" and inside_article)
    if tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" and value != "false" or name == "style" and _NO_DISPLAY.search(value):
            return True
        if name in ("class", "id", "role") and tag not in ("main", "article"):
            names = {n for n in value.split() if n in _NEVER_NAMES or _NEVER_ENDS.fullmatch(n)}
            if names and not (inside_article and names == {"header"}):
                return True
    return False


def _around(node: Node) -> Iterator[Node]:
    """The elements that ``node`` is in, from the inside out."""
    while node.above:
        node = node.above
        yield node


def _spare_content(nodes: list[Node], found: list[tuple[Node, str]]) -> None:
    """Keep what holds the main element, the longest article or its title, whatever it is called.

    Articles in menus, asides and footers are teasers and do not count.  A form with a
    paragraph and over half of the page's text is a wrapper around the page.
    """
    length = dict.fromkeys(nodes, 0)
    for node, text in found:
        length[node] += len(text)
    for node in reversed(nodes[1:]):
        length[node.above] += length[node]
    for node in nodes:
        if node.tag == "p":
            for outer in _around(node):
                if outer.tag == "form" and 2 * length[outer] > length[nodes[0]]:
                    outer.never = False
    kept = [node for node in nodes if node.tag == "main"]
    articles = [node for node in nodes if node.tag == "article" and not any(x.tag in ("nav", "aside", "footer") for x in _around(node))]
    if articles:
        longest = max(articles, key=length.get)
        kept += [longest, *[node for node in nodes if node.tag == "h1" and longest in _around(node)][:1]]
    for node in kept:
        for outer in _around(node):
            outer.never = False


def parse(page: str) -> tuple[Node, list[str]]:
    """The tree of block elements and its text blocks in page order.

    Inline elements belong to the block around them; unclosed elements end as HTML
    ends them.  White space in a block becomes one space.
    """
    root = Node("", False)
    stack, nodes, found, text, at = [root], [root], [], [], 0

    def flush():
        block = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if block:
            found.append((stack[-1], block))
        text.clear()

    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        while len(stack) > 1 and tag in _ENDED_BY.get(stack[-1].tag, ()):
            stack.pop()
        if tag not in _VOID:
            above = stack[-1]
            node = Node(tag, _unwanted(tag, token[4], above.in_article), above.in_article or tag == "article", above)
            stack[min(len(stack), MOST_DEPTH) - 1].children.append(node)
            stack.append(node)
            nodes.append(node)
    text.append(page[at:])
    flush()
    if any(node.never for node in nodes):
        _spare_content(nodes, found)
    for node in nodes[1:]:
        node.never = node.never or node.above.never
    blocks = []
    for node, block in found:
        if not node.never:
            node.blocks.append([len(blocks), block])
            blocks.append(block)
    for node in reversed(nodes):
        node.above = None
        node.shape = hash((node.tag, node.never, *(() if node.never else (child.shape for child in node.children))))
    return root, blocks


def _match(a: Node, b: Node, pairs: list) -> int:
    """Simple tree matching: the most nodes that two trees share in order; appends the aligned pairs."""
    if a.tag != b.tag or a.never != b.never:
        return 0
    pairs.append((a, b))
    if a.never:
        return 1
    left, right = a.children, b.children
    # Equal branches at either end belong together in a best alignment; only the middle is searched.
    short = min(len(left), len(right))
    head = next((i for i in range(short) if left[i].shape != right[i].shape), short)
    tail = next((i for i in range(short - head) if left[-1 - i].shape != right[-1 - i].shape), short - head)
    ends = [*zip(left[:head], right[:head]), *zip(left[len(left) - tail:], right[len(right) - tail:])]
    total = 1 + sum(_match(x, y, pairs) for x, y in ends)
    left, right = left[head:len(left) - tail], right[head:len(right) - tail]
    size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    below = {}
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            gain = 0
            if x.tag == y.tag and x.never == y.never:
                gain = 1
                if x.children or y.children:
                    below[i, j] = inner = []
                    gain = _match(x, y, inner)
            size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + gain)
    i, j = len(left), len(right)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.extend(below.get((i, j)) or [(left[i], right[j])])
    return total + size[len(left)][len(right)]


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def extract(pages: list[str]) -> list[str]:
    """The main text of pages of one host: blocks in page order, joined by line breaks.

    A block is template if it stands in the same place of the tree, with the same text, on
    every page.  What an article holds is never template, and a text equal to a template's
    stays wherever else it occurs.
    """
    parsed = [(tree, tuple(blocks)) for tree, blocks in map(parse, pages)]
    different = {blocks: tree for tree, blocks in parsed}
    template: dict[tuple, set[int]] = {blocks: set() for blocks in different}
    if len(different) >= LEAST_PAGES:
        (first, model), *others = different.items()
        same: dict[Node, list[tuple[tuple, Node]]] = {node: [(first, node)] for node in _walk(model) if node.blocks and not node.in_article}
        for blocks, other in others:
            pairs: list = []
            _match(model, other, pairs)
            for a, b in pairs:
                if a in same and [x[1] for x in a.blocks] == [x[1] for x in b.blocks]:
                    same[a].append((blocks, b))
        for twins in same.values():
            if len(twins) == len(different):
                for blocks, node in twins:
                    template[blocks].update(place for place, _ in node.blocks)
    return ["\n".join(block for place, block in enumerate(blocks) if place not in template[blocks]) for _, blocks in parsed]


def _extract_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def result(group: pd.DataFrame) -> pd.DataFrame:
        texts = extract(group["html"].tolist())
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    waiting = None
    for frame in frames:
        waiting = frame if waiting is None else pd.concat([waiting, frame], ignore_index=True)
        run = (waiting["host"] != waiting["host"].shift()).cumsum()
        # No host leaves a rest of a few pages, which would be too few to learn from.
        groups = [g.iloc[part] for _, g in waiting.groupby(run)
                  for part in np.array_split(np.arange(len(g)), max(1, len(g) // GROUP_PAGES))]
        for group in groups[:-1]:
            yield result(group)
        waiting = groups[-1].reset_index(drop=True) if groups else None
    if waiting is not None and len(waiting):
        yield result(waiting)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Blocks are separated by a line break.  A null or empty page gives an empty text.
    Pages without a readable host form one group of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    dealt = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
             .withColumn("lot", F.xxhash64("page_id", "url")))
    return (dealt.repartitionByRange("host", "lot").sortWithinPartitions("host", "lot")
            .mapInPandas(_extract_groups, "page_id long, url string, text string, n_chars long"))


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, root, "pages"))
