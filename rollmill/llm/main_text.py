"""The main text of web pages, separated from menus, adverts and the like by a minimum cut.

A page is read into blocks: runs of text between the tags that start or end a block. A
linear classifier gives each block a cost of being cut off as boilerplate or of being kept
as content. It looks at the elements around a block (their tags, roles and class names, see
the word lists below), its length, its share of linked text and how it ends. These costs are
the capacities of edges to two terminals. Neighbouring blocks and successive blocks of one
parent element are joined by smoothness edges, the stronger the closer they are in the
document tree. The maximum flow between the terminals finds the cheapest labelling: short
paragraphs stay with the article around them, and lone sentences go with their menu.

The text of the kept blocks is joined in page order by one space, with character references
decoded and white space made one space. Scripts, styles, the head and comments in the
markup are never text. A null or empty page, or one without content, gives an empty text.
Markup that isn't closed or closes nothing is read as browsers do: it hides no text. Each
row is treated by itself, so repeated rows give repeated results.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.tables import read_table, small_batches

TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never text of the page.
UNSEEN = set("script style title noscript template iframe textarea svg object select datalist audio video canvas".split())
#: Elements that don't interrupt a run of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr br math mi mn mo mrow msub msup mfrac msqrt mtext".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open, up to the nearest element of the last column.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Elements inside which an open paragraph stays open.
HOLDS_PARAGRAPH = set("td th table button object caption".split())

BOILERPLATE_TAGS = set("nav aside footer form button dialog menu fieldset label".split())
BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu"
    " breadcrumb breadcrumbs pagination pager toolbar topbar sidebar sidebars widget widgets rail related recommended"
    " recommendations trending popular footer copyright cookie cookies consent gdpr notice notices alert popup modal overlay"
    " banner newsletter subscribe subscription signup login search share sharing social comment comments disqus reply replies"
    " respond discussion feedback form".split()
)
#: These also count within longer words, such as "commentlist".
BOILERPLATE_PARTS = re.compile("advert|breadcrumb|comment|cookie|disqus|footer|navbar|newsletter|popup|sidebar|sponsor", re.I)
#: These mark a site's header, but an article may have a header of its own.
HEADER_WORDS = set("header masthead head logo".split())
CONTENT_WORDS = set("article content post entry story body text main prose".split())
#: What is named so lays out a page; its further names tell how.
LAYOUT_NAMES = set("page site layout wrapper wrap container row grid columns".split())
#: A class name that starts so says what a page has elsewhere.
ELSEWHERE = re.compile(r"^(?:has|with|no|without|is|not)(?![a-z])", re.I)
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
RIGHTS = re.compile(r"^\s*(?:©|\(c\)\s|copyright\b)|\ball rights reserved\b", re.I)
SENTENCE_END = tuple(".!?…。！？:;\"'”’»")

#: Costs, in units of capacity.
IN_BOILERPLATE = -60
IN_ARTICLE = 12
OUTSIDE_ARTICLE = -20
IN_CONTENT_CLASS = 6
LINKED = -16
LONG = 10  # at 300 characters and more
SENTENCE = 3
BARE = -4  # text directly in a container, not in a paragraph
RESERVED = -12
NEIGHBOUR, SIBLING = 2, 3


class Element:
    """A block-level element: where it hangs and what its tag and names say."""

    __slots__ = ("parent", "tag", "boilerplate", "header", "content", "article", "layout", "titled", "size")

    def __init__(self, parent: int, tag: str, attributes: str):
        self.parent, self.tag = parent, tag
        self.boilerplate = tag in BOILERPLATE_TAGS
        self.header = tag == "header"
        self.article = tag in ("article", "main")
        self.content = self.layout = False
        #: Whether it holds a main heading, and how many characters.
        self.titled, self.size = tag in ("h1", "main"), 0
        if not attributes or tag in ("html", "body"):
            return
        for name, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if name.lower() == "role":
                self.boilerplate |= value.lower() in BOILERPLATE_ROLES
                self.article |= value.lower() in ("main", "article")
                continue
            for one in value.split():
                if not ELSEWHERE.match(one):
                    words = {w.lower() for w in WORD.findall(one)}
                    self.boilerplate |= not words.isdisjoint(BOILERPLATE_WORDS) or bool(BOILERPLATE_PARTS.search(one))
                    self.header |= not words.isdisjoint(HEADER_WORDS)
                    self.content |= not words.isdisjoint(CONTENT_WORDS)
                    self.layout |= one.lower() in LAYOUT_NAMES


class Block:
    """A run of text, the element that holds it and how many of its characters are linked."""

    __slots__ = ("text", "element", "linked")

    def __init__(self, text: str, element: int, linked: int):
        self.text, self.element, self.linked = text, element, linked


def read_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks of text of a page in order, and its block-level elements, parents first."""
    elements = [Element(-1, "", "")]
    blocks: list[Block] = []
    stack = [("", 0)]  # open elements: tag, and the block-level element they are or lie in
    opened: Counter = Counter()
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append(Block(text, stack[-1][1], linked))
            pieces.clear()
        linked = 0

    def close(tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` is nearer."""
        if not any(opened[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                for tag, _ in stack[depth:]:
                    opened[tag] -= 1
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    at, end = 0, len(page)
    while at < end:
        found = TAG.search(page, at)
        text = page[at : found.start() if found else end]
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if opened["a"]:
                linked += len(text.strip())
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif closing:
                close({tag}, HOLDS_PARAGRAPH)
            elif tag not in VOID:
                if tag == "a":
                    close({"a"}, HOLDS_PARAGRAPH)
                stack.append((tag, stack[-1][1]))
                opened[tag] += 1
            continue
        if tag in UNSEEN:
            if not closing and not attributes.endswith("/"):
                rest = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                # Browsers, too, take all that follows an unclosed script or style for its content.
                at = rest.end() if rest else end if tag in ("script", "style", "title", "textarea") else at
            continue
        end_block()
        if closing:
            close({tag})
            continue
        if opened["p"]:
            close({"p"}, HOLDS_PARAGRAPH)
        if tag in CLOSES:
            close(*CLOSES[tag])
        if tag not in VOID:
            elements.append(Element(stack[-1][1], tag, attributes))
            stack.append((tag, len(elements) - 1))
            opened[tag] += 1
    end_block()
    return blocks, elements


def block_costs(blocks: list[Block], elements: list[Element]) -> list[int]:
    """For each block how much dearer it is to cut it off than to keep it; below 0 it is cheaper."""
    for block in blocks:
        elements[block.element].size += len(block.text)
    for element in reversed(elements[1:]):
        around = elements[element.parent]
        around.titled |= element.titled
        around.size += element.size
    boilerplate, article, content = [False], [False], [False]
    for element in elements[1:]:
        up = element.parent
        # The names of what holds the heading and most of the text are about the page as a whole.
        whole = (element.titled or element.layout) and 2 * element.size > elements[0].size
        own = element.tag in BOILERPLATE_TAGS or element.boilerplate and not whole
        own |= element.header and not article[up] and not whole
        boilerplate.append(boilerplate[up] or own)
        article.append(not boilerplate[-1] and (article[up] or element.article))
        content.append(content[up] or element.content)
    has_article = any(article)
    # A main heading before an article without one is that article's.
    has_heading = any(e.tag == "h1" and inside for e, inside in zip(elements, article))
    costs = []
    for block in blocks:
        at, size = block.element, len(block.text)
        cost = min(size, 300) * LONG // 300 + LINKED * min(block.linked, size) // size
        if boilerplate[at]:
            cost += IN_BOILERPLATE
        elif article[at]:
            cost += IN_ARTICLE
        elif has_article and (has_heading or elements[at].tag != "h1"):
            cost += OUTSIDE_ARTICLE
        elif content[at]:
            cost += IN_CONTENT_CLASS
        if block.text.endswith(SENTENCE_END):
            cost += SENTENCE
        tag = elements[at].tag
        if tag in PROSE:
            cost += 1
        elif tag not in ("", "body"):
            cost += BARE
        if size < 300 and RIGHTS.search(block.text):
            cost += RESERVED
        costs.append(cost)
    return costs


def smoothness(blocks: list[Block], elements: list[Element]) -> list[tuple[int, int, int]]:
    """Edges (block, block, capacity) between neighbours and successive blocks of one parent."""
    edges = []
    last_of_parent: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = elements[block.element].parent
        sibling = last_of_parent.get(parent)
        if i:
            edges.append((i - 1, i, NEIGHBOUR + (SIBLING if sibling == i - 1 else 0)))
        if sibling is not None and sibling != i - 1:
            edges.append((sibling, i, SIBLING))
        last_of_parent[parent] = i
    return edges


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the side of the source.

    A node with a positive cost has an edge of that capacity from the source, one with a
    negative cost an edge to the sink; ``edges`` hold in both directions. Flow runs along
    shortest paths, a whole level graph at a time. A node that could be on either side
    without changing the cut stays with the source.
    """
    n = len(costs)
    source, sink = n, n + 1
    links: list[list[int]] = [[] for _ in range(n + 2)]
    head: list[int] = []
    left: list[int] = []

    def link(a: int, b: int, there: int, back: int) -> None:
        links[a].append(len(head))
        head.append(b)
        left.append(there)
        links[b].append(len(head))
        head.append(a)
        left.append(back)

    for i, cost in enumerate(costs):
        if cost > 0:
            link(source, i, cost, 0)
        elif cost < 0:
            link(i, sink, -cost, 0)
    for a, b, capacity in edges:
        link(a, b, capacity, capacity)

    while True:
        # Distances to the sink over edges with capacity left.
        level = [-1] * (n + 2)
        level[sink] = 0
        queue = deque([sink])
        while queue:
            b = queue.popleft()
            for e in links[b]:
                a = head[e]
                if level[a] < 0 and left[e ^ 1]:
                    level[a] = level[b] + 1
                    queue.append(a)
        if level[source] < 0:
            return [level[i] < 0 for i in range(n)]
        following = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                # Go on from the first edge that is now full.
                full = next(k for k, e in enumerate(path) if not left[e])
                node = head[path[full] ^ 1]
                del path[full:]
                continue
            own = links[node]
            while following[node] < len(own):
                e = own[following[node]]
                if left[e] and level[head[e]] == level[node] - 1:
                    break
                following[node] += 1
            if following[node] < len(own):
                path.append(own[following[node]])
                node = head[path[-1]]
            elif path:
                node = head[path.pop() ^ 1]
                following[node] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The text of a page's article."""
    blocks, elements = read_blocks(page or "")
    kept = minimum_cut(block_costs(blocks, elements), smoothness(blocks, elements))
    return " ".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``column``; a column of this name is replaced."""
    small_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_ in batches:
            yield pd.Series([main_text(page) for page in pages_], dtype=object)

    return pages.withColumn("text", extracted(F.coalesce(F.col(column), F.lit(""))))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    texts = extract_main_text(read_table(spark, input_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
