"""Main text of web pages by a tree-structured graphical model over the DOM.

Each element and each run of text is a node that either belongs to the main
text (or holds some of it) or does not. Node scores come from tags, class and id
words, the amount of text and its share of links; potentials connect each node
with its parent.
Sum-product messages pass once from the leaves to the root and once back and
give every node's exact marginal; text whose marginal is at least one half is
the page's main text. The weights are trained on labelled pages, with the same
messages giving the gradient.

Executors parse and judge whole pages in Arrow batches; a page never leaves its
task, and parsing and messages are linear in its length.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.html_examples import labelled_pages
from saleslake.plans.tables import load
from saleslake.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.S,
)
NAMED = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PART = re.compile(r"[a-z]+")
#: Elements whose content is no markup or is never shown.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
HIDDEN = {"head", "script", "style", "title", "template", "svg", "math", "iframe", "object", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: An opening tag on the left ends an open element on the right, unless an element of the third kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
CLOSES_P = ({"p"}, {"table", "td", "th", "button", "object"})

#: How much a part that doesn't belong may say against its parent, which can be a short article with much furniture of its own.
LEAST_EDGE = -2.5


@dataclass
class Page:
    """Nodes in page order; a parent always stands before its children."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)  # "" for a run of text
    features: list[list[str]] = field(default_factory=list)
    marks: list[str] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)
    blocks: dict[int, int] = field(default_factory=dict)  # the block each run of text stands in

    def add(self, parent: int, tag: str, features: list[str], mark: str = "") -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.features.append(features)
        self.marks.append(mark or (self.marks[parent] if parent >= 0 else ""))
        return len(self.parents) - 1


def parse(html: str) -> Page:
    """The page's tree; unclosed and stray tags are treated as browsers do in the common cases."""
    page = Page()
    stack = [page.add(-1, "#page", ["#page"])]
    still_open: Counter[str] = Counter()
    block = at = 0

    def text(piece: str) -> None:
        if piece and not any(still_open[h] for h in HIDDEN if h in still_open):
            size = min(5, len(piece) // 40)
            node = page.add(stack[-1], "", ["#text", f"#text<{page.tags[stack[-1]]}", f"#size{size}"])
            page.texts[node], page.blocks[node] = unescape(piece), block

    def close(tags: set[str], barriers: set[str]) -> None:
        if not any(still_open[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = page.tags[stack[depth]]
            if tag in tags:
                for node in stack[depth:]:
                    still_open[page.tags[node]] -= 1
                del stack[depth:]
                return
            if tag in barriers:
                return

    while m := MARKUP.search(html, at):
        text(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            block += 1
        if m[1]:
            close({tag}, set() if tag not in INLINE else {"p", "div", "li", "td", "article", "section", "body"})
            continue
        if tag in ENDS:
            close(*ENDS[tag])
        elif tag not in INLINE and tag not in VOID:
            close(*CLOSES_P)
        if tag == "br":
            text(" ")
        if tag in VOID:
            continue
        features, mark = [f"<{tag}"], ""
        for name, *values in NAMED.findall(m[3]):
            value = "".join(values)
            if name.lower() == "data-main":
                mark = value
            else:
                features += [f".{w}" for w in PART.findall(value.lower())]
        stack.append(page.add(stack[-1], tag, features, mark))
        still_open[tag] += 1
        if tag in RAW:
            end = re.compile(f"</{tag}\\b", re.I).search(html, at)
            stop = end.start() if end else len(html)
            text(html[at:stop])
            at = stop
    text(html[at:])
    _measure(page)
    return page


def _measure(page: Page) -> None:
    """Adds to each element how much text it holds and how much of that is links, which menus without a telling name consist of."""
    amount, linked = [0] * len(page.parents), [0] * len(page.parents)
    inside = Counter(page.parents[1:])
    for i in range(len(page.parents) - 1, 0, -1):
        if i in page.texts:
            amount[i] = len(page.texts[i].strip())
        elif page.tags[i] == "a":
            linked[i] = amount[i]
        amount[page.parents[i]] += amount[i]
        linked[page.parents[i]] += linked[i]
        # An element around a single other one says nothing new.
        if i not in page.texts and page.tags[i] not in INLINE and (inside[i] != 1 or i + 1 in page.texts):
            share = "none" if not linked[i] else "all" if linked[i] >= 0.8 * amount[i] else "some"
            page.features[i] += [f"#links-{share}", f"#amount{min(5, (amount[i] // 40).bit_length())}"]


def _log_sum(a: float, b: float) -> float:
    return a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))


@dataclass
class MainTextModel:
    """Log potentials: of features for belonging to the main text, and of (parent, child) states.

    By definition nothing inside a node that holds no main text belongs to it,
    so that pair of states starts, and stays, next to impossible.
    """

    weights: dict[str, float] = field(default_factory=dict)
    edges: list[list[float]] = field(default_factory=lambda: [[0.0, -30.0], [0.0, 1.0]])

    def marginals(self, page: Page) -> tuple[list[float], list[list[float]]]:
        """Each node's probability of belonging to the main text; expected counts of (parent, child) states."""
        n, parents, (e0, e1) = len(page.parents), page.parents, self.edges
        zero = [0.0] * n
        one = [sum(self.weights.get(f, 0.0) for f in found) for found in page.features]
        up = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):  # upward: children before parents
            up[i] = (_log_sum(zero[i] + e0[0], one[i] + e0[1]), _log_sum(zero[i] + e1[0], one[i] + e1[1]))
            zero[parents[i]] += up[i][0]
            one[parents[i]] += up[i][1]
        seen = [[0.0, 0.0], [0.0, 0.0]]
        p = [0.0] * n
        p[0] = exp(one[0] - _log_sum(zero[0], one[0]))
        for i in range(1, n):  # downward: what the rest of the page says about the parent, given to the child
            above = p[parents[i]]
            from0, from1 = exp(one[i] + e0[1] - up[i][0]), exp(one[i] + e1[1] - up[i][1])
            p[i] = (1 - above) * from0 + above * from1
            seen[0][0] += (1 - above) * (1 - from0)
            seen[0][1] += (1 - above) * from0
            seen[1][0] += above * (1 - from1)
            seen[1][1] += above * from1
        return p, seen

    def extract(self, html: str | None) -> str:
        """The main text: white space within a block is one space, blocks are joined by a line feed."""
        page = parse(html or "")
        if not page.texts:
            return ""
        p, _ = self.marginals(page)
        blocks: dict[int, list[str]] = {}
        for node, piece in page.texts.items():
            if p[node] >= 0.5:
                blocks.setdefault(page.blocks[node], []).append(piece)
        return "\n".join(filter(None, (" ".join("".join(pieces).split()) for pieces in blocks.values())))


def _truth(page: Page) -> list[int]:
    """A node belongs if it is marked main, or if anything inside it is."""
    truth = [int(mark == "1") for mark in page.marks]
    for i in range(len(truth) - 1, 0, -1):
        truth[page.parents[i]] |= truth[i]
    return truth


def train(labelled: list[str], epochs: int = 20, rate: float = 1.0) -> MainTextModel:
    """Gradient ascent on the likelihood of the marks of ``labelled`` pages (see ``html_examples``).

    Each weight's steps shrink with the gradients it has seen, so that a long
    page with many nodes of a kind does not outweigh all others. Pages come in
    another order each time, and the weights after the later half of the epochs
    are averaged, so that the last pages don't decide.
    """
    model = MainTextModel()
    seen: Counter[str] = Counter()
    pages = [(page, _truth(page)) for page in map(parse, labelled)]
    order, later = random.Random(5), []
    for epoch in range(epochs):
        order.shuffle(pages)
        for page, truth in pages:
            p, expected = model.marginals(page)
            slopes: Counter[str] = Counter()
            for i, found in enumerate(page.features):
                for f in found:
                    slopes[f] += truth[i] - p[i]
            for f, slope in slopes.items():
                seen[f] += slope * slope
                model.weights[f] = model.weights.get(f, 0.0) + rate * slope / (1 + seen[f]) ** 0.5
            for i in range(1, len(truth)):
                expected[truth[page.parents[i]]][truth[i]] -= 1
            for b in (0, 1):
                seen[f"edge{b}"] += expected[1][b] ** 2
                model.edges[1][b] -= rate * expected[1][b] / (1 + seen[f"edge{b}"]) ** 0.5
            model.edges[1][0] = max(model.edges[1][0], LEAST_EDGE)
        if 2 * epoch >= epochs:
            later.append((dict(model.weights), list(model.edges[1])))
    weights = {f: sum(w.get(f, 0.0) for w, _ in later) / len(later) for f in model.weights}
    return MainTextModel(weights, [model.edges[0], [sum(e[b] for _, e in later) / len(later) for b in (0, 1)]])


def extract(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (columns page_id, url and html; others are ignored).

    The text is empty if the page is null, empty or has no main text.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))  # one weight per feature seen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [shared.value.extract(h.as_py()) for h in b.column(2)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long"), "url", "html")
    return source.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract(load(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
