"""Main text of web pages by a minimum cut between article and boilerplate.

A page is read into text blocks.  A logistic regression gives the odds that a
block belongs to the article, from its wording and what surrounds it.  It
learns from pages whose article has an element of its own, without seeing that
element.  The costs of both labels are the capacities of a block's edges to
the two terminals.  Blocks that follow each other or have the same grandparent
are tied by smoothness edges, stronger the closer they are in the document
tree.  The minimum cut gives the labelling with the lowest total cost, so one
odd paragraph stays with its neighbours while a marked advert between two
paragraphs still falls out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_package

#: Comments, declarations, tags (quoted attributes may hold ">") and text.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the page: those whose content is not markup, and the others.
RAW = frozenset("script style textarea title iframe".split())
HIDDEN = frozenset("noscript template object svg math canvas audio video select button datalist".split())
#: Comments, whole raw elements, and the tags of hidden elements.
HIDDEN_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>]).*?(?:</\1\s*>|\Z)|"
                        rf"<(/?)({'|'.join(sorted(HIDDEN))})(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
#: A start tag of the key ends open elements of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Names in class, id and role attributes that mark boilerplate or the article.
BOILERPLATE = re.compile(r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|foot|side-?bar|"
                         r"aside|widget\w*|related|recommend\w*|share|sharing|social|cookies?\w*|consent|notices?|alert|gdpr|popup|modal|overlay|newsletter|"
                         r"subscri\w*|signup|login|search\w*|comments?\w*|respond|replies|reply|disqus|toolbar|pagination|pager|copyright|legal|"
                         r"contentinfo|complementary|navigation|hidden|print-?only|skip\w*|tags?|meta|byline)(?![a-z])")
ARTICLE = re.compile(r"(?<![a-z])(?:article\w*|main|content|post-?(?:body|content|text)?|entry\w*|story\w*|body-?text|prose|text)(?![a-z])")
#: What an article element is named when it holds a reader's comment or a link to another article.
NOT_ARTICLE = re.compile(r"(?<![a-z])(?:comments?|reply|replies|related|teaser|promo\w*|sponsor\w*|ads?)(?![a-z])")
#: Layout names that only tell what a page has elsewhere.
LAYOUT = re.compile(r"(?<![a-z])(?:has|with|without|no|is)-\S+")
#: Features of a block and their log-odds before any page is seen; labelled pages move them.
FEATURES = {"any": 0.0, "marked article": 2.0, "boilerplate": -8.0, "links": -4.0, "sentence": 1.0,
            "words": 0.5, "paragraph": 1.0, "heading": 0.5, "item": -0.5}
PRIOR = np.array(list(FEATURES.values()))
#: How firmly the odds from before are held, in squared deviations of the coefficients.
FIRMNESS = 1.0
#: Log-odds that an article element around a block adds.
IN_ARTICLE = 3.0
#: Pages that the regression learns from, about; they are drawn by a hash of their markup.
MAX_LABELLED = 2000
MARKED = {"nav": "boilerplate", "footer": "boilerplate", "aside": "boilerplate", "form": "boilerplate", "header": "boilerplate",
          "menu": "boilerplate", "dialog": "boilerplate", "article": "article", "main": "article"}
#: Strength of the tie between neighbours with the same parent.
TIE = 3.0


class Element(NamedTuple):
    """An open element.  An inline one has the values of the element around it, except for ``tag`` and ``mark``."""

    tag: str
    mark: str
    block_tag: str
    number: int
    parent: int
    depth: int
    place: int


class Block(NamedTuple):
    """``features`` as in ``FEATURES``; ``parent`` numbers the grandparent and ``steps`` are those from the block before."""

    text: str
    features: tuple[float, ...]
    mark: str
    parent: int
    steps: int


def _mark(tag: str, attributes: str, inside: str) -> str:
    """What an element says about its content; the article's own header is part of the article."""
    if inside == "boilerplate" or tag in ("body", "html") or tag == "header" and inside != "start":
        return inside
    names = ""
    if "=" in attributes:
        names = LAYOUT.sub("", " ".join("".join(m) for m in NAMES.findall(attributes)).lower().replace("_", "-"))
    if tag in MARKED:
        return "boilerplate" if NOT_ARTICLE.search(names) else MARKED[tag]
    if BOILERPLATE.search(names):
        return "boilerplate"
    return "marked article" if inside == "start" and ARTICLE.search(names) else inside


def _hidden_ends(page: str) -> dict[int, int]:
    """Where each hidden element that has an end tag starts and ends; markup may leave the end tag out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for m in HIDDEN_TAG.finditer(page):
        _, closing, tag, attributes = m.groups()
        if tag is None:
            continue
        starts = opened.setdefault(tag.lower(), [])
        if not closing:
            if not _is_empty(tag.lower(), attributes):
                starts.append(m.start())
        elif starts:
            ends[starts.pop()] = m.end()
    return ends


def _is_empty(tag: str, attributes: str) -> bool:
    """Whether a start tag is a whole element; only drawings and formulas can close themselves."""
    return tag in ("svg", "math") and attributes.endswith("/")


def read_blocks(page: str) -> list[Block]:
    """The visible text blocks of a page in order; broken markup is read as far as it goes."""
    blocks: list[Block] = []
    stack = [Element("", "start", "", 0, 0, 0, 0)]
    places: dict[str, list[int]] = {}
    words: list[str] = []
    linked = number = at = before = lowest = 0
    hidden_ends: dict[int, int] | None = None

    def close_block() -> None:
        nonlocal linked, before, lowest
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            inside = stack[-1]
            tag, mark = inside.block_tag, inside.mark
            features = (1.0, float(mark == "marked article"), float(mark == "boilerplate"), min(1.0, linked / len(text)),
                        float(text[-1] in ".!?…:;\"'”»。"), min(3.0, log1p(text.count(" ")) / 1.5),
                        float(tag in ("p", "blockquote", "pre")), float(tag[:1] == "h"), float(tag == "li"))
            blocks.append(Block(text, features, mark, inside.parent, before + inside.depth - 2 * lowest))
            before = lowest = inside.depth
        words.clear()
        linked = 0

    def close_elements(first: int) -> None:
        nonlocal lowest
        while len(stack) > first:
            places[stack.pop().tag].pop()
        lowest = min(lowest, stack[-1].depth)

    while m := TOKEN.match(page, at):
        at = m.end()
        closing, tag, attributes = m.groups()
        if tag is None:
            if m[0][:2] not in ("<!", "<?"):
                words.append(m[0])
                linked += len(m[0]) * bool(places.get("a"))
            continue
        tag = tag.lower()
        if tag == "br":
            words.append(" ")
        elif tag in VOID:
            if tag == "hr":
                close_block()
        elif closing:
            if tag not in INLINE:
                close_block()
            # An inline end tag does not reach beyond the block that it is in.
            if places.get(tag) and (tag not in INLINE or places[tag][-1] > stack[-1].place):
                close_elements(places[tag][-1])
        elif tag == "head":
            # All that a head may hold is hidden or void, so anything else belongs to the body, whose tag is optional.
            close_block()
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = len(page) if end is None else end.end()
        elif tag in HIDDEN:
            if hidden_ends is None:
                hidden_ends = _hidden_ends(page)
            at = hidden_ends.get(m.start(), at)
        else:
            if tag not in INLINE:
                close_block()
                ended = ENDS.get(tag, set()) | {"p"}
                while len(stack) > 1 and (stack[-1].tag in INLINE or stack[-1].tag in ended):
                    close_elements(len(stack) - 1)
            number += 1
            if not attributes.endswith("/") or tag not in INLINE:
                inside = stack[-1]
                mark = _mark(tag, attributes, inside.mark)
                places.setdefault(tag, []).append(len(stack))
                stack.append(inside._replace(tag=tag, mark=mark) if tag in INLINE else
                             Element(tag, mark, tag, number, inside.number, inside.depth + 1, len(stack)))
    close_block()
    return blocks


def minimum_cut(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``gain`` is a node's source capacity less its sink capacity; ``ties`` are
    undirected edges with capacities.  Blocking flows on shortest paths from
    nodes with gain left to nodes with loss left.
    """
    left, graph = list(gain), [[] for _ in gain]
    for a, b, capacity in ties:
        forward, back = [b, capacity, None], [a, capacity, None]
        forward[2], back[2] = back, forward
        graph[a].append(forward)
        graph[b].append(back)
    while True:
        level = {i: 0 for i, x in enumerate(left) if x > 1e-9}
        queue, reached = list(level), False
        for node in queue:
            reached = reached or left[node] < -1e-9
            for edge in graph[node]:
                if edge[1] > 1e-9 and edge[0] not in level:
                    level[edge[0]] = level[node] + 1
                    queue.append(edge[0])
        if not reached:
            return [i in level for i in range(len(gain))]
        tried = [0] * len(gain)
        for start in [i for i, x in level.items() if x == 0]:
            path: list[list] = []
            node = start
            while left[start] > 1e-9:
                if left[node] < -1e-9:
                    flow = min([left[start], -left[node], *(e[1] for e in path)])
                    left[start] -= flow
                    left[node] += flow
                    for edge in path:
                        edge[1] -= flow
                        edge[2][1] += flow
                    path, node = [], start
                elif tried[node] == len(graph[node]):
                    if not path:
                        break
                    node = path.pop()[2][0]
                    tried[node] += 1
                else:
                    edge = graph[node][tried[node]]
                    if edge[1] > 1e-9 and level.get(edge[0]) == level[node] + 1:
                        path.append(edge)
                        node = edge[0]
                    else:
                        tried[node] += 1


def main_text(page: str | None, odds: np.ndarray = PRIOR) -> str:
    """The article of one page, its blocks joined by an empty line; empty if there is none."""
    blocks = read_blocks(page or "")
    # Costs of the labels "other" and "article" are log(1 + e^x) and log(1 + e^-x); their difference is x.
    gain = [sum(w * x for w, x in zip(odds, b.features)) + IN_ARTICLE * (b.mark == "article") for b in blocks]
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE / (1 + block.steps)))
        sibling = last.get(block.parent)
        if sibling is not None and sibling < i - 1:
            ties.append((sibling, i, TIE / 2))
        last[block.parent] = i
    kept = minimum_cut(gain, ties)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def fit_odds(pages: DataFrame, source: str = "html", limit: int = MAX_LABELLED) -> np.ndarray:
    """Log-odds of the block features, learnt from about ``limit`` pages.

    A page with an article element labels its own blocks: those in the element
    and not marked as boilerplate are article text.  Where no page has one,
    the odds stay as they are in ``FEATURES``.
    """
    ship_package(pages.sparkSession)
    names = [f"f{i}" for i in range(len(PRIOR))]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in batch.column(0):
                blocks = read_blocks(page.as_py())
                if any(b.mark == "article" for b in blocks):
                    rows += [(*b.features, float(b.mark == "article")) for b in blocks]
            # Rounded, so that equal blocks can be counted and the table has a bounded size.
            table = np.round(np.array(rows).reshape(-1, len(PRIOR) + 1) * 4) / 4
            yield pa.record_batch(list(table.T), [*names, "label"])

    share = min(1.0, limit / max(1, pages.count()))
    drawn = pages.select(source).where(F.col(source).isNotNull() & (F.pmod(F.xxhash64(source), F.lit(1 << 20)) < share * (1 << 20)))
    counted = (drawn.mapInArrow(tally, ", ".join(f"{n} double" for n in [*names, "label"]))
               .groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("n")).orderBy(*names, "label").toArrow())
    if not len(counted):
        return PRIOR
    table = np.column_stack([c.to_numpy() for c in counted.columns])
    x, label, n = table[:, :-2], table[:, -2], table[:, -1]
    odds = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ odds, -30, 30)))
        slope = x.T @ (n * (label - p)) - FIRMNESS * (odds - PRIOR)
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + FIRMNESS * np.eye(len(odds)), slope)
        odds = odds + step * min(1.0, 2 / np.abs(step).max(initial=1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return odds


def extract_main_text(pages: DataFrame, source: str = "html", text: str = "text", odds: np.ndarray | None = None) -> DataFrame:
    """Add the column ``text`` with the main text of each page's whole ``source``.

    ``odds`` come from ``fit_odds``, by default of the same pages.  Null and
    empty pages give an empty text, and an empty table an empty result.  A
    column already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    learnt = fit_odds(pages, source) if odds is None else odds

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), learnt) for page in batch], pa.string())

    return pages.withColumn(text, extracted(F.col(source)))
