"""Main text of web pages, found by a graphical model over the DOM tree.

Every element of a page is content or not. What an element looks like (tag,
class and id words, length of its text, share of links) speaks for one or the
other, and potentials between parent and child make neighbours agree. Passing
messages from the leaves to the root and back gives each element its exact
probability of being content; the text of the likely ones is the page's text.

The model is trained by counting over labelled pages. Two sources of labels
are joined: example pages in which the author marked the content, and pages
whose markup names it (``<article>`` or ``<main>``).

NULL and empty pages have an empty text. Malformed markup is read as browsers
do: paragraphs and list items close each other, scripts end at their own end
tag, a quote counts only after an equals sign, and what is left open ends with
the page. Repeated rows are extracted
once per row. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|"
                    r"<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "body", "html", "div"}
_CONTENT_TAGS = {"article", "main"}
_NEVER = {"nav", "header", "footer", "aside", "form", "script", "style"}

#: Labelled example pages for layouts that a corpus may lack; data-main marks the content, data-other what is not.
EXAMPLES = (
    "<body><header><h1>Site</h1><p>Welcome to our site</p></header><div class=content data-main><h2>A day out</h2>"
    "<p>We walked along the river all morning and came home late, tired and happy.</p><ul><li>bread</li><li>cheese and "
    "wine from the farm</li></ul></div><aside class=sidebar><h3>Popular</h3><ul><li><a>One</a></li></ul></aside>"
    "<footer><p>All rights reserved</p></footer></body>",
    "<body><div id=menu class=menu><a>Home</a><a>News</a></div><div class='cookie notice banner'><p>We use cookies to "
    "improve your visit to this site.</p><button>Accept</button></div><article data-main><h1>The vote</h1><p>The council "
    "voted on the plan after a long debate that lasted well into the night.</p><blockquote><p>It was close.</p>"
    "</blockquote><table><tr><td>Yes</td><td>12</td></tr></table><div class='ad advert promo sponsored' data-other><p>Buy "
    "two and get one free, only this week.</p></div><p>It takes effect in May.</p></article><section class='comments "
    "comment' id=comments><h3>Comments</h3><div class=comment><p>I could not agree more with what was said here, "
    "thank you.</p></div></section></body>",
    "<body><main data-main><section><h2>Method</h2><p>We measured every sample twice and took the mean of both "
    "values.</p><pre>x = 1</pre></section><form data-other class=newsletter><label>Mail</label><p>Sign up for our "
    "newsletter and never miss a story.</p></form><div class='related share social' data-other><h3>Read next</h3>"
    "<p><a>Ten more samples</a></p></div></main><div class=footer><p>Contact and imprint of the publisher</p></div></body>",
)


@dataclass
class Page:
    """Elements in page order: parent index, tag, name words, and the page's text runs (element, text)."""
    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["#page"])
    names: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read the block elements of a page and the text runs directly inside each; inline markup adds no element."""
    page, stack, links, at, opened = Page(), [0], 0, 0, Counter()

    def close(depth: int) -> None:
        opened.subtract(page.tags[i] for i in stack[depth:])
        del stack[depth:]

    while match := _TOKEN.match(source, at):
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            if match[0][0] != "<" or match[0] == "<":
                page.runs.append((stack[-1] if not links else -stack[-1] - 1, match[0]))
        elif tag in _RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            if tag == "br":
                page.runs.append((stack[-1], " "))
        elif closing:
            if opened[tag]:
                depth = len(stack) - 1
                while page.tags[stack[depth]] != tag:
                    depth -= 1
                close(depth)
                links = 0
        else:
            links = 0
            if page.tags[stack[-1]] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                close(len(stack) - 1)
            closes = _CLOSES.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1) if any(opened[other] for other in closes) else ():
                if page.tags[stack[depth]] in closes:
                    close(depth)
                    break
                if page.tags[stack[depth]] in _SCOPES:
                    break
            page.parents.append(stack[-1])
            page.tags.append(tag)
            values = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(match[3])).lower()
            marks = ("+main",) if "data-main" in match[3] else ("+other",) if "data-other" in match[3] else ()
            page.names.append((*_NAME_PART.findall(values), *marks))
            if tag not in _VOID:
                stack.append(len(page.tags) - 1)
                opened[tag] += 1
    return page


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element being content."""
    size, linked = [0] * len(page.tags), [0] * len(page.tags)
    for owner, text in page.runs:
        element = owner if owner >= 0 else -owner - 1
        length = len(text.split())
        size[element] += length
        linked[element] += length if owner < 0 else 0
    out = []
    for tag, names, words, links in zip(page.tags, page.names, size, linked):
        found = [f"tag {tag}", f"words {min(6, words.bit_length())}", *(f"name {n}" for n in set(names) if n[0] != "+")]
        if words:
            found.append(f"links {round(2 * links / words)}")
        out.append(found)
    return out


def labels(page: Page) -> list[int] | None:
    """1 for content, 0 for other elements; None for a page whose markup doesn't say."""
    marked = any("+main" in names for names in page.names)
    if not marked and not _CONTENT_TAGS & set(page.tags):
        return None
    out = [0] * len(page.tags)
    for i in range(1, len(page.tags)):
        starts = "+main" in page.names[i] if marked else page.tags[i] in _CONTENT_TAGS
        out[i] = int((out[page.parents[i]] or starts) and page.tags[i] not in _NEVER and "+other" not in page.names[i])
    return out


@dataclass
class TreeModel:
    """Log-potentials: of features for content, of the root, and between parent and child."""
    weights: dict[str, float]
    edges: np.ndarray

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element being content, by one pass of messages up the tree and one down."""
        own = [(0.0, sum(self.weights.get(f, 0.0) for f in found)) for found in features(page)]
        (e00, e01), (e10, e11) = self.edges.tolist()
        up, below = [(0.0, 0.0)] * len(own), [list(x) for x in own]
        for i in range(len(own) - 1, 0, -1):
            a, b = below[i]
            up[i] = (np.logaddexp(e00 + a, e01 + b), np.logaddexp(e10 + a, e11 + b))
            parent = below[page.parents[i]]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        belief = [tuple(below[0])]
        for i in range(1, len(own)):
            a, b = belief[page.parents[i]]
            a, b = a - up[i][0], b - up[i][1]
            belief.append((below[i][0] + np.logaddexp(a + e00, b + e10), below[i][1] + np.logaddexp(a + e01, b + e11)))
        return [float(1 / (1 + np.exp(min(700.0, a - b)))) for a, b in belief]


def fit(pages: list[str]) -> TreeModel:
    """Count features and parent-child labels over the labelled ones among ``pages`` and the examples."""
    seen, edges, classes = (Counter(), Counter()), np.full((2, 2), 0.5), [1.0, 1.0]
    for source, times in [(page, 1) for page in pages] + [(page, 5) for page in EXAMPLES]:
        page = parse(source)
        if (truth := labels(page)) is None:
            continue
        for i, found in enumerate(features(page)):
            classes[truth[i]] += times
            for name in found:
                seen[truth[i]][name] += times
            if i:
                edges[truth[page.parents[i]], truth[i]] += times
    weights = {name: float(np.log((seen[1][name] + 0.5) / classes[1]) - np.log((seen[0][name] + 0.5) / classes[0]))
               for name in seen[0].keys() | seen[1].keys()}
    return TreeModel(weights, np.log(edges / edges.sum(axis=1, keepdims=True)))


def main_text(source: str | None, model: TreeModel) -> str:
    """The page's content blocks, white space joined, separated by two line breaks."""
    if not source:
        return ""
    page = parse(source)
    content = [chance >= 0.5 for chance in model.marginals(page)]
    blocks, last = [], None
    for owner, text in page.runs:
        element = owner if owner >= 0 else -owner - 1
        if content[element]:
            if element != last:
                blocks.append([])
            blocks[-1].append(text)
        last = element
    texts = (_SPACES.sub(" ", html.unescape("".join(block))).strip() for block in blocks)
    return "\n\n".join(text for text in texts if text)


def extract(pages: DataFrame, training_pages: int = 400) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page.

    The model is fitted on at most ``training_pages`` pages of at most 200 kB,
    chosen by a hash of their id; every page is then extracted whole.
    """
    order = F.xxhash64("page_id")
    small = F.octet_length("html") <= 200_000
    chosen = stored(pages.filter(small).select("page_id").distinct().orderBy(order, "page_id").limit(training_pages), "page_ids")
    texts = (pages.filter(small).select("page_id", "html").join(F.broadcast(chosen), "page_id")
             .orderBy(order, "page_id", "html").limit(training_pages).collect())
    model = fit([row["html"] for row in texts])

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(source, model) for source in sources], dtype=object)

    return (pages.select("page_id", "url", F.pandas_udf(run, "string")("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
