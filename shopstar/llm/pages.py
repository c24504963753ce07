"""Main text of web pages by a graphical model over the DOM tree.

Each block element and each run of text is a node whose hidden label says whether it is content.
A node's label depends on its parent's; its tag, its class and id words, and for text the length,
share of links and final punctuation depend on its label. Counts over labelled pages give these
probabilities. On a page, one sum-product pass up the tree and one down give every node's exact
marginal, and text whose marginal for content is at least one half is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import exp, log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.batches import extended, pieces
from shopstar.session import ship_package

TAG = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LABEL = re.compile(r"""\bdata-label="(content|other)\"""")
#: Elements whose inside is never text of the page.
SILENT = frozenset("script style template noscript svg iframe head select textarea button object canvas math".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta
link q ruby rp rt s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements that hold content and boilerplate alike, so their tag alone says nothing.
NEUTRAL = frozenset("html body div p ul ol li dl dt dd table tbody tr td th h1 h2 h3 h4 h5 h6 section blockquote".split())
EMPTY = frozenset("area base col embed hr param source track".split())
#: An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

Node = tuple[int, list[str], str, str]  # parent, features, text, label


def read_nodes(page: str) -> list[Node]:
    """The block elements and text runs of a page in document order; parents come before children."""
    nodes: list[Node] = [(-1, [], "", "")]
    stack = [(0, "#page", "")]
    run: list[str] = []
    links = linked = at = 0
    skip = ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            size = len(text)
            share = min(4, 4 * linked // size)
            nodes.append((stack[-1][0], [f"size={min(8, size.bit_length())}", f"links={share}",
                                         f"stop={text[-1] in '.!?:'}"], text, stack[-1][2]))
        run.clear()
        linked = 0

    for m in TAG.finditer(page, 0, page.rfind(">") + 1):  # behind the last > no tag can end
        if not skip and m.start() > at:
            run.append(piece := page[at : m.start()])
            linked += len(piece) if links else 0
        at = m.end()
        name = (m[2] or "").lower()
        if skip:
            if m[1] and name == skip or skip == "head" and name == "body":
                skip = ""
            if skip or name != "body":
                continue
        if not name:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if m[1] else 1
            elif name == "br":
                run.append(" ")
            continue
        flush()
        links = 0
        if m[1]:
            if any(tag == name for _, tag, _ in stack):
                while stack.pop()[1] != name:
                    pass
        elif name in SILENT:
            if not m[3].endswith("/"):
                skip = name
                if name in ("script", "style"):
                    end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                    at = end.start() if end else len(page)
        elif name not in EMPTY:
            closed = ENDS.get(name, {"p"})
            while stack[-1][1] in closed:
                stack.pop()
            words = {w for found in NAMES.findall(m[3]) for w in re.findall("[a-z]+", "".join(found).lower())} if m[3] else ()
            label = LABEL.search(m[3]) if "data-label" in m[3] else None
            features = [*([] if name in NEUTRAL else [f"tag={name}"]), *(f"name={w}" for w in sorted(words))]
            nodes.append((stack[-1][0], features, "", label[1] if label else stack[-1][2]))
            stack.append((len(nodes) - 1, name, nodes[-1][3]))
    if not skip and at < len(page):
        run.append(page[at:].partition("<!--")[0])
    flush()
    return nodes


class ContentModel:
    """Label probabilities from pages whose elements carry ``data-label="content"`` or ``"other"``.

    A label holds for an element and all below it up to the next label; without one it is other.
    """

    def __init__(self, labelled: Iterable[str], smoothing: float = 0.5):
        seen, moves, totals = {0: Counter(), 1: Counter()}, Counter(), Counter()
        for page in labelled:
            nodes = read_nodes(page)
            labels = [int(node[3] == "content") for node in nodes]
            for (parent, features, text, _), y in zip(nodes, labels, strict=True):
                seen[y].update(features)
                totals[text != "", y] += 1
                if parent >= 0:
                    moves[text != "", labels[parent], y] += 1

        def share(feature: str, y: int) -> float:
            return (seen[y][feature] + smoothing) / (totals[not feature.startswith(("tag=", "name=")), y] + 2 * smoothing)

        self.evidence = {f: log(share(f, 1) / share(f, 0)) for f in {*seen[0], *seen[1]}}
        #: P(label | parent's label), for elements and for runs of text
        self.move = [[[(moves[text, a, b] + smoothing) / (moves[text, a, 0] + moves[text, a, 1] + 2 * smoothing)
                       for b in (0, 1)] for a in (0, 1)] for text in (False, True)]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """P(content) of every node given the whole page."""
        known = self.evidence
        own = [max(-30.0, min(30.0, sum(known.get(f, 0.0) for f in node[1]))) for node in nodes]
        children = Counter(node[0] for node in nodes)
        votes, up, below = [0.0] * len(nodes), [(1.0, 1.0)] * len(nodes), [1.0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            # Siblings are alike, so n of them count as the square root of n that tell about their parent independently.
            b = below[i] = exp(max(-400.0, min(400.0, own[i] + votes[i] / sqrt(children[i] or 1))))
            (t00, t01), (t10, t11) = self.move[nodes[i][2] != ""]
            up[i] = m0, m1 = t00 + t01 * b, t10 + t11 * b
            if i:
                votes[nodes[i][0]] += log(m1 / m0)
        out = [0.0] * len(nodes)
        out[0] = below[0] / (1 + below[0])
        for i in range(1, len(nodes)):
            p, (m0, m1), b = out[nodes[i][0]], up[i], below[i]
            (_, t01), (_, t11) = self.move[nodes[i][2] != ""]
            out[i] = (1 - p) * t01 * b / m0 + p * t11 * b / m1
        return out

    def main_text(self, page: str | None) -> str:
        nodes = read_nodes(page or "")
        return "\n\n".join(n[2] for n, p in zip(nodes, self.marginals(nodes), strict=True) if n[2] and p >= 0.5)


#: A starter set of labelled pages: layouts are composed from these elements, "tag names".
CONTENT = ("article", "article post", "main", "div post content", "div entry content", "section story body",
           "div article body", "div main text", "article entry", "div content")
OTHER = ("nav", "nav menu", "header", "header site header", "footer", "footer site footer", "aside", "aside sidebar",
         "div ad", "div ads banner", "div advert", "div advertisement", "div sponsored promo", "div menu navbar",
         "div breadcrumb", "div header masthead", "div footer copyright", "div sidebar widget", "div related recommended",
         "div popular trending", "div tags share social", "div cookie notice", "div notice alert", "div consent gdpr popup",
         "div modal overlay", "div newsletter subscribe signup", "form", "form search login", "section comments",
         "div comments comment", "div comment reply respond", "ul comment list", "div disqus thread", "div pagination pager")


def starter_pages() -> list[str]:
    """Labelled pages that put every kind of boilerplate beside and inside every kind of article."""
    prose = ("A long paragraph tells the story in full, names who was there, and ends with what they found out. " * 3,
             "It rained.", "A second paragraph adds what happened on the next day, as seen from the hill.", "Then they left")
    short = ("Home", "News", "About us", "Buy now!", "Log in", "Share", "(c) 2024 The site", "Accept all", "More stories")
    brief_prose = ("Yes.", "He left at ten.", "Why?", "Rain, wind and snow")
    pages = []
    for i, other in enumerate(OTHER):
        for j, main in enumerate(CONTENT):
            def element(spec: str, inside: str, label: str) -> str:
                tag, _, names = spec.partition(" ")
                return f'<{tag} class="{names}" data-label="{label}">{inside}</{tag}>'

            text = prose[(i + j) % 4 if i % 4 == 0 else 2]
            brief = short[(i + j) % 9]
            links = "".join(f'<li><a href="/{k}">{short[(i + k) % 9]}</a></li>' for k in range(4))
            heading = f"<h{1 + (i + j) % 3}>More for you</h{1 + (i + j) % 3}>"
            inside = (f"<ul>{links}</ul>", f"{heading}<p>{text}</p><p>{prose[2]}</p>", text, brief, f"<h1>{brief}</h1>{text}",
                      f"<p>{text}</p><p>{prose[j % 4]}</p>",
                      f"{heading}<ul><li>{text}</li><li>{prose[2]}</li></ul><p>{brief}</p>")[(i + 2 * j) % 7]
            block, further = element(other, inside, "other"), element(OTHER[(i + 7 * j + 1) % len(OTHER)], text, "other")
            story = "".join(f"<p>{(*prose, prose[0], *brief_prose)[(i + k) % 9]}</p>" for k in range(7))
            story = f"<h1>What happened</h1>{story}<h2>Later</h2><ul><li>One thing.</li><li>Another</li></ul>" \
                    f"<blockquote><p>{prose[2]}</p></blockquote>{text if j % 3 == 0 else ''}"
            if (i + j) % 3 == 0:
                nested = (element(OTHER[(i + 5 * k + 3) % len(OTHER)], brief, "other") for k in range(5))
                story = "".join(nested) + story + block
            article = element(main, story, "content")
            wrapped = f'<div class="wrapper page container">{article}</div>' if j % 2 else article
            pages.append(f"<html><body>{block if (i + j) % 3 else ''}{wrapped}{further}</body></html>")
            if j == i % len(CONTENT):  # plain pages have their text right in the body, with lists of links
                pages.append(f'<html><body data-label="content">{block}{story}<ul>{links}</ul>{text}{further}</body></html>')
    return pages


def extract_main_text(pages: DataFrame, labelled: Iterable[str] | None = None, markup: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page: blocks in page order, joined by an empty line.

    Character references are decoded and white space inside a block becomes one space. Null and
    empty pages, and pages without content, give an empty text. ``labelled`` are pages to learn from,
    marked as ``ContentModel`` says; by default a starter set of common layouts. Rows are independent;
    a column already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("text")
    model = ContentModel(starter_pages() if labelled is None else labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, markup):
            text = pa.array([model.main_text(page) for page in batch.column(markup).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "text"])

    return pages.mapInArrow(run, extended(pages, "text string"))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points for every page."""
    found = extract_main_text(pages.select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
