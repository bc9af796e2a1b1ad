"""Main text of web pages, by paths that the pages of a host agree on.

Pages of one host share a template. Each page scores its containers by the
running text they hold; the scores are votes for the containers' paths of
tags and classes, added up per host. The winning path is widened to the
outermost container that adds no text from beside the article. Then every
page is read again and the text under its host's path is taken.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.versions import write_version
from ledgerloom.session import run_folder

# Elements whose content is never shown or never running text.
HIDDEN = "script style noscript template svg title select textarea iframe object canvas".split()
# Elements beside the article, and whole names in a class, id or role that mark such places.
BESIDE = set("nav footer aside form button dialog menu".split())
BESIDE_WORDS = set(
    """ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb
    breadcrumbs sidebar aside footer header masthead cookie cookies consent notice notices popup modal newsletter
    subscribe signup login social share sharing related recommended comment comments reply replies disqus pagination
    widget navigation-menu main-nav site-nav site-header site-footer page-header page-footer cookie-banner
    comment-list comments-area share-buttons related-posts banner-ad contentinfo complementary""".split()
)
# Places that may well hold more text than a short article.
APART = set("nav footer aside menu button comment comments comment-list comments-area reply replies disqus".split())
WHOLE = set("html body main article".split())  # never beside the article by their own names
INLINE = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span
    strike strong sub sup time tt u var wbr br""".split()
)
VOID = set("head area base br col embed hr img input link meta param source track wbr".split())
# An opening tag on the left closes an open element on the right.
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Text elements, which are no containers of their own.
TEXTUAL = set("p li ul ol h1 h2 h3 h4 h5 h6 blockquote pre td tr table tbody dl dd dt figure".split())
DEEPEST = 512  # containers nested deeper count as the one at this depth, as browsers do


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    node: int  # its nearest container's path
    linked: int  # characters inside links
    mark: int  # the nearest element around it that may stand beside the article, or -1

    @property
    def weight(self) -> int:
        """Characters of running text."""
        return max(0, len(self.text) - 2 * self.linked)


class Tree:
    """Numbered nodes, each after its parent; node 0 is around all others."""

    def __init__(self) -> None:
        self.parents, self.steps, self.depths = [-1], ["page"], [0]
        self.numbers: dict[tuple[int, str], int] = {}

    def child(self, node: int, step: str) -> int:
        """The node of ``step`` below ``node``; equal paths share one."""
        if self.depths[node] == DEEPEST:
            return node
        if (node, step) not in self.numbers:
            self.numbers[node, step] = len(self.parents)
            self.parents.append(node)
            self.steps.append(step)
            self.depths.append(self.depths[node] + 1)
        return self.numbers[node, step]

    def find(self, path: str | None) -> int | None:
        """The node of a path, if the page has it."""
        first, *steps = (path or "").split(">")
        node = 0 if first == "page" else None
        for step in steps:
            node = self.numbers.get((node, step))
        return node

    def paths(self) -> list[str]:
        """Every node's path."""
        paths: list[str] = []
        for parent, step in zip(self.parents, self.steps):
            paths.append(f"{paths[parent]}>{step}" if paths else step)
        return paths

    def inside(self, node: int) -> list[bool]:
        """For every node, whether it is ``node`` or below it."""
        found: list[bool] = []
        for i, parent in enumerate(self.parents):
            found.append(i == node or (i > 0 and found[parent]))
        return found


class Page(NamedTuple):
    """What a page says: its article's blocks, those beside it, and the containers."""

    article: list[Block]
    beside: list[Block]
    tree: Tree


def _step(tag: str, attributes: str) -> tuple[str, set[str]]:
    """A path step without what differs between pages, and the names that
    say that the element stands beside the article."""
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(attributes)}
    classes = sorted(c for c in names.get("class", "").split() if not re.search(r"[\d>]", c))
    marks = set() if tag in WHOLE else BESIDE_WORDS.intersection(" ".join(names.values()).split()) | ({tag} & BESIDE)
    return ".".join([tag, *classes]), marks


def _settle(blocks: list[Block], marks: list[tuple[int, bool]], tree: Tree) -> Page:
    """Tell which blocks stand beside the article, from the marked elements:
    for each the marked one around it, and whether it is one of ``APART``.
    One that holds most of the running text is a wrapper of the page; one of
    the ``APART`` is only if no text is left outside marked ones."""
    held = [0] * len(marks)
    for block in blocks:
        if block.mark >= 0:
            held[block.mark] += block.weight
    for mark in range(len(marks) - 1, -1, -1):
        if marks[mark][0] >= 0:
            held[marks[mark][0]] += held[mark]
    half, alone = sum(b.weight for b in blocks) / 2, all(b.mark >= 0 for b in blocks)
    beside: list[bool] = []
    for (outer, apart), n in zip(marks, held):
        beside.append(n <= half or (apart and not alone) or (outer >= 0 and beside[outer]))
    beside.append(False)  # for the mark -1
    return Page([b for b in blocks if not beside[b.mark]], [b for b in blocks if beside[b.mark]], tree)


def read_page(html: str) -> Page:
    """The blocks of a page, in order. Time grows with the page's length,
    however deep its elements are nested."""
    blocks: list[Block] = []
    marks: list[tuple[int, bool]] = []
    tree = Tree()
    stack: list[tuple[str, int, int]] = [("", 0, -1)]  # tag, node, mark; the first is the page itself
    opened: Counter[str] = Counter()
    text: list[str] = []
    links = linked = at = 0

    def finish() -> None:
        nonlocal linked
        words = " ".join(unescape("".join(text)).split())
        if words:
            blocks.append(Block(words, stack[-1][1], linked, stack[-1][2]))
        text.clear()
        linked = 0

    for markup in _MARKUP.finditer(html):
        if markup.start() > at:
            text.append(html[at : markup.start()])
            linked += (markup.start() - at) * (links > 0)
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag or tag in HIDDEN:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if markup[2] else 1
            elif tag == "br":
                text.append(" ")
            continue
        finish()
        if tag in VOID:
            continue
        if markup[2]:
            while opened[tag]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
            continue
        if stack[-1][0] in CLOSES.get(tag, ()) or stack[-1][0] == "p":
            opened[stack.pop()[0]] -= 1
        step, names = _step(tag, markup[4])
        if tag == "header" and not opened["article"] and not opened["main"]:
            names = names | {tag}
        _, node, mark = stack[-1]
        if names:
            marks.append((mark, not names.isdisjoint(APART)))
            mark = len(marks) - 1
        stack.append((tag, tree.child(node, step), mark))
        opened[tag] += 1
    text.append(html[at:])
    finish()
    return _settle(blocks, marks, tree)


def score_containers(page: Page) -> dict[int, float]:
    """The share of the page's running text under each container.

    A block counts for its nearest container in full and for every further
    one a fifth less, so the closest container of most of the text leads.
    """
    tree = page.tree
    held = [0.0] * len(tree.parents)
    for block in page.article:
        held[block.node] += block.weight
    total = sum(held)
    scores: dict[int, float] = {}
    for node in range(len(held) - 1, -1, -1):
        passed = held[node]
        if passed and tree.steps[node].split(".")[0] not in TEXTUAL:
            scores[node] = passed / total
            passed *= 0.8
        if node:
            held[tree.parents[node]] += passed
    return scores


def text_beside(page: Page) -> list[int]:
    """Under each node, the characters that stand beside the article."""
    beside = [0] * len(page.tree.parents)
    for block in page.beside:
        beside[block.node] += len(block.text)
    for node in range(len(beside) - 1, 0, -1):
        beside[page.tree.parents[node]] += beside[node]
    return beside


def _best(page: Page) -> int | None:
    """The page's own best container, widened as for a host."""
    scores, beside, paths = score_containers(page), text_beside(page), page.tree.paths()
    best = min(scores, key=lambda node: (-round(scores[node], 9), paths[node]), default=None)
    node = best
    while node:
        node = page.tree.parents[node]
        if node in scores and beside[node] == beside[best]:
            best = node
    return best


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], list[float]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = read_page(html)
            beside, paths = text_beside(page), page.tree.paths()
            for node, score in score_containers(page).items():
                vote = votes.setdefault((host, paths[node]), [0.0, 0])
                vote[0] += score
                vote[1] += beside[node]
        hosts, paths = zip(*votes) if votes else ((), ())
        score, beside = zip(*votes.values()) if votes else ((), ())
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(score, pa.float64()), pa.array(beside, pa.int64())],
            names=["host", "path", "votes", "beside"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, winner in zip(batch.column("html").to_pylist(), batch.column("winner").to_pylist()):
            page = read_page(html)
            node = page.tree.find(winner)
            inside = page.tree.inside(node) if node is not None else []
            if node is None or not any(inside[b.node] for b in page.article):
                node = _best(page)
                inside = page.tree.inside(node or 0)
            texts.append("\n\n".join(b.text for b in page.article if inside[b.node]))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.record_batch(columns, names=["page_id", "url", "text"])


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line in page order. A null or empty page has an empty
    text. Pages without a host vote together. A page that lacks its host's
    winning container uses its own best one. Repeated rows vote once each and
    get equal texts; an empty table gives an empty result; other columns are
    ignored.

    Votes are added up per task before they are shuffled, so a host with a
    third of the pages costs a few rows per task. The winners are written
    first, so their real size decides how they are joined to the pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    folder = run_folder(pages.sparkSession, "page_text")
    votes = write_version(
        read.select("host", "html")
        .mapInArrow(_votes, "host string, path string, votes double, beside long")
        .groupBy("host", "path")
        .agg(F.round(F.sum("votes"), 6).alias("votes"), F.sum("beside").alias("beside")),
        folder,
        "votes",
    )
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    best = votes.withColumn("_place", F.row_number().over(order)).where("_place = 1")
    best = best.select("host", F.concat("path", F.lit(">")).alias("best"), "beside")
    # containers around the best one that hold no more text from beside the article
    wider = votes.join(best, ["host", "beside"]).where(F.startswith("best", F.concat("path", F.lit(">"))))
    winners = write_version(
        wider.groupBy("host").agg(F.min_by("path", F.length("path")).alias("winner")), folder, "winners"
    )
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    texts = read.join(winners, "host", "left").select("page_id", "url", "html", "winner").mapInArrow(_extract, schema)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
