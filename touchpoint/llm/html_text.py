"""Main text of web pages by minimum-cut labelling of their text blocks.

Every block of a page has a cost of being called content and one of being
called boilerplate, from a linear classifier over its surroundings, its
length and its share of links. Neighbouring blocks, and blocks that follow
each other in one container, pay for being labelled differently. The
cheapest labelling of the whole page is a minimum cut, found by maximum flow.
An element named like boilerplate that holds most of a page's text is judged by
its name only if something outside of it reads like content.

Pages are handled whole and one by one where they lie.

Defined cases: a null or empty page, or one without content, gives an empty
text; a page that breaks off, or leaves tags open, is read as far as it
goes; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchpoint.llm.common import limit_batches

#: Elements without text of their own for a reader.
SILENT = frozenset("script style noscript template head title svg annotation annotation-xml iframe object canvas audio video select option textarea button datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: An open element that the start of another of its kind ends, unless one of these lies between.
ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())
SCOPES = frozenset("article aside body div dl footer header main nav ol section table td th ul".split())

#: Evidence for content (positive) and boilerplate, by element and by words of class, id and role.
TEXT_ELEMENTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
TEXT_EVIDENCE = 1.5
ELEMENT_EVIDENCE = {"article": 3.0, "main": 2.5, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "menu": -8.0, "dialog": -8.0, "header": -6.0}
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments consent cookie cookies disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notices notification overlay pagination pager popup promo promoted recommended related replies reply search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription tags toolbar trending widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
WORD_EVIDENCE = {True: -8.0, False: 1.5}
#: Links speak against a block, but not within an article, where they are its sources.
LINK_EVIDENCE, ARTICLE_EVIDENCE = -4.0, 2.5
#: Short blocks speak against content, long ones for it.
LENGTH_EVIDENCE, NEUTRAL_WORDS, MOST_LENGTH_EVIDENCE = 0.1, 12, 3.0
#: What it costs to part a block from the next, and from the next in the same container.
ADJACENT, SAME_CONTAINER = 1.1, 0.5

_NAME_WORDS = re.compile(r"[a-z]+")
#: Names such as has-sidebar tell what else is on the page, not what the element holds.
_LAYOUT_NAMES = re.compile(r"(?:(?<=[\s_-])|^)(?:has|with|without|no)(?:[_-]|(?=[A-Z]))\S*")


@dataclass
class Block:
    text: str
    evidence: float
    container: int
    named: tuple[int, ...]  # elements around it that are named like boilerplate, outermost first


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text, with the evidence of the elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: name, evidence so far, number of the block container, silent or not, within a link, elements named like boilerplate.
        self.open: list[tuple[str, float, int, bool, bool, tuple[int, ...]]] = [("", 0.0, 0, False, False, ())]
        self.containers = self.elements = 0
        self.parts: list[str] = []
        self.linked = 0

    def _close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, evidence, container, _, _, named = self.at
            length = LENGTH_EVIDENCE * (text.count(" ") + 1 - NEUTRAL_WORDS)
            share = 0.0 if evidence >= ARTICLE_EVIDENCE else min(1.0, self.linked / len(text))
            self.blocks.append(Block(text, evidence + max(-1.0, min(MOST_LENGTH_EVIDENCE, length)) + LINK_EVIDENCE * share, container, named))
        self.parts, self.linked = [], 0

    def _close(self, depth: int) -> None:
        if any(name not in INLINE for name, *_ in self.open[depth:]):
            self._close_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in INLINE:
                self.parts.append(" ")
            else:
                self._close_block()
            return
        if tag in ENDS_ITSELF:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._close(depth)
                    break
                if self.open[depth][0] in SCOPES:
                    break
        if tag not in INLINE:
            self._close_block()
        _, evidence, container, silent, link, named = self.open[-1]
        own = TEXT_EVIDENCE if tag in TEXT_ELEMENTS else ELEMENT_EVIDENCE.get(tag, 0.0)
        if tag == "header" and evidence - WORD_EVIDENCE[True] * len(named) > 0:  # an article's own heading
            own = 0.0
        if tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            names = _LAYOUT_NAMES.sub("", names)
            words = set(_NAME_WORDS.findall(re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())) if names else ()
            if words:
                if not BOILERPLATE_WORDS.isdisjoint(words):
                    own += WORD_EVIDENCE[True]
                    self.elements += 1
                    named = (*named, self.elements)
                elif not CONTENT_WORDS.isdisjoint(words):
                    own += WORD_EVIDENCE[False]
            silent = silent or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        if tag in SCOPES:
            self.containers += 1
            container = self.containers
        if own < 0:  # what lies around boilerplate does not speak for it
            evidence = min(evidence, 0.0)
        self.open.append((tag, evidence + own, container, silent or tag in SILENT, link or tag == "a", named))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments in HTML, whatever their keyword; the base class fails on unknown ones."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        _, _, _, silent, link, _ = self.open[-1]
        if silent:
            return
        if not self.parts or data.strip():
            self.at = self.open[-1]
        self.parts.append(data)
        if link:
            self.linked += len(data.strip())


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the side of the source, if positive evidence ties to it and negative to the sink."""
    left, near = list(evidence), [{} for _ in evidence]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    while True:
        before = {i: -1 for i, x in enumerate(left) if x > 1e-9}
        waiting, sinks = deque(before), []
        while waiting:
            node = waiting.popleft()
            for other, capacity in near[node].items():
                if capacity > 1e-9 and other not in before:
                    before[other] = node
                    if left[other] < -1e-9:
                        sinks.append(other)
                    else:
                        waiting.append(other)
        if not sinks:
            return [i in before for i in range(len(left))]
        for sink in sinks:  # paths may share edges: each takes what the ones before it left
            path = [sink]
            while before[path[-1]] >= 0:
                path.append(before[path[-1]])
            flow = min(-left[sink], left[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
            if flow > 1e-9:
                left[sink] += flow
                left[path[-1]] -= flow
                for a, b in zip(path, path[1:]):
                    near[b][a] -= flow
                    near[a][b] += flow


def _clear_wrappers(blocks: list[Block]) -> None:
    """Takes back what the name of an element says against most of a page, if no longer text outside of it is content."""
    chars: dict[int, int] = {}
    for block in blocks:
        for element in block.named:
            chars[element] = chars.get(element, 0) + len(block.text)
    total = sum(len(b.text) for b in blocks)
    for element in sorted(e for e, n in chars.items() if 2 * n > total):  # numbered from the outermost
        if not any(element not in b.named and b.evidence > 0 and b.text.count(" ") >= NEUTRAL_WORDS for b in blocks):
            for block in blocks:
                if element in block.named:
                    block.evidence -= WORD_EVIDENCE[True]


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by spaces."""
    if not html:
        return ""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader._close_block()
    blocks = reader.blocks
    _clear_wrappers(blocks)
    edges = [(i, i + 1, ADJACENT) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if block.container in last:
            edges.append((last[block.container], i, SAME_CONTAINER))
        last[block.container] = i
    return " ".join(b.text for b, content in zip(blocks, minimum_cut([b.evidence for b in blocks], edges)) if content)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the markup column, with ``text`` and its length ``n_chars``."""
    limit_batches(pages.sparkSession)
    kept = [f for f in pages.schema if f.name not in (html, "text", "n_chars")]
    names = [f.name for f in kept]
    schema = StructType([*kept, StructField("text", StringType()), StructField("n_chars", LongType())])

    def read(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*names, "text", "n_chars"])

    return pages.select(*[F.col(f"`{n}`") for n in names], F.col(f"`{html}`").cast("string").alias("html")).mapInArrow(read, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
