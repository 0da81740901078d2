"""The main text of web pages.

A page is cut into blocks at block-level tags.  Blocks inside menus, headers, footers, sidebars,
forms, adverts, notices and reader comments are dropped.  Names like ``has-sidebar`` also mark wrappers
around a whole page, so an article inside an element marked by name only is kept where the page has no
other article and less main text outside.  A page without articles whose main text lies in marked elements
only keeps that of the element with most of it.  The rest is labelled in two passes:

1. A long block with many stop words is main text.  Outside an ``article`` or ``main`` element, a block
   with many links is not.  Everything else is undecided.
2. Undecided blocks take the label of the nearest decided block, the following one in a tie.  An
   article's blocks look only at each other.  Where no block is decided as main text, all undecided
   ones are.
   On a page with an article, undecided blocks outside it are dropped.

A null page has no text.  Pages may be cut off or leave tags open.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements whose content is no text of the page.
HIDDEN = "script style template noscript svg math title textarea select iframe object canvas video audio"
#: Elements that break the text into blocks.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form menu dialog button fieldset".split())
ARTICLE = frozenset(["article", "main"])
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|sidebar|nav\w*|menu|breadcrumbs?|pagination|footer|masthead|share|sharing|social|related|recommended|"
    r"comments?|respond|disqus)(?:$|[\s_-])",
    re.I,
)
#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas pour qui que sa se "
    "ses son sur un une vous "
    "als am auch auf aus bei das dem den der die ein eine einen er es für hat ich im ist mit nach nicht oder sich sie sind "
    "und von war wie wir zu zum zur "
    "al como con del el ella ha las lo los más no para pero por sin su sus una y".split()
)
LONG_BLOCK = 80  # characters
STOP_SHARE = 0.15
LINK_SHARE = 0.5

_HIDDEN = "|".join(HIDDEN.split())
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")


class _Blocks:
    """Collects the blocks of one page: text, linked characters, whether it lies in an article, marks around it,
    and the number of the outermost marked element."""

    def __init__(self) -> None:
        self.done: list[tuple[str, int, bool, int, int]] = []
        self.open: list[tuple[str, bool, bool]] = []  # elements, whether they are dropped, and whether only marked
        self.parts: list[str] = []
        self.linked = self.dropped = self.marks = self.articles = self.links = self.marked = 0

    def text(self, text: str) -> None:
        if not self.dropped:
            self.parts.append(text)
            self.linked += len(text) * bool(self.links)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.done.append((text, self.linked, self.articles > 0, self.marks, self.marked))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":
                self.close("p")
        if tag in EMPTY:
            if tag == "br":
                self.text(" ")
            return
        marked = any(MARKS.search(a or b or c) for a, b, c in _ATTRIBUTE.findall(attributes)) if attributes else False
        marked = marked and tag not in ("html", "body", "article", "main")
        drop = tag in ASIDE or (marked and tag not in BLOCKS) or (tag == "header" and not self.articles)
        marked = marked and not drop
        self.open.append((tag, drop, marked))
        self.dropped += drop
        self.marked += marked and not self.marks
        self.marks += marked
        self.articles += tag in ARTICLE
        self.links += tag == "a"

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if not any(name == tag for name, _, _ in self.open):
            return
        while self.open:
            name, drop, marked = self.open.pop()
            if marked:
                self.end_block()
            self.dropped -= drop
            self.marks -= marked
            self.articles -= name in ARTICLE
            self.links -= name == "a"
            if name == tag:
                break


def blocks(page: str) -> list[tuple[str, int, bool]]:
    found = _Blocks()
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            found.text(page[at : token.start()])
        at = token.end()
        if token[3]:
            (found.close if token[2] else lambda tag: found.start(tag, token[4]))(token[3].lower())
    found.text(page[at:])
    found.end_block()
    return unwrapped(found.done)


def unwrapped(found: list[tuple[str, int, bool, int, int]]) -> list[tuple[str, int, bool]]:
    """The blocks outside marked elements, and the article or main text if such an element wraps it."""
    if not any(inside for _, _, inside, _, _ in found):
        sizes: dict[tuple[int, int], int] = {}  # main text by marked element and depth of marks
        for text, linked, inside, marks, element in found:
            if decide(text, linked, inside):
                place = (element, marks) if marks else (0, 0)
                sizes[place] = sizes.get(place, 0) + len(text)
        wrap = None if (0, 0) in sizes else max(sizes, key=sizes.get, default=None)
        return [block[:3] for block in found if not block[3] or (block[4], block[3]) == wrap]
    wraps = min(marks for _, _, inside, marks, _ in found if inside)
    if wraps:
        wrapped = sum(len(text) for text, _, inside, marks, _ in found if inside and marks == wraps)
        outside = sum(len(text) for text, linked, inside, marks, _ in found if not marks and decide(text, linked, inside))
        wraps *= wrapped > outside
    return [block[:3] for block in found if not block[3] or (block[2] and block[3] == wraps)]


def decide(text: str, linked: int, inside: bool) -> bool | None:
    """True for main text, False for other text, None if this block alone does not tell."""
    if linked > LINK_SHARE * len(text):
        return None if inside else False
    if len(text) < LONG_BLOCK:
        return None
    words = _LETTERS.findall(text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) > 0 else None


def settle(labels: list[bool | None]) -> list[bool]:
    """Gives undecided blocks the label of the nearest decided one, the following one in a tie.

    Without any main text to be near to, all of them are main text.
    """
    if True not in labels:
        return [label is None for label in labels]
    decided = [k for k, label in enumerate(labels) if label is not None]
    out, after = [], 0
    for k in range(len(labels)):
        while after < len(decided) - 1 and decided[after] < k:
            after += 1
        near = (decided[after], decided[max(0, after - 1)])
        out.append(bool(labels[min(near, key=lambda other: abs(other - k))]))
    return out


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    article = any(inside for _, _, inside in found)
    kept: dict[int, str] = {}
    for region in (True, False):  # blocks of an article and those around it do not label each other
        places = [k for k, (_, _, inside) in enumerate(found) if inside == region]
        labels = [decide(*found[k]) for k in places]
        if region or not article:
            labels = settle(labels)
        kept |= {k: found[k][0] for k, label in zip(places, labels) if label}
    return "\n\n".join(kept[k] for k in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row (page_id, url, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = [main_text(page.as_py()) for page in batch.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
