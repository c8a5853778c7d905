"""Main text of web pages, by two passes of rules over their blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish; running text is full of them, menus are not.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was were which will with you
aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nach nicht oder sich
sie sind so über um und von war wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con del el ella era esta este fue ha las lo los más muy no o para pero por se si sin su sus también una y
""".split())

BLOCK_TAGS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section select table tbody td tfoot th
thead title tr ul""".split())
VOID_TAGS = frozenset(["hr"])
UNREAD_TAGS = "script|style|template|noscript|textarea|title|svg|iframe"
#: Elements, and words in class, id or role, of what surrounds an article.
BOILERPLATE_TAGS = frozenset("aside button footer form head nav select".split())
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent contentinfo
cookie cookies footer form login menu modal nav navbar navigation newsletter notice popup promo related search share
sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
COMMENT_NAMES = frozenset("comment comments disqus discussion replies respond".split())
#: Names that begin with these words tell a state, as "has-comments" does, and not what the element is.
STATE_WORDS = frozenset("allow can has is no with without".split())

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD_TAGS})\b(?:[^>]*[^>/])?>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

MAX_LINK_SHARE = 0.4
MIN_STOP_SHARE = 0.25
LONG_CHARS = 70


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    in_article: bool
    boilerplate: bool
    paragraph: bool = False
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def blocks_of(html: str) -> Iterator[Block]:
    """Cut a page into its blocks with text; unclosed and stray tags are tolerated."""
    # Each open element: its tag, whether it is in an article, in boilerplate, in reader comments.
    stack = [("", False, False, False)]
    block, in_link, at = Block(False, False), False, 0

    def finished() -> bool:
        block.text = " ".join("".join(block.parts).split())
        return bool(block.text)

    def add(raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        block.parts.append(text)
        if in_link:
            block.link_chars += len(text.strip())

    for found in MARKUP.finditer(html):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            block.parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        if finished():
            yield block
        if closing:
            if any(tag == element[0] for element in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            if stack[-1][0] == "p":
                stack.pop()  # the next block ends an open paragraph
            if tag not in VOID_TAGS:
                stack.append(_entered(tag, found[4], stack[-1]))
        in_link, block = False, Block(stack[-1][1], stack[-1][2] or stack[-1][3], stack[-1][0] == "p")
    if at < len(html):
        add(html[at:])
    if finished():
        yield block


def _entered(tag: str, attributes: str, outer: tuple[str, bool, bool, bool]) -> tuple[str, bool, bool, bool]:
    """What holds inside a new element; an article is not part of the boilerplate that a wrapper is named for."""
    _, in_article, boilerplate, comments = outer
    named = (re.findall(r"[a-z]+", name) for value in NAMES.findall(attributes) for name in value.lower().split())
    names = {word for words in named if words and words[0] not in STATE_WORDS for word in words}
    if tag == "p" and in_article:
        return tag, in_article, boilerplate, comments  # its names tell what it is about
    comments = comments or bool(names & COMMENT_NAMES)
    if tag in ("article", "main"):
        return tag, True, False, comments
    if tag in ("html", "body"):
        return tag, in_article, boilerplate, False
    boilerplate = (boilerplate or tag in BOILERPLATE_TAGS or bool(names & BOILERPLATE_NAMES)
                   or (tag == "header" and not in_article))
    return tag, in_article, boilerplate, comments


def _first_label(block: Block, min_stop_share: float = MIN_STOP_SHARE) -> bool | None:
    """Whether a block is main text by its own features; None if they don't decide."""
    if block.link_chars > MAX_LINK_SHARE * len(block.text):
        return None if block.in_article and block.paragraph else False
    if len(block.text) < LONG_CHARS:
        return None
    words = block.text.lower().split()
    stop_share = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if stop_share >= min_stop_share:
        return True
    return None if block.in_article else False


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line ends.

    First, each block outside menus, footers and the like is judged by its share
    of link text, its length and its share of stop words. Then the undecided ones,
    mostly short, take the label of the nearest decided block, and the better one
    of two equally near. If the page marks an article, only blocks in it count,
    and without any decided block all of them are main text. If it marks none and
    no block has enough stop words, length and link text alone decide.
    """
    blocks = [block for block in blocks_of(html or "") if not block.boilerplate]
    if marked := any(block.in_article for block in blocks):
        blocks = [block for block in blocks if block.in_article]
    labels = [_first_label(block) for block in blocks]
    if not marked and True not in labels:  # perhaps a language whose stop words aren't known
        labels = [_first_label(block, min_stop_share=0) for block in blocks]
    decided: list[tuple[float, bool]] = []  # for each block the nearest decided one before it
    near = (float("inf"), marked)
    for label in labels:
        near = (near[0] + 1, near[1]) if label is None else (0, label)
        decided.append(near)
    near, kept = (float("inf"), marked), []
    for block, label, before in zip(reversed(blocks), reversed(labels), reversed(decided), strict=True):
        near = (near[0] + 1, near[1]) if label is None else (0, label)
        if min(before, near, key=lambda found: (found[0], not found[1]))[1]:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return all rows and columns of ``pages`` with ``text`` in place of ``html``.

    ``text`` is the main text of the whole page, empty if there is none or
    ``html`` is null. A column ``text`` of the input is replaced.
    """
    kept = [name for name in pages.columns if name not in ("html", "text")]
    columns = pages.select(*kept, F.col("html").cast("string"))
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch["html"].to_pylist()], pa.string())
            yield pa.record_batch([*(batch[name] for name in kept), texts], [*kept, "text"])

    return columns.mapInArrow(extract, schema)
