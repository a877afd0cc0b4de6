"""Main text of web pages.

The token streams of all pages of a host are searched for long runs that
different pages share, with the partial suffix arrays of ``repeats``. Such runs
are the host's boilerplate and go; the runs between them are the text. Copies of
a page, with equal token streams, count as one page, and a run that only one page
holds stays, however often it stands there. Where a page marks its article
(``article`` or ``main``), only what stands outside it is searched, and goes:
articles may share passages, so the article itself stays whole. Menus,
forms, comments, adverts and other parts that the markup names go in either
case, unless the article stands inside them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.repeats import covered, repeated_stretches
from churnlens.llm.staging import Workspace

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"  # a quote stays open
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s\"'=<>/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
ARTICLE = {"article", "main"}
#: Elements that never belong to the text, wherever they stand.
FURNITURE = {"nav", "aside", "footer", "form", "button", "menu", "dialog", "head"}
#: Class names, ids and roles of such parts.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies"
    " disqus footer menu modal nav navbar navigation newsletter notice pager pagination popup promo related reply replies share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: What follows such a name where it is part of a longer one, as in ``comment-list``.
CONTAINERS = set("area banner bar block box buttons container form item items links list message notice panel section slot thread unit widget wrapper".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: An ``article`` shorter than this share of the page's longest one is a teaser for another page.
TEASER = 0.5
#: Tokens of a run that counts as a host's boilerplate when two different pages hold it.
RUN = 10
_TOKEN = 8


def names_furniture(attributes: str) -> bool:
    """Whether the attributes of an element name it as furniture or hide it."""
    values = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    for name in " ".join(values.get(a, "") for a in ("class", "id", "role")).lower().split():
        first, *rest = re.split("[-_]+", name)
        if name in FURNITURE_NAMES or (rest and first in FURNITURE_NAMES and CONTAINERS.issuperset(rest)):
            return True
    hidden = values.get("hidden", "false").lower() != "false" or values.get("aria-hidden", "").lower() == "true"
    return hidden or bool(_UNSEEN.search(values.get("style", "")))


@dataclass
class Enclosed:
    """An article inside furniture: where the furniture around it starts, and the characters of its text."""

    around: list[int]
    size: int = 0


def page_blocks(source: str) -> tuple[list[str], bool]:
    """Text blocks of a page without its furniture, in page order, and whether an article is marked.

    If one is marked, only its blocks are returned, and of several articles side
    by side not those much shorter than the longest. An element around the
    article is no furniture, whatever its name: if no ``article`` with text
    stands outside furniture, but one inside holds more text than all that is
    left, the elements around that one are read like any others.
    """
    blocks, marked = _page_parts(source)
    return blocks[marked], marked


def _page_parts(source: str) -> tuple[tuple[list[str], list[str]], bool]:
    """The blocks outside and inside the page's article, and whether one is marked."""
    blocks, marked, settled, enclosed = _read_blocks(source, frozenset())
    if enclosed and not settled:
        article = min(enclosed, key=lambda e: (len(e.around), -e.size))
        if article.size > sum(map(len, blocks[marked])):
            blocks, marked, _, _ = _read_blocks(source, frozenset(article.around))
    return blocks, marked


def _read_blocks(source: str, wrappers: frozenset[int]) -> tuple[tuple[list[str], list[str]], bool, bool, list[Enclosed]]:
    """Blocks outside and inside the article, whether an article is marked, whether an ``article`` has text, and the articles inside furniture.

    Elements that start at ``wrappers`` are not furniture. Unclosed elements
    end with the element around them, and the end of an inline element closes no
    block around it.
    """
    blocks: tuple[list[str], list[str]] = ([], [])
    owners: list[int] = []  # for each block of an article: which article element holds it, 0 for none
    articles = 0
    open_tags: list[tuple[str, int, bool, bool, Enclosed | None]] = []
    article = skipped = marked = settled = False
    inside: Enclosed | None = None
    enclosed: list[Enclosed] = []
    furniture_at: list[int] = []
    text: list[str] = []

    def finish() -> None:
        nonlocal settled
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                blocks[article].append(line)
                if article:
                    owners.append(articles if any(t[0] == "article" for t in open_tags) else 0)
                    settled = settled or owners[-1] > 0
            text.clear()

    at = 0
    for found in _MARKUP.finditer(source):
        if found.start() > at:
            if not skipped:
                text.append(source[at : found.start()])
            elif inside:
                inside.size += len(source[at : found.start()].strip())
        at = found.end()
        closing, name, attributes = found.group(2, 3, 4) if found[3] else found.group(5, 6, 7)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            text.append(" ")
            continue
        if name not in INLINE:
            finish()
        if closing:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    _, around, article, skipped, inside = open_tags[depth]
                    del open_tags[depth:], furniture_at[around:]
                    break
                if name in INLINE and open_tags[depth][0] not in INLINE:
                    break
        elif name not in VOID and not attributes.endswith("/"):
            furniture = name in FURNITURE or (name == "header" and not article)
            if attributes and not furniture and name not in ("html", "body", *ARTICLE):
                furniture = names_furniture(attributes)
            furniture = furniture and found.start() not in wrappers
            within = name in ARTICLE and skipped and any(t[0] == "article" for t in open_tags)
            if name == "article" and not any(t[0] == "article" for t in open_tags):
                articles += 1
            open_tags.append((name, len(furniture_at), article, skipped, inside))
            if furniture:
                furniture_at.append(found.start())
                skipped, inside = True, None
            if name in ARTICLE and not skipped:
                article = marked = True
            elif name in ARTICLE and not within:
                inside = Enclosed(list(furniture_at))
                enclosed.append(inside)
    if not skipped:
        text.append(source[at:])
    finish()
    if len(set(owners) - {0}) > 1:
        sizes = Counter()
        for owner, line in zip(owners, blocks[True]):
            sizes[owner] += len(line)
        least = TEASER * max(n for owner, n in sizes.items() if owner)
        blocks[True][:] = [line for owner, line in zip(owners, blocks[True]) if not owner or sizes[owner] >= least]
    return blocks, marked, settled, enclosed


def host(url: str | None) -> str:
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.IGNORECASE)
    return found[1].lower() if found else ""


def _host_tokens(name: str, blocks: list[str]) -> str:
    """The page's words as fixed-width hashes that only equal words of the same host share."""
    from xxhash import xxh32_hexdigest

    return "".join(xxh32_hexdigest(f"{name}\x00{word}") for block in blocks for word in block.split(" "))


def unique_runs(blocks: list[str], gone: np.ndarray) -> list[str]:
    """What stays of the blocks without the words that ``gone`` marks."""
    out, at = [], 0
    for block in blocks:
        words = block.split(" ")
        kept = [w for w, g in zip(words, gone[at : at + len(words)]) if not g]
        at += len(words)
        if kept:
            out.append(" ".join(kept))
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by a line end. Pages without text, null ones too,
    give an empty text.
    """
    workspace = Workspace(pages.sparkSession, "pages")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, marks, streams = [], [], []
            for url, source in zip(batch.column("url"), batch.column("html")):
                (outside, article), marked = _page_parts(source.as_py() or "")
                found.append(article if marked else outside)
                marks.append(marked)
                streams.append(_host_tokens(host(url.as_py()), outside))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.list_(pa.string())), pa.array(marks), pa.array(streams, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "blocks", "marked", "stream"])

    schema = "page_id long, url string, blocks array<string>, marked boolean, stream string"
    parsed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(parse, schema)
    parsed = workspace.write(parsed.withColumn("doc_id", F.xxhash64("stream")), "parsed")
    streams = parsed.select("doc_id", F.col("stream").alias("text")).dropDuplicates(["doc_id"])
    shared = repeated_stretches(streams, RUN * _TOKEN, across=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, marked, runs in zip(*(batch.column(c).to_pylist() for c in ("blocks", "marked", "found"))):
                if runs and not marked:
                    words = sum(b.count(" ") + 1 for b in blocks)
                    blocks = unique_runs(blocks, covered(words * _TOKEN, runs, RUN * _TOKEN)[::_TOKEN])
                texts.append("\n".join(blocks))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = parsed.join(shared, "doc_id", "left").select("page_id", "url", "blocks", "marked", "found")
    return rows.mapInArrow(keep, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
