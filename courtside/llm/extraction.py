"""Extract the main text of web pages with a linear-chain conditional random field over their text blocks.

A page falls apart into leaf blocks: stretches of text between the tags of block elements. Each has features of
its ancestors (tags, and the words of their classes, ids and roles) and of its own text. The field weighs
them together with the labels of neighbouring blocks; the Viterbi path says which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtside.llm import labelled_pages

#: Elements whose content is never text of the page, and those that end a block of text.
HIDDEN = "script|style|title|noscript|template|textarea|select|svg|iframe|object|math|button"
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: An opening tag of the first kind closes an open element of the second, when that is the innermost.
CLOSES = {"li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"td", "th", "tr", "p"},
          "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}}

#: Elements below this depth count as neighbours of the one above them, as browsers do at a depth of some hundred.
DEPTH = 100
#: Opening tags with an unclosed quotation mark, after which a page's marks no longer hide the end of a tag.
BROKEN = 16


def _markup(attributes: str) -> re.Pattern:
    return re.compile(
        rf"<!--.*?(?P<ended>-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?P<closed></(?P=hidden)\s*>|\Z)|<(?P<open>[a-z][^\s/>]*)"
        rf"(?:(?P<attributes>{attributes})>|(?P<broken>[^>]*)>)|</(?P<close>[a-z][^\s>]*)[^>]*>|<[!?/][^>]*>",
        re.IGNORECASE | re.DOTALL)


_MARKUP, _PLAIN_MARKUP = _markup("(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"), _markup("[^>]*")
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int
    main: bool


def blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page that hold text: their ancestors, text, characters in links, and label if given."""
    out: list[Block] = []
    path: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    linked = in_link = at = broken = 0
    html, markup, paths = html or "", _MARKUP, {}
    # No tag ends behind the last bracket; without this, a page of tags that never end would be searched again for each.
    last = html.rfind(">") + 1

    def end() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            own = tuple(p[1] for p in path)
            out.append(Block(paths.setdefault(own, own), text, linked, bool(path) and path[-1][2]))
        parts.clear()
        linked = 0

    while found := markup.search(html, at, last):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += in_link and found.start() - at
        at = found.end()
        if found["ended"] == "" or found["closed"] == "":
            at = len(html)
        elif tag := found["open"]:
            tag = tag.lower()
            if tag in BLOCKS:
                end()
                closes = CLOSES.get(tag, {"p"})
                while path and path[-1][0] in closes:
                    path.pop()
                if tag != "hr":
                    del path[DEPTH - 1:]
                    attributes = found["attributes"] or found["broken"] or ""
                    names = " ".join("".join(n) for n in _NAMES.findall(attributes)) if attributes else ""
                    path.append((tag, f"{tag} {names}".rstrip(), "data-main" in attributes))
            elif tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = 1
            broken += found["broken"] is not None
            if broken == BROKEN:
                markup = _PLAIN_MARKUP
        elif tag := found["close"]:
            tag = tag.lower()
            if tag in BLOCKS:
                end()
                if any(p[0] == tag for p in path):
                    while path.pop()[0] != tag:
                        pass
            elif tag == "a":
                in_link = 0
    # What is left has no whole tag, but it may begin a comment.
    parts.append(html[at:].partition("<!--")[0])
    end()
    return out


@lru_cache(maxsize=50_000)
def _of_path(path: tuple[str, ...]) -> tuple[str, ...]:
    found = set()
    for element in path:
        tag, _, names = element.partition(" ")
        found.add(f"in {tag}")
        found.update(f"named {word.lower().removesuffix('s')}" for word in _WORD.findall(names))
    return (*sorted(found), f"is {path[-1].partition(' ')[0]}" if path else "loose")


def _of_text(block: Block) -> tuple[str, ...]:
    text, size = block.text, len(block.text)
    return (f"size {min(size.bit_length(), 10)}", f"linked {min(4, 4 * block.linked // size)}",
            "sentence" if text[-1] in ".!?:;" else "open end", "copyright" if "©" in text else "no copyright")


class Field:
    """Weights of features for main text, and of pairs of neighbouring labels."""

    def __init__(self, pages: list[str], steps: int = 300, rate: float = 0.5, ridge: float = 1e-4):
        parsed = [b for b in map(blocks, pages) if b]
        self.places: dict[str, int] = {}
        size, length = len(parsed), max(map(len, parsed))
        cells, features = [], []
        real, labels = np.zeros((size, length), bool), np.zeros((size, length), int)
        for i, page in enumerate(parsed):
            for j, block in enumerate(page):
                real[i, j], labels[i, j] = True, block.main
                for name in (*_of_path(block.path), *_of_text(block)):
                    cells.append(i * length + j)
                    features.append(self.places.setdefault(name, len(self.places)))
        cells, features = np.array(cells), np.array(features)
        self.weights, self.pairs = np.zeros(len(self.places)), np.zeros((2, 2))
        squares, pair_squares = np.full(len(self.weights), 1e-8), np.full((2, 2), 1e-8)
        both = real[:, 1:, None, None]
        known = ((labels[:, :-1, None, None] == np.arange(2)[:, None]) & (labels[:, 1:, None, None] == np.arange(2)) & both)
        for _ in range(steps):
            scores = np.zeros((size, length, 2))
            scores[:, :, 1] = np.bincount(cells, self.weights[features], size * length).reshape(size, length)
            single, paired = self._marginals(scores, real)
            slope = np.bincount(features, (single[:, :, 1] - labels).ravel()[cells], len(self.weights)) / size
            slope += ridge * self.weights
            pair_slope = (paired - known).sum((0, 1)) / size + ridge * self.pairs
            squares += slope ** 2
            pair_squares += pair_slope ** 2
            self.weights -= rate * slope / np.sqrt(squares)
            self.pairs -= rate * pair_slope / np.sqrt(pair_squares)
        self.known = {name: float(self.weights[i]) for name, i in self.places.items()}

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of labels and of neighbouring pairs, by the forward and backward recursions."""
        size, length, _ = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.pairs, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        for t in reversed(range(length - 1)):
            step = np.logaddexp.reduce(self.pairs + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        single = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        paired = np.exp(ahead[:, :-1, :, None] + self.pairs + (scores + behind)[:, 1:, None] - total[:, None, None, None])
        return single, paired * real[:, 1:, None, None]

    def main_text(self, html: str | None) -> str:
        """The blocks on the best path that are main text, one to a line."""
        page = blocks(html)
        (stay_other, enter), (leave, stay_main) = self.pairs.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            score = self._path_score(block.path) + sum(self.known.get(name, 0.0) for name in _of_text(block))
            if i:
                from_main = (main + leave > other + stay_other, main + stay_main > other + enter)
                other, main = max(main + leave, other + stay_other), max(main + stay_main, other + enter) + score
                back.append(from_main)
            else:
                main = score
        chosen, state = [], main > other
        for i in reversed(range(len(page))):
            if state:
                chosen.append(page[i].text)
            if i:
                state = back[i - 1][state]
        return "\n".join(reversed(chosen))

    def _path_score(self, path: tuple[str, ...]) -> float:
        return sum(self.known.get(name, 0.0) for name in _of_path(path))


def train() -> Field:
    """A field trained on the labelled pages that come with the library."""
    return Field(labelled_pages.pages())


def main_text(pages: DataFrame, field: Field, html: str = "html", name: str = "text") -> DataFrame:
    """Replace ``html`` by the page's main text ``name``: blocks in page order, one to a line.

    Null and empty pages, and pages without main text, give an empty text. A column already named ``name`` is
    replaced; other columns and repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html, name)]
    source = pages.select(*[pages[f"`{c}`"] for c in kept], pages[f"`{html}`"])
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(name, T.StringType())])
    shared = source.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(page.as_py()) for page in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
