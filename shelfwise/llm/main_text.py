"""The main text of web pages, told from everything around it by a conditional random field.

A page is cut into leaf blocks: the text directly inside a paragraph, list item,
heading and so on. Each block is described by its ancestors' tags and names and
by the look of its text. A linear-chain conditional random field, trained on
labelled pages, weighs these against what the neighbouring blocks are, and
Viterbi decoding picks the most probable labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value

# Elements that run on within a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind starts.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"(?<![\w-])data-main\s*=\s*[\"']?([01])")


class Block(NamedTuple):
    """A leaf block: what its text and ancestors look like, its text, and whether it is marked as main text."""

    ancestors: frozenset[str]
    looks: tuple[str, ...]
    text: str
    main: bool | None


class Element(NamedTuple):
    tag: str
    # Tags and names of the element and all elements around it.
    features: frozenset[str]
    main: bool | None


def _looks(tag: str, text: str, linked: int) -> tuple[str, ...]:
    """The block's own tag, how long its text is, how much of it is links, and how it ends."""
    words = text.count(" ") + 1
    share = linked / len(text)
    return (
        f"in {tag}",
        f"words {min(words.bit_length(), 7)}",
        "links " + ("none" if not linked else "few" if share < 0.4 else "many"),
        "sentence" if text[-1] in ".!?…\"”»:;" else "no sentence",
        "copyright" if "©" in text else "no copyright",
    )


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page that hold text, in order, with character references decoded."""
    page = page or ""
    found: list[Block] = []
    stack = [Element("", frozenset(), None)]
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            around = stack[-1]
            found.append(Block(around.features, _looks(around.tag, text, linked), text, around.main))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        ending, tag, attributes = token.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not ending
        elif tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        close()
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack[-1].tag == "p" or stack[-1].tag == tag in SELF_CLOSING:
                stack.pop()
            around = stack[-1]
            mark = _MARK.search(attributes)
            names = (word.lower() for name in _NAMES.findall(attributes) for word in _WORDS.findall(name))
            features = {f"<{tag}>", *names} - around.features
            stack.append(
                Element(tag, around.features | features if features else around.features, mark[1] == "1" if mark else around.main)
            )
    parts.append(page[at:])
    close()
    return found


@dataclass(frozen=True)
class PageModel:
    """Weights for a block being main text: per feature, and per label of the block before (other, main) and its own."""

    weights: dict[str, float]
    first: tuple[float, float]
    follows: tuple[tuple[float, float], tuple[float, float]]


def fit_page_model(pages: Iterable[str], penalty: float = 0.03, steps: int = 250) -> PageModel:
    """Train on labelled pages, on the driver: some hundreds to a few thousand are enough.

    A page is HTML in which ``data-main`` is 1 on elements that hold main text
    and 0 on others; an element without it is what the one around it is, and
    nothing is main text at the top. ``penalty`` weighs the squared weights.
    Without labelled blocks the model finds no main text anywhere.
    """
    chains = [chain for chain in map(blocks, pages) if chain]
    every = [block for chain in chains for block in chain]
    column = {f: i for i, f in enumerate(sorted({f for b in every for f in (*b.ancestors, *b.looks)}))}
    if not every:
        return PageModel({}, (0.0, 0.0), ((0.0, 0.0), (0.0, 0.0)))
    x = np.zeros((len(every), len(column)), np.float32)
    for row, block in enumerate(every):
        x[row, [column[f] for f in (*block.ancestors, *block.looks)]] = 1
    y = np.array([bool(block.main) for block in every], int)
    # Where each block stands: its page, and its place there.
    page = np.repeat(np.arange(len(chains)), list(map(len, chains)))
    place = np.concatenate([np.arange(len(chain)) for chain in chains])
    later = np.flatnonzero(place)
    wanted = np.concatenate([
        x.sum(axis=0, where=y[:, None] == 1), np.bincount(y[place == 0], minlength=2), np.bincount(2 * y[later - 1] + y[later], minlength=4)
    ])
    theta = np.zeros(len(column) + 6)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own = (x @ theta[:-6].astype(np.float32)).astype(float)
        likely, moves = _marginals(own, page, place, theta[-6:-4], theta[-4:].reshape(2, 2))
        expected = np.concatenate([x.T @ likely[:, 1].astype(np.float32), likely[place == 0].sum(axis=0), moves.reshape(-1)])
        slope = wanted - expected - penalty * theta
        # Adam: steps scaled by the running size of each slope.
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    a, b, c, d = map(float, theta[-4:])
    weights = {f: float(theta[i]) for f, i in column.items()}
    return PageModel(weights, (float(theta[-6]), float(theta[-5])), ((a, b), (c, d)))


def _marginals(
    own: np.ndarray, page: np.ndarray, place: np.ndarray, first: np.ndarray, follows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward over all pages at once: how likely each block has each label, and expected label pairs."""
    shape = (int(place.max()) + 1, int(page.max()) + 1, 2)
    # Past a page's end both labels are alike, which leaves the blocks before it as they are.
    emit = np.ones(shape)
    main = 1 / (1 + np.exp(-np.clip(own, -40, 40)))
    emit[place, page] = np.stack([1 - main, main], axis=1)
    moves = np.exp(follows)
    forward, backward = np.empty(shape), np.ones(shape)
    forward[0] = np.exp(first) * emit[0]
    for t in range(1, shape[0]):
        on = (forward[t - 1] @ moves) * emit[t]
        forward[t] = on / on.sum(axis=1, keepdims=True)
    ends = np.bincount(page) - 1
    for t in range(shape[0] - 2, -1, -1):
        on = (backward[t + 1] * emit[t + 1]) @ moves.T
        backward[t] = np.where((t < ends)[:, None], on / on.sum(axis=1, keepdims=True), 1)
    likely = forward[place, page] * backward[place, page]
    t, n = place[place > 0], page[place > 0]
    pairs = forward[t - 1, n][:, :, None] * moves * (emit[t, n] * backward[t, n])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return likely / likely.sum(axis=1, keepdims=True), pairs.sum(axis=0)


def decode(own: list[float], model: PageModel) -> list[bool]:
    """Viterbi: the most probable labels of a page's blocks, given each block's own score for main text."""
    (oo, om), (mo, mm) = model.follows
    other, main = model.first[0], model.first[1] + own[0]
    came: list[tuple[bool, bool]] = []
    for score in own[1:]:
        came.append((main + mo > other + oo, main + mm > other + om))
        other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
    labels = [main > other]
    for from_other, from_main in reversed(came):
        labels.append(from_main if labels[-1] else from_other)
    return labels[::-1]


def extractor(model: PageModel) -> Callable[[str | None], str]:
    """A function from a page to its main text, a line per block."""

    @cache
    def weight(features: frozenset[str] | tuple[str, ...]) -> float:
        return sum(model.weights.get(f, 0.0) for f in features)

    def extract(page: str | None) -> str:
        found = blocks(page)
        if not found:
            return ""
        labels = decode([weight(b.ancestors) + weight(b.looks) for b in found], model)
        return "\n".join(block.text for block, main in zip(found, labels) if main)

    return extract


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text`` added: the article of each page in ``html``, without what surrounds it.

    All rows and columns stay; a column named ``text`` is replaced. Character
    references are decoded, white space inside a block is one space, and blocks
    are joined by a line feed in page order. Scripts, styles and comments are
    never text. Null and empty pages and pages without main text give an
    empty text. Pages are read whole, each on its own.
    """
    ship_by_value(__name__)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        extract = extractor(model)
        return pd.Series([extract(page) for page in pages], dtype=object)

    return pages.withColumn("text", text("html"))
