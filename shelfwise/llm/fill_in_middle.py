"""Fill-in-the-middle rearrangement of documents, kept as a piece table.

A document is an immutable text buffer and a list of descriptors, each a
stretch of that buffer or of the sentinel buffer. Cutting splits descriptors,
an arrangement permutes them, and the inverse permutation restores the text;
characters are only copied, or hashed, when the descriptors are streamed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value

PREFIX, MIDDLE, SUFFIX = range(3)
# The order of the three parts in the output; each follows its own sentinel.
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# What stands before prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")

_LINE = re.compile(r"[^\n]*\n|[^\n]+")


class Piece(NamedTuple):
    """A stretch of a buffer, from ``start`` to before ``end``."""

    buffer: str
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """This piece in parts that end at each of the ascending ``places`` of the buffer and at its own end."""
        bounds = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def written(pieces: Iterable[Piece]) -> str:
    return "".join(p.buffer[p.start : p.end] for p in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of what the pieces write, in UTF-8, without joining them."""
    sha = hashlib.sha256()
    for p in pieces:
        sha.update(p.buffer[p.start : p.end].encode("utf-8", "surrogatepass"))
    return sha.hexdigest()


def arranged(parts: list[Piece], form: str, sentinels: tuple[str, str, str] = SENTINELS) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    marks = Piece("".join(sentinels), 0, sum(map(len, sentinels))).cut(len(sentinels[0]), len(sentinels[0] + sentinels[1]))
    return [piece for part in ARRANGEMENTS[form] for piece in (marks[part], parts[part])]


def restored(text: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> list[Piece]:
    """The original document as pieces of its rearranged ``text``."""
    if form == "plain":
        return [Piece(text, 0, len(text))]
    order = ARRANGEMENTS[form]
    starts = [0]
    for part in order[1:]:
        starts.append(text.index(sentinels[part], starts[-1] + 1))
    ends = [*starts[1:], len(text)]
    found = {part: Piece(text, a + len(sentinels[part]), b) for part, a, b in zip(order, starts, ends)}
    return [found[part] for part in (PREFIX, MIDDLE, SUFFIX)]


def _check(sentinels: tuple[str, str, str]) -> None:
    """Refuse sentinels that couldn't be told apart once they stand between any two texts."""
    for a in sentinels:
        for b in sentinels:
            overlaps = any(a[i:] == b[: len(a) - i] for i in range(1, len(a)))
            if not a or overlaps or (a in b and a is not b):
                raise ValueError(f"sentinels must not be empty, overlap or contain each other: {sentinels}")


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Rearrange documents so that a model learns to fill in a missing middle.

    ``docs`` has ``doc_id`` and ``text``. Its rows and columns stay, and a
    struct ``fim`` is added, replacing a column of that name: ``n_lines``;
    ``form``, the order of the parts: ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``, left as it is; ``prefix_chars`` and
    ``middle_chars`` in code points, null if plain; ``text``, the rearranged
    document; and ``sha256`` of that text.

    A document is cut after two of its lines, which may leave parts empty. The
    places and the form are drawn from a hash of ``seed`` and ``doc_id``, so
    reruns agree; rows that share an id draw alike, and a null id draws like an
    empty one. ``percent`` of the documents are rearranged, of these
    ``spm_percent`` as ``spm``. Null and empty texts and texts that hold a
    sentinel stay plain; a null text becomes empty.
    """
    _check(sentinels)
    ship_by_value(__name__)
    columns = ["n_lines", "form", "prefix_chars", "middle_chars", "text", "sha256"]

    def rearrange(key: str | None, text: str | None) -> tuple:
        whole = Piece(text or "", 0, len(text or ""))
        ends = [0, *(line.end() for line in _LINE.finditer(whole.buffer))]
        drawn = hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()
        first, second, rearranged, suffix_first = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        if len(ends) == 1 or rearranged % 100 >= percent or any(mark in whole.buffer for mark in sentinels):
            return len(ends) - 1, "plain", None, None, whole.buffer, digest([whole])
        form = "spm" if suffix_first % 100 < spm_percent else "psm"
        places = sorted((ends[first % len(ends)], ends[second % len(ends)]))
        pieces = arranged(whole.cut(*places), form, sentinels)
        return len(ends) - 1, form, places[0], places[1] - places[0], written(pieces), digest(pieces)

    @F.pandas_udf(
        "n_lines long, form string, prefix_chars long, middle_chars long, text string, sha256 string"
    )
    def fim(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([rearrange(k, t) for k, t in zip(keys, texts)], columns=columns)
        return rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn("fim", fim(F.col("doc_id").cast("string"), "text"))


def restore_text(docs: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Undo :func:`fill_in_middle` from its rearranged text and form alone.

    Adds a struct ``original`` with ``text`` and its ``sha256``, replacing a
    column of that name.
    """
    _check(sentinels)
    ship_by_value(__name__)

    @F.pandas_udf("text string, sha256 string")
    def original(texts: pd.Series, forms: pd.Series) -> pd.DataFrame:
        tables = [restored(text, form, sentinels) for text, form in zip(texts, forms)]
        return pd.DataFrame({"text": map(written, tables), "sha256": map(digest, tables)})

    return docs.withColumn("original", original("fim.text", "fim.form"))
