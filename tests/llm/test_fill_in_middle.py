"""Fill-in-the-middle: exact round trips, and the rearrangement written out by hand."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.fill_in_middle import SENTINELS, arranged, Piece, fill_in_middle, restore_text, restored, written


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_rearranged_by_hand():
    parts = Piece("one\ntwo\nthree", 0, 13).cut(4, 8)
    assert written(arranged(parts, "psm")) == "<P>one\n<S>three<M>two\n"
    assert written(arranged(parts, "spm")) == "<S>three<P>one\n<M>two\n"


def test_every_text_comes_back(spark):
    """Texts of lines that look like parts of sentinels."""
    rng = random.Random(2)
    texts = ["".join(rng.choices(["\n", "<", "P>", "<S", "é", "word ", ">", "𝄞"], k=rng.randrange(40))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    forms = set()
    for r in restore_text(fill_in_middle(docs)).collect():
        lines = r.text.splitlines(keepends=True) if "\n" in r.text else [r.text] * bool(r.text)
        assert r.fim.n_lines == len(lines)
        drawn = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        if not r.text or any(s in r.text for s in SENTINELS):
            form, text = "plain", r.text
            assert r.fim.prefix_chars is None and r.fim.middle_chars is None
        else:
            a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
            prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
            form = "spm" if h4 % 100 < 50 else "psm"
            text = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert (r.fim.prefix_chars, r.fim.middle_chars) == (len(prefix), len(middle))
        assert (r.fim.form, r.fim.text, r.fim.sha256) == (form, text, sha(text))
        assert (r.original.text, r.original.sha256) == (r.text, sha(r.text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_shares_of_forms(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    found = dict(fill_in_middle(docs, percent=40, spm_percent=25).groupBy("fim.form").count().collect())
    assert abs(found["plain"] - 1200) < 100 and abs(found["spm"] - 200) < 60


def test_odd_documents_come_back(odd_docs, no_docs):
    docs = odd_docs.withColumnsRenamed({"count": "fim", "label": "original", "line": "form"})
    rows = restore_text(fill_in_middle(docs)).collect()
    assert len(rows) == docs.count() and all(r.original.text == (r.text or "") for r in rows)
    assert restore_text(fill_in_middle(no_docs)).count() == 0


def test_sentinels_that_overlap_are_refused(odd_docs):
    with pytest.raises(ValueError, match="sentinels"):
        fill_in_middle(odd_docs, sentinels=("aba", "<M>", "<S>"))
    assert written(restored("x", "plain")) == "x"
