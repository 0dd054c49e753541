"""The source audit against plain counting, and its behaviour on odd documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfwise.llm import divergence
from shelfwise.llm.divergence import source_divergence


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """All of it by whole-number arithmetic over one dictionary."""
    docs_with: dict = defaultdict(Counter)
    counts: dict = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs_with[lang].update(set(terms))
        counts[lang][source].update(terms)
    found = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs_with[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for source, p in each.items():
            pairs = {o: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for o, q in each.items() if o != source}
            terms = {
                t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t])
                for t in kept if sources[source][t] and p[t] > whole[t]
            }
            for part, values in (("pair", pairs), ("term", terms)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))
                found |= {
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(order, 1)
                    if part == "pair" or rank <= top
                }
    return found


@pytest.fixture(scope="module")
def documents():
    """Invented texts of two languages and nine sources, with nulls, rare terms and terms with long common prefixes."""
    rng = random.Random(4)
    pool = ["Weather", "weatherproof", "weatherproofing", "été", "étés", "No1else", "a", "b_c", "ß", "rain"]
    rows = [(None, None, None), ("en", "alone", ""), ("en", "s0", "only-here"), ("xx", "q", "few words"), ("xx", "r", None)]
    for _ in range(400):
        source = rng.randrange(8)
        words = rng.choices(pool[source % 4 :], k=rng.randrange(1, 12)) + [f"rare{rng.choice('abcdefghijklm')}x"]
        rows.append((rng.choice(["en", "fr"]), f"s{source}", " ".join(words)))
    return rows


@pytest.mark.parametrize("source_block, term_block", [(128, 2000), (3, 4)])
def test_audit_equals_plain_counting(spark, documents, monkeypatch, source_block, term_block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    docs = spark.createDataFrame(documents, "lang string, source string, text string").repartition(3)
    found = [tuple(r) for r in source_divergence(docs, min_docs=10, top_terms=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_audit(documents, 10, 4)


def test_pieces_of_a_task_add_up(spark, documents, monkeypatch):
    monkeypatch.setattr(divergence, "TEXT_AT_ONCE", 300)
    monkeypatch.setattr(divergence, "ENTRIES_AT_ONCE", 50)
    docs = spark.createDataFrame(documents, "lang string, source string, text string").coalesce(1)
    assert {tuple(r) for r in source_divergence(docs, min_docs=10).collect()} == plain_audit(documents, 10, 10)


def test_terms_are_split_for_many_texts_at_once():
    texts = pa.array(["skipped", "", "One two", "TWO-été", "", "7", "été"]).cast(pa.large_binary())[1:]
    text, term, terms = divergence.terms_of(texts)
    assert terms.to_pylist() == ["one", "two", "été"]
    assert list(zip(text, term)) == [(1, 0), (1, 1), (2, 1), (2, 2), (5, 2)]
    assert len(divergence.terms_of(texts[:1])[0]) == 0


def test_odd_documents_are_audited(spark, odd_docs, no_docs):
    renamed = odd_docs.withColumnsRenamed({"count": "term", "label": "p", "line": "group_id"})
    found = {tuple(r) for r in source_divergence(renamed, min_docs=2).collect()}
    assert found == plain_audit([(r.lang, r.source, r.text) for r in odd_docs.collect()], 2, 10)
    assert source_divergence(no_docs).count() == 0
