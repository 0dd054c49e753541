"""Near duplicates, shared lines and components against plain versions of themselves."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.near_duplicates import SLOTS, drop_near_duplicates, near_duplicates, super_min_hash
from shelfwise.llm.shingles import shingle_sets


def plain_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def plain_groups(docs: list[tuple[int, str]], width: int, percent: int) -> dict[int, int]:
    sets = {key: plain_shingles(text, width) for key, text in docs}
    root = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {key: new if r == old else r for key, r in root.items()}
    return root


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    return [rng.choice(["x", "y", "z"]) + w if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def families(spark):
    """Families of texts edited again and again, so that links form chains."""
    rng = random.Random(4)
    docs, key = [], 0
    for size in [1] * 20 + [2] * 15 + [6] * 5 + [60]:
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(size):
            docs.append((key, " ".join(words)))
            words = edited(rng, words, rng.choice([0.0, 0.01, 0.03, 0.06]))
            key += 1
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_comparing_all_pairs(spark, families, width, percent):
    found = near_duplicates(spark.createDataFrame(families, "doc_id long, text string"), width, percent).collect()
    wanted = plain_groups(families, width, percent)
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(plain_shingles(t, width)) for k, t in families}


def test_large_groups_are_split_without_losing_links(spark, families, monkeypatch):
    import shelfwise.llm.near_duplicates as module

    monkeypatch.setattr(module, "SIGNATURE_BLOCK", 7)
    monkeypatch.setattr(module, "SET_BLOCK", 5)
    found = near_duplicates(spark.createDataFrame(families, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(families, 3, 85)


def test_odd_documents_and_near_duplicates(odd_docs, no_docs):
    rows = near_duplicates(odd_docs, 3, 85).collect()
    assert len(rows) == odd_docs.count()
    components = {r.doc_id: r.component_id for r in rows}
    assert components[5] == components[6] == 5
    assert components[1] == 1 and components[2] == 2 and components[3] == 3
    assert components[2**60 + 1] == 2**60 + 1
    assert near_duplicates(no_docs).count() == 0
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, 5, None, 2**60 + 1, 8, 9])


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 900, dtype=np.uint64)
    a, b = super_min_hash([elements[:700], elements[100:]])
    assert abs((a == b).sum() / SLOTS - 600 / 900) < 0.15
    assert (super_min_hash([elements[:1]])[0] == super_min_hash([elements[:1]])[0]).all()


def test_shingles_count_like_words_do():
    texts = ["A b\x0bc  D", "a B c d", "x", "", None, "é é É", "a b c a b c a b c"]
    assert [len(s) for s in shingle_sets(texts, 3)] == [len(plain_shingles(t, 3)) for t in texts]
    first, second, *_ = shingle_sets(texts, 3)
    assert (first == second).all()


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5), (141, 100)], "a long, b long"))
    components = {r.node: r.component for r in found.collect()}
    assert {components[i] for i in range(100, 142)} == {100}
    assert {components[i] for i in [7, *range(200, 230)]} == {7}
    assert components[5] == 5
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_line_removal(texts: list[str | None], least: int) -> list[tuple[str, int, int]]:
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    lines = [(text or "").split("\n") for text in texts]
    seen = Counter(k for doc in lines for k in {key(line) for line in doc} if k)
    stay = [[line for line in doc if seen[key(line)] < least] for doc in lines]
    return [("\n".join(s), len(doc), len(doc) - len(s)) for s, doc in zip(stay, lines)]


def test_shared_lines_go_everywhere(spark):
    rng = random.Random(2)
    pool = ["Home", " home\t", "HOME", "É", "é", "", "  ", "only here", "a ", "footer \r"]
    texts = [None, "", *("\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = drop_shared_lines(docs, min_docs=12).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in found] == plain_line_removal(texts, 12)


def test_odd_documents_and_shared_lines(odd_docs, no_docs):
    found = drop_shared_lines(odd_docs.withColumnRenamed("count", "n_lines"), min_docs=3)
    assert found.count() == odd_docs.count()
    assert {r.text for r in found.where("doc_id in (5, 6)").collect()} == {""}
    assert found.where("doc_id = 1152921504606846977").first().n_dropped == 0
    assert drop_shared_lines(no_docs).count() == 0
