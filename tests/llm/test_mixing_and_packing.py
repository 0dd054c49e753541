"""Source targets, reproducible mixes, and packing as an exact round trip."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.jobs import default_tokenizer
from shelfwise.llm.mixing import mix_sources, repeat_copies, source_targets
from shelfwise.llm.packing import pack, packing_patterns, token_pieces


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, going, targets = 1.5 * sum(sizes.values()), set(order), {}
    while going:
        level = left / sum(weights[s] for s in going)
        above = {s for s in going if level * weights[s] > 2 * sizes[s]}
        if not above:
            return targets | {s: level * weights[s] for s in going}
        targets |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        going -= above
    return targets


@pytest.mark.parametrize(
    "sizes",
    [{"a": 100, "b": 5, "c": 50, None: 10}, {"B": 1, "a": 1000, "é": 10, "z": 0}, {"a": 7}, {"a": 0}, {None: 3}],
)
def test_targets_equal_resharing_by_hand(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 50), "abc"[i % 7 % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    totals = mixed.groupBy("source").agg({"target": "max"}).collect()
    taken = defaultdict(int)
    for r in mixed.collect():
        assert r.copies <= 2 and r.size == len(r.text.split())
        taken[r.source] += r.copies * r.size
    for source, target in totals:
        assert taken[source] == pytest.approx(target, rel=0.05)
    again = {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in mixed.collect()}
    copies = Counter(r.doc_id for r in repeat_copies(mixed).collect())
    assert copies == Counter({r.doc_id: r.copies for r in mixed.collect() if r.copies})


def test_odd_documents_and_mixing(odd_docs, no_docs):
    mixed = mix_sources(odd_docs.withColumnRenamed("count", "size"))
    assert mixed.count() == odd_docs.count()
    assert mixed.where("size = 0").count() == 3
    assert mixed.where("copies is null or target is null").count() == 0
    assert mix_sources(no_docs).count() == 0


def test_patterns_use_every_length_once():
    rng = np.random.default_rng(3)
    histogram = dict(Counter(rng.integers(1, 2049, 5000).tolist()) + Counter(rng.integers(1, 200, 5000).tolist()))
    patterns = packing_patterns(histogram, 2048)
    used = Counter()
    for pattern, count in patterns.items():
        assert sum(pattern) <= 2048 and count > 0
        for size in pattern:
            used[size] += count
    assert used == Counter(histogram)
    total = sum(size * n for size, n in histogram.items())
    assert total / (2048 * sum(patterns.values())) > 0.98
    assert packing_patterns({}, 2048) == {}


def test_packed_sequences_hold_every_id_once(spark, odd_docs, no_docs):
    encode = Tokenizer.from_file(default_tokenizer())
    rows = pack(token_pieces(odd_docs, default_tokenizer(), length=256), length=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    for doc in odd_docs.where("doc_id is not null and doc_id <> 5").collect():
        ids = [i for _, part, _ in sorted(documents[doc.doc_id]) for i in part]
        assert ids == encode.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert documents[doc.doc_id][0][2] == len(ids)
    assert pack(token_pieces(no_docs, default_tokenizer())).count() == 0


def test_ids_equal_the_tokenizer_files(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["it's  a\n\n test ", " x", "\t\ta\r\n b ", "a<|endoftext|> b", "ñandú 中文 ١٢ ²½", "\x1c \x85 　x"]
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in token_pieces(docs, path).collect()}
    assert found == {i: [*whole.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
