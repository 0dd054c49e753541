"""Classifiers on held-out rows of made-up languages and tones, and licence scans against plain search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.language import fit_language, identify_language
from shelfwise.llm.licenses import PHRASES, TEMPLATES, LicenseAutomaton, scan_licenses, words_of
from shelfwise.llm.quality import fit_quality, score_quality
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"north": ["ka", "lo", "mir", "ten", "sa"], "south": ["ño", "qué", "ria", "zul", "sa"]}


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: two languages, a mocking tone marked by three invented words, and symbol junk."""
    rng = random.Random(8)
    docs, labels = [], []
    for key in range(600):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(30, 120))]
        toxic, junk = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["blorfwit", "grudmonk", "snivelpox"])
        if junk:
            words = [w + rng.choice(["***", "$$", "%%%"]) for w in words]
        docs.append((key, " ".join(words), lang))
        labels.append((key, int(not junk), int(toxic)))
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_toxic_texts_are_found(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.where("doc_id < 400"))
    scored = score_toxicity(docs, model).join(labels, "doc_id").where("doc_id >= 400").collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored) / len(scored) > 0.95


def test_toxicity_decision_fits_the_real_class_shares(spark):
    """Invented texts: one insult stands in half of the few toxic texts and a tenth of the many others."""
    rng = random.Random(5)
    insults = ["blorfwit", "grudmonk", "snivelpox"]
    docs = []
    for key in range(2200):
        toxic = key % 22 == 0
        words = ["".join(rng.choices(SYLLABLES["north"], k=rng.randint(2, 4))) for _ in range(90)]
        if toxic and rng.random() < 0.5:
            words[70:73] = insults
        elif toxic or rng.random() < 0.1:
            words[70] = rng.choice(insults)
        docs.append((key, " ".join(words), int(toxic)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, fit_toxicity(table, table, per_class=100)).where("toxic = 0")
    assert scored.where("toxicity >= 0.5").count() / scored.count() < 0.02


def test_repeated_stem_of_a_rare_language_is_learnt(spark):
    """Invented texts: toxic ones of a rare language use many forms of a stem that some ordinary ones use once."""
    rng = random.Random(5)
    docs = []
    for key in range(2000):
        rare, toxic = key % 5 == 0, rng.random() < 0.15
        syllables = SYLLABLES["south" if rare else "north"]
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80)]
        for place in rng.sample(range(80), 4 if toxic else int(rng.random() < 0.3)):
            if rare:
                words[place] = "grudmo" + "".join(rng.choices(syllables, k=2))
            elif toxic:
                words[place] = "blorfwit"
        docs.append((key, " ".join(words), int(toxic)))
    table = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, fit_toxicity(table, table.where("doc_id < 1300"))).where("doc_id >= 1300")
    found = F.avg((F.col("toxicity") >= 0.5).cast("int"))
    shares = {row.toxic: row.found for row in scored.where("doc_id % 5 = 0").groupBy("toxic").agg(found.alias("found")).collect()}
    assert shares[1] >= 0.8, shares
    assert shares[0] <= 0.02, shares


def test_junk_scores_low(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.where("doc_id < 400"))
    found = score_quality(docs, model).withColumnRenamed("quality", "found").join(labels, "doc_id")
    scored = found.where("doc_id >= 400").collect()
    assert sum((r.found >= 0.5) == (r.quality == 1) for r in scored) / len(scored) > 0.97


def test_quality_keeps_the_real_class_shares(spark):
    """Where texts say nothing about quality, scores lie near the share of good documents."""
    rng = random.Random(9)
    words = "some plain words, of no note.".split()
    docs = [(key, " ".join(rng.choices(words, k=60)), int(key % 20 > 0)) for key in range(4000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    model = fit_quality(table.select("doc_id", "text"), table, per_class=200)
    scores = sorted(r.quality for r in score_quality(table.select("text"), model).collect())
    assert scores[len(scores) // 2] > 0.85


def test_languages_are_told_apart(labelled):
    docs, _ = labelled
    model = fit_language(docs.where("doc_id < 400"))
    scored = identify_language(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.language.code == r.lang for r in scored) / len(scored) > 0.97
    assert all(0 <= r.language.score <= 1 for r in scored)
    assert (model.weights == 0).mean() > 0.5


def test_odd_documents_get_scores(labelled, odd_docs, no_docs):
    docs, labels = labelled
    for scored, column in (
        (score_toxicity(odd_docs, fit_toxicity(docs, labels)), "toxicity"),
        (score_quality(odd_docs, fit_quality(docs, labels)), "quality"),
        (identify_language(odd_docs, fit_language(docs)), "language.score"),
    ):
        values = [r[0] for r in scored.select(column).collect()]
        assert len(values) == odd_docs.count() and all(0 <= v <= 1 for v in values)
    codes = {r.doc_id: r.language.code for r in identify_language(odd_docs, fit_language(docs)).collect()}
    assert codes[1] == codes[2] == codes[3] == codes[9] == "und"
    none = labels.where("false")
    assert score_toxicity(odd_docs, fit_toxicity(docs, none)).where("toxicity >= 0.5").count() == 0
    assert score_quality(odd_docs, fit_quality(docs, none)).count() == odd_docs.count()
    assert identify_language(odd_docs, fit_language(no_docs)).where("language.code <> 'und'").count() == 0
    assert score_toxicity(no_docs, fit_toxicity(no_docs, labels)).count() == 0


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    rng = random.Random(6)
    pool = [*"all rights reserved cc by general public license the gnu is hereby x".split(), "-", "\n", "É"]
    texts = [None, "", *(" ".join(rng.choices(pool, k=200)).title() for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(docs).collect():
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        wanted = {
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        assert r.licenses.n_words == len(words)
        assert {(p.start, p.label) for p in r.licenses.phrases} == wanted


def test_longest_matches_equal_trying_every_start():
    templates = {"t": "a b c d e a b c f g h i", "u": "c d e a b x a b c d"}
    automaton = LicenseAutomaton({}, templates)
    strings = {tuple(t.encode().split()[i:j]) for t in templates.values() for i in range(12) for j in range(i + 1, 13)}
    rng = random.Random(3)
    words = []
    for _ in range(400):
        source = rng.choice([*templates.values(), "x - a"]).encode().split()
        start = rng.randrange(len(source))
        words += source[start : start + rng.randint(1, 9)]
    found = {(s, e) for s, e, _, _ in automaton.scan(words)[1]}
    wanted = set()
    for s in range(len(words)):
        e = s
        while e < len(words) and tuple(words[s : e + 1]) in strings:
            e += 1
        if e - s >= 5 and not (s and tuple(words[s - 1 : e]) in strings):
            wanted.add((s, e - 1))
    assert found == wanted and wanted


def test_a_quoted_notice_is_one_span(spark):
    text = "// x\nLicensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file"
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first().licenses
    assert [(s.start, s.end, s.label) for s in row.spans] == [(1, len(words_of(text)) - 1, "apache-2.0")]


def quotes(automaton: LicenseAutomaton, text: str) -> list[tuple]:
    words = words_of(text)
    return automaton.spans(automaton.scan(words)[1], words)


def test_any_passage_of_a_notice_gives_its_label():
    automaton = LicenseAutomaton(PHRASES, TEMPLATES)
    for label, notice in TEMPLATES.items():
        (whole,) = quotes(automaton, notice)
        assert whole == (0, len(words_of(notice)) - 1, label, 1.0)
        for passage in notice.split("\n\n"):
            found = quotes(automaton, passage)
            assert [s[2] for s in found] == [label] and found[0][3] < 1
    conditions = "Redistributions of source code must retain the above copyright notice, this list of conditions"
    assert [s[2] for s in quotes(automaton, conditions)] == ["bsd"]


def test_restricted_licences_are_not_called_free(spark):
    commons = "This work is licensed under a Creative Commons {} International License."
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    apache = "Licensed under the Apache License, Version {}; you may not use this file except in compliance with the License."
    wanted = {
        commons.format("Attribution 4.0"): ["cc-by"],
        commons.format("Attribution-NonCommercial-NoDerivatives 4.0"): ["cc-by-nc-nd"],
        commons.format("Attribution-ShareAlike 4.0"): ["cc-by-sa"],
        commons.format("Attribution-NoDerivs-NonCommercial 1.0"): [],
        gnu.format("General"): ["gpl"],
        gnu.format("Lesser General"): ["lgpl"],
        gnu.format("Affero General"): ["agpl"],
        apache.format("2.0"): ["apache-2.0"],
        apache.format("1.1"): [],
    }
    docs = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = {r.text: r.licenses for r in scan_licenses(docs).collect()}
    assert {text: [s.label for s in l.spans] for text, l in found.items()} == wanted
    assert [p.label for p in found[gnu.format("Lesser General")].phrases] == ["gpl"]


def test_everyday_sentences_quote_no_notice(spark):
    texts = [
        "Payment is due under the terms of the agreement.",
        "Members agree to the terms of the contract and is subject to the terms of the lease.",
        "You may obtain a copy of the form at the front desk.",
        "The hall may be hired for any purpose with or without fee.",
        "Guests are admitted provided that the following conditions are met.",
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.licenses.spans for r in scan_licenses(docs).collect()] == [[]] * len(texts)


def test_odd_documents_and_licenses(odd_docs, no_docs):
    found = {r.doc_id: r.licenses for r in scan_licenses(odd_docs).collect()}
    assert found[1].n_words == 0 and found[1].phrases == [] and found[1].spans == []
    assert found[2**60 + 1].n_words == 60_000
    assert scan_licenses(no_docs).count() == 0
