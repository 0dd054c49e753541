"""Main text of web pages: held-out layouts, exact decoding and sums on short chains, and odd markup."""

from __future__ import annotations

import html
import itertools
import os
import re

import numpy as np
import pytest

from shelfwise.llm.main_text import PageModel, _marginals, blocks, decode, extract_main_text, extractor, fit_page_model
from shelfwise.llm.page_examples import example_pages
from tests.conftest import data_root


@pytest.fixture(scope="module")
def model():
    return fit_page_model(example_pages())


def test_pages_put_together_anew(model):
    wrong = total = 0
    for page in example_pages(200, seed=99):
        found = blocks(page)
        wanted = "\n".join(b.text for b in found if b.main)
        wrong += extractor(model)(page) != wanted
        total += 1
    assert wrong / total < 0.03


def test_articles_of_the_pages_table(spark, model):
    """In these pages the article is one element, so that plain cutting finds it."""
    pages = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pages.parquet"))
    for r in extract_main_text(pages, model).collect():
        article = re.search("<article>(.*?)</article>", r.html, re.DOTALL)[1]
        parts = (re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article))
        wanted = (" ".join(html.unescape(part).split()) for part in parts)
        assert r.text == "\n".join(filter(None, wanted))


def test_a_page_written_by_hand(model):
    page = """<!doctype html><body class="home"><div class="cookie-notice">We use cookies.</div>
    <header class="site-header"><a href="/">The Daily Example</a></header>
    <div class="post-content"><h1>Rain &amp; wind</h1><p>It rained <b>hard</b>er
    than   before.<script>var a = "<p>no</p>";</script> 3 < 4&nbsp;&lt;b&gt;.<p>Yes.
    <div class="ad">Buy umbrellas now, while they last.</div><ul><li>One thing that matters.<li>Another one.</ul></div>
    <div id="comments"><h3>2 comments</h3><p>I disagree with all of this, and I say so at length, as ever.</p></div>
    <form class="newsletter"><p>Get our letter.</p></form><footer>&copy; 2024 The Daily Example</footer>"""
    assert extractor(model)(page) == "\n".join(
        ["Rain & wind", "It rained harder than before. 3 < 4 <b>.", "Yes.", "One thing that matters.", "Another one."]
    )


def labellings(own, first, follows):
    for labels in itertools.product((0, 1), repeat=len(own)):
        moves = sum(follows[a][b] for a, b in zip(labels, labels[1:]))
        yield labels, first[labels[0]] + moves + sum(s for s, label in zip(own, labels) if label)


def test_decoding_and_sums_equal_trying_all_labellings():
    rng = np.random.default_rng(3)
    for size in (1, 2, 6):
        first, follows = rng.normal(size=2), rng.normal(size=(2, 2)) * 2
        chains = [rng.normal(size=n) * 2 for n in (size, 4)]
        page = np.repeat([0, 1], [size, 4])
        place = np.concatenate([np.arange(size), np.arange(4)])
        likely, moves = _marginals(np.concatenate(chains), page, place, first, follows)
        wanted_moves = np.zeros((2, 2))
        wanted = []
        for own in chains:
            tried = list(labellings(own, first, follows))
            weight = np.exp([score for _, score in tried])
            weight /= weight.sum()
            labels = np.array([labels for labels, _ in tried])
            wanted += list(weight @ labels)
            for row, w in zip(labels, weight):
                for a, b in zip(row, row[1:]):
                    wanted_moves[a, b] += w
            model = PageModel({}, tuple(first), tuple(map(tuple, follows)))
            assert tuple(decode(list(own), model)) == max(tried, key=lambda t: t[1])[0]
        assert np.allclose(likely[:, 1], wanted) and np.allclose(moves, wanted_moves)


def test_odd_pages(spark, model):
    """Pages cut off anywhere, broken markup, nulls, a very long page, and a column named text."""
    whole = example_pages(1)[0]
    pages = [None, "", " \n", "just words", "<", "<p", "<!-- no end", "<script>no end", "</p></p>", "<p class='x>a</p>", "&amp &bogus; &#0;"]
    pages += [whole[:n] for n in range(0, len(whole), 97)] + ["<div>" * 3000 + "deep", "<article>" + "<p>Some words here.</p>" * 30_000]
    table = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(table, model).collect()}
    assert len(found) == len(pages) and None not in found.values()
    assert found[0] == found[1] == found[2] == "" and found[len(pages) - 1].count("\n") == 29_999
    assert extract_main_text(table.where("false"), model).count() == 0
    nothing = fit_page_model([])
    assert extractor(nothing)("<article><p>Some words.</p></article>") == ""
