"""Main text of made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import random
from itertools import product

from touchpoint.llm.html_text import BlockReader, main_text, minimum_cut

LONG = " ".join(["word"] * 40)


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(7)
    for _ in range(200):
        n = pick.randint(1, 8)
        evidence = [pick.choice([-8.0, -1.0, -0.3, 0.2, 1.5, 3.0]) for _ in range(n)]
        edges = [(a, b, pick.choice([0.4, 0.7, 2.0])) for a in range(n) for b in range(a + 1, n) if pick.random() < 0.5]

        def cost(labels):
            wrong = sum(abs(e) for e, content in zip(evidence, labels) if content != (e > 0))
            return wrong + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert abs(cost(minimum_cut(evidence, edges)) - min(map(cost, product([False, True], repeat=n)))) < 1e-6


def test_neighbours_decide_for_short_blocks():
    page = f"<div>Opening line</div><div>{LONG}</div><div>The end.</div>"
    reader = BlockReader()
    reader.feed(page)
    reader.close()
    assert [b.evidence > 0 for b in reader.blocks] == [False, True, False]
    assert main_text(page) == f"Opening line {LONG} The end."


def test_nothing_of_an_article_is_lost():
    assert main_text(f"<nav><a href=/>Home</a></nav><h1>Title</h1><p>{LONG}</p><p>The end.</p>") == f"Title {LONG} The end."
    assert main_text("<p>Hello there.</p>") == "Hello there."
    sources = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(4))
    formula = "<math><msup><mi>x</mi><mn>2</mn></msup></math>"
    page = f"<article><p>{LONG}</p><p>Here {formula} grows.</p><ul>{sources}</ul><div class=related><a href=/>More</a></div></article>"
    assert main_text(page) == f"{LONG} Here x2 grows. Source 0 Source 1 Source 2 Source 3"


def test_broken_markup_is_read_as_browsers_do():
    assert main_text("<![data[x]]><p>Kept text.</p><![if IE]><p>Also kept.</p><![endif]><![CDATA[y]]>") == "Kept text. Also kept."
    pick = random.Random(1)
    pieces = ["<", "!", "[", ">", "]", "/", "a", "div", "--", "?", "&", "#x41;", "CDATA", "doctype", '"', "=", "script", "textarea", "&#xfffffff;", "&#0;"]
    for _ in range(3000):
        main_text("".join(pick.choices(pieces, k=pick.randint(1, 25))))
