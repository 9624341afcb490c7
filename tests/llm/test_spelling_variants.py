"""Spelling variants against a comparison of all pairs of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from touchpoint.llm.spelling_variants import near_words, spelling_variants, vocabulary

SCHEMA = "doc_id long, text string, word int"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: best for w in words if near[w] and words[best := min(near[w], key=lambda v: (-words[v], v))] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def test_variants_of_random_words(spark):
    pick = random.Random(2)
    words = ["".join(pick.choice("aeiqéÉ÷") for _ in range(pick.choice([4, 5, 5, 6, 7]))) for _ in range(250)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(250)], k=400)) for _ in range(12)]
    texts += [None, "", "12 34", "Straße-STRASSE straße, Straße\nstrasse strasse", "chain " * 3 + "chains " * 6 + "chainsx " * 12 + "chainsxy " * 24, "naïve " * 4 + "naive " * 8, "Łódź Łódźx"]
    found = [tuple(r) for r in spelling_variants(vocabulary(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA))).collect()]
    assert len(set(found)) == len(found) and set(found) == expected(texts)
    assert ("chain", "chains", "chainsxy", 3, 1, 6) in found


def test_every_near_pair_is_met_once_in_each_order(spark):
    pick = random.Random(4)
    words = sorted({"".join(pick.choice("abiz") for _ in range(pick.choice([5, 6]))) for _ in range(300)})
    pairs = [(r["word"], r["other"]) for r in near_words(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_no_words(spark):
    assert spelling_variants(vocabulary(spark.createDataFrame([], SCHEMA))).count() == 0
