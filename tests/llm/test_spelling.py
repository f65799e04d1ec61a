"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from orderlens.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    draw = random.Random(3)
    parts = ["th", "in", "er", "an", "ÿ", "aa", "ment"]
    words = {"".join(draw.choices(parts, k=draw.randint(3, 6))) for _ in range(300)} | {"a" * 400, "a" * 401}
    for word in sorted(words)[:150]:
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "é" + word[at:], word[:at] + "x" + word[at + 1:]}
    n = {w: draw.choice([5, 6, 30, 30, 200, 1000]) for w in words if len(w) >= 6}
    found = spelling.spelling_variants(spark.createDataFrame([*n.items(), (None, 7)], "word string, n long")).collect()
    assert sorted(r.word for r in found) == sorted(n)
    others = {w: [v for v in n if near(v, w)] for w in n}
    forms = {w: min(own, key=lambda v: (-n[v], v)) for w, own in others.items() if own}
    forms = {w: f for w, f in forms.items() if n[f] >= 5 * n[w]}
    assert len(forms) > 100
    for r in found:
        root = r.word
        while root in forms:
            root = forms[root]
        form = forms.get(r.word)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form, root, n[r.word], len(others[r.word]), n.get(form))


def test_word_counts(spark):
    texts = [None, "", "Éclair éclair ÉCLAIR", "garden-Garden GARDEN_gardens", "short garden", "\u212Aelvin"] * 3
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r.word: r.n for r in spelling.count_words(table, least=3).collect()}
    # The Kelvin sign isn't a letter here, and É stays a capital.
    assert counts == {"Éclair": 6, "éclair": 3, "garden": 12, "gardens": 3}
    assert spelling.spelling_variants(spelling.count_words(table.where("n > 1"))).count() == 0
