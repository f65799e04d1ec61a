"""Removal of earlier passages against a search of all windows."""

from __future__ import annotations

import random

from orderlens.llm import passages


def brute_force(rows: list[tuple[int | None, str | None]], window: int) -> list[str]:
    order = lambda row: (row[0] is not None, row[0] or 0, passages._digest((row[1] or "").encode()))
    seen, kept = set(), {}
    for row in sorted(set(rows), key=order):
        words = (row[1] or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            if (own := tuple(words[i : i + window])) in seen:
                gone.update(range(i, i + window))
            seen.add(own)
        kept[row] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return [kept[row] for row in rows]


def test_passages_match_brute_force(spark, monkeypatch):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(60)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, short = prose(40), prose(7)
    texts = [None, "", " \n ", "one", *[prose(draw.randint(1, 120)) for _ in range(30)], "a " * 300, "a b " * 90]
    texts += [f"{prose(draw.randint(0, 9))} {passage} {prose(draw.randint(0, 9))}" for _ in range(25)]
    texts += [f"{prose(12)} {short} {prose(12)}" for _ in range(25)] + [f"{passage}\n{passage}", texts[5], texts[5], "x" * 100_000]
    rows = [(i if i % 9 else None if i % 2 else i // 2, t) for i, t in enumerate(texts)]
    rows += [rows[5], rows[40], rows[40]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, doc int, own string")
    expected = sorted(zip(map(str, [r[0] for r in rows]), brute_force(rows, 12)))
    for crowd in (500, 3):
        # With a small crowd, common phrases are dealt anew by whole windows.
        monkeypatch.setattr(passages, "CROWD", crowd)
        found = passages.drop_repeated_passages(table, 12).collect()
        assert sorted((str(r.doc_id), r.kept) for r in found) == expected
        assert all(len(r.kept.split()) == r.n_words - sum(s.end - s.start for s in r.removed) for r in found)
    assert passages.drop_repeated_passages(table.where("doc > 1")).count() == 0


def test_matching_statistics():
    draw = random.Random(2)
    for _ in range(200):
        known = [draw.choices("abc", k=draw.randint(0, 12)) for _ in range(3)]
        automaton = passages.SuffixAutomaton()
        for words in known:
            automaton.add(words)
        text = draw.choices("abcd", k=15)
        holds = lambda part: any(part == w[i : i + len(part)] for w in known for i in range(len(w) + 1))
        assert list(automaton.matches(text)) == [
            max(n for n in range(end + 1) if holds(text[end - n : end])) for end in range(1, 16)]
