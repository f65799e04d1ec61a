"""Quality verdicts against the same estimates in NumPy."""

from __future__ import annotations

import math
import random

import numpy as np

from orderlens.llm import outliers


def measures(text: str | None) -> tuple[bool, list[float]]:
    n, characters, symbols, repeated_lines, repeated = outliers.text_statistics(text)
    words, lines = max(n, 1), (text or "").count("\n") + 1
    return n < 10 or 100 * repeated > 20 * n, [
        math.log1p(n), characters / words, math.log1p(100 * symbols / words), repeated_lines / lines, repeated / words]


def middle(values: np.ndarray, share: float) -> float:
    return np.sort(values)[math.ceil(share * len(values)) - 1]


def centre(x: np.ndarray, prior=None) -> tuple[np.ndarray, np.ndarray, float]:
    floors = np.diag(np.square(list(outliers.MEASURES.values())))
    blend = lambda n, own, more: (n * own + outliers.PRIOR_ROWS * more) / (n + outliers.PRIOR_ROWS)
    distance = lambda mean, spread: np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(spread + floors), x - mean)
    mean, spread = np.array([middle(c, 0.5) for c in x.T]), np.zeros((5, 5))
    for _ in range(4):
        far = distance(mean, spread)
        chosen = x[far <= middle(far, 0.75)]
        mean, spread = chosen.mean(0), np.cov(chosen.T, bias=True)
        if prior:
            mean, spread = (blend(len(chosen), own, more) for own, more in zip((mean, spread), prior))
    median = middle(distance(mean, spread), 0.5)
    return mean, spread, blend(len(chosen), median, prior[2]) if prior else median


def test_verdicts_match_numpy(spark):
    draw = random.Random(7)
    word = lambda most: "".join(draw.choices("abcdefgh", k=draw.randint(2, most)))
    rows = [(f"l{k % 2}" if k % 50 else None, f"s{min(k % 7, 3)}", " ".join(
        word(6 + 3 * (k % 2)) + "#" * (draw.random() < 0.02) + "\n" * (draw.random() < 0.1) for _ in range(draw.randint(8, 200))))
        for k in range(500)]
    rows += [(l, s, t + "$%&|" * 40 * draw.randint(1, 40)) for l, s, t in rows[:40]] + [("l0", "s0", None), ("l0", None, ""), *rows[:3]]
    table = spark.createDataFrame([(i, *r, 1.0) for i, r in enumerate(rows)],
                                  "doc_id long, lang string, source string, text string, mean double")
    found = {r.doc_id: r.kept for r in outliers.judge_quality(table).collect()}
    known = [(l or "", s or "", *measures(t)) for l, s, t in rows]
    passed = lambda *key: np.array([x for l, s, failed, x in known if not failed and (l, s)[: len(key)] == key])
    wide = {l: centre(passed(l)) for l in {k[0] for k in known}}
    own = {k: centre(passed(*k), wide[k[0]]) for k in {k[:2] for k in known} if len(passed(*k)) > 0}
    floors = np.diag(np.square(list(outliers.MEASURES.values())))
    rejected = 0
    for i, (lang, source, failed, x) in enumerate(known):
        if not failed:
            mean, spread, median = own[lang, source]
            far = (x - mean) @ np.linalg.inv(spread + floors) @ (x - mean) * min(1, outliers.MEDIAN_DISTANCE / median)
            assert found[i] == (far <= 60) or abs(far - 60) < 1e-6
            rejected += far > 60
        else:
            assert not found[i]
    assert 0 < rejected < 60, rejected
