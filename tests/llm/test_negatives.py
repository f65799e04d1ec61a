"""Hard negatives against a comparison of all pairs of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank int"


def brute_force(rows, anchors):
    found = []
    for anchor, label, own in rows:
        if anchor not in anchors:
            continue
        scores = [(-int(np.dot(own, v)), i, l) for i, l, v in rows if i != anchor]
        for score, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fits = sorted(s for s in scores if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score)[:3]
            found += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD", 300)
    monkeypatch.setattr(negatives, "TOGETHER", 16)
    draw = np.random.default_rng(5)
    middles = draw.integers(-40, 40, (6, 7))
    vectors = middles[draw.integers(6, size=700)] + draw.integers(-9, 10, (700, 7))
    # Many ties, from small numbers and from copies.
    vectors[500:600] = vectors[500:600] // 8
    vectors[600:650] = vectors[600]
    rows = [(i, int(draw.integers(4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 7), (901, None, [1.0] * 7), (902, 1, None), (903, 1, [None] + [1.0] * 6),
           (904, 1, [float("inf")] + [1.0] * 6), (905, 1, [float("nan")] * 7), (906, 1, [9.0] * 3), (907, 1, []), rows[20], rows[20]]
    table = spark.createDataFrame([(i, l, v and [x if x is None else float(x) for x in v], 1) for i, l, v in rows + odd], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    expected = brute_force(rows, range(0, 700, 20))
    assert len(expected) > 300 and sorted(tuple(map(int, r)) for r in found.collect()) == expected
    assert negatives.hard_negatives(table.where("rank > 1"), F.col("vec_id") % 20 == 0).count() == 0


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, -1.0, 7.0, 7.0]), np.array([0.5, 2.0, -4.0])
    cells = list(negatives.cells_by_bound(first, second))
    assert [b for b, _, _ in cells] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in cells}) == 12 and all(b == first[i] + second[j] for b, i, j in cells)
