"""Hard negatives for contrastive training, mined with an inverted multi-index.

For an anchor and one of its positives, the nearest vectors of the same label, a
hard negative has another label and a score between given shares of the positive's:
near enough to teach something, but not so near that its label is in doubt.

Vectors are cut in halves, and each half has a codebook. A pair of codewords is a
cell, and a vector lies in the cell of the codewords nearest to its halves. No
vector of a cell scores higher than both codewords together, with the radii of
their members added. Cells are visited in descending order of this bound: a heap
walks the two sorted lists of half bounds together. A window is certified, and the
search ends, once no cell left can hold a score that belongs in it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.corpus import written

#: Codewords per half, and vectors from which they are learned.
CODEWORDS, SAMPLE = 16, 4096
#: Vectors of a shard, anchors searched together, and cells scored at once.
SHARD, TOGETHER, STEP = 20_000, 2048, 16


def codebook(points: np.ndarray, words: int = CODEWORDS, steps: int = 12) -> np.ndarray:
    """Up to ``words`` codewords: the means of groups of near points."""
    chosen = np.unique(points, axis=0)
    words = chosen[np.linspace(0, len(chosen) - 1, min(words, len(chosen))).astype(int)].astype(float)
    for _ in range(steps):
        own = nearest_word(points, words)
        sizes = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], words)
    return words


def nearest_word(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words ** 2).sum(1) - 2 * points @ words.T).argmin(1)


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, i, j) for all pairs of half bounds, the largest sum first."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap, seen = [(-(first[one[0]] + second[two[0]]), 0, 0)], {(0, 0)}
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(one[i]), int(two[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(one) and b < len(two) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(first[one[a]] + second[two[b]]), a, b))


class MultiIndex:
    """Vectors by cell, searched for the highest scores within windows."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        half = books[0].shape[1]
        own = [nearest_word(h, b) for h, b in zip((points[:, :half], points[:, half:]), books)]
        order = np.lexsort((ids, own[1], own[0]))
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        self.books, self.half = books, half
        cell = (own[0] * len(books[1]) + own[1])[order]
        self.starts = np.searchsorted(cell, np.arange(len(books[0]) * len(books[1]) + 1))
        self.radii = []
        for h, b, o in zip((points[:, :half], points[:, half:]), books, own):
            radius = np.full(len(b), -np.inf)
            np.maximum.at(radius, o, np.sqrt(((h - b[o]) ** 2).sum(1)))
            self.radii.append(radius)

    def search(self, anchor: np.ndarray, fits, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best per window (low, high), among the rows whose label ``fits``."""
        halves = anchor[: self.half], anchor[self.half :]
        norms = [np.sqrt((h ** 2).sum()) for h in halves]
        # Codewords without members have no radius and no cells.
        bounds = [np.where(r < 0, -np.inf, b @ h + n * np.maximum(r, 0)) for h, b, r, n in zip(halves, self.books, self.radii, norms)]
        slack = 1e-9 * (1 + sum(np.abs(b[np.isfinite(b)]).max(initial=0) for b in bounds))
        scores, ids, waiting = np.empty(0), np.empty(0, np.int64), []
        missing = np.full(len(windows), True)

        def take() -> None:
            nonlocal scores, ids
            rows = np.concatenate([np.arange(a, b) for a, b in waiting])
            rows = rows[fits(self.labels[rows], self.ids[rows])]
            new = self.points[rows] @ anchor
            near = (new >= windows[:, 0].min()) & (new <= windows[:, 1].max())
            scores, ids = np.append(scores, new[near]), np.append(ids, self.ids[rows][near])
            waiting.clear()

        for bound, i, j in cells_by_bound(*bounds):
            bound += slack
            cell = i * len(self.books[1]) + j
            a, b = self.starts[cell], self.starts[cell + 1]
            if bound < windows[missing, 0].min(initial=np.inf):
                break
            if a < b:
                waiting.append((a, b))
            if len(waiting) == STEP:
                take()
                for w in np.flatnonzero(missing):
                    inside = scores[(scores >= windows[w, 0]) & (scores <= windows[w, 1])]
                    # Rows that tie with the last of the best may still have smaller ids.
                    missing[w] = len(inside) < k or np.partition(inside, -k)[-k] <= bound
        if waiting:
            take()
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        best = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
        return [(ids[b], scores[b]) for b in best]


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id, with a label and a vector of finite components and of the usual length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usual = good.agg(F.mode(F.size("embedding"), True)).scalar()
    good = good.where(F.size("embedding") == usual)
    return good.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """The best ``negatives`` per anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; ``anchors`` says which rows are
    anchors. Scores are inner products, exact for whole numbers up to 2^53. An
    anchor's positives are the ``positives`` rows of its label with the highest
    scores. A negative has another label and a score from ``least`` to ``most``
    percent of the positive's. Ties go to smaller ids. Rows without id or label
    take no part, nor do those whose vector is null, has null or non-finite
    components, or another length than most. Of rows that share an id, the one with
    the smallest label and vector counts.
    """
    rows = written(_usable(vectors).withColumn("asked", F.coalesce(anchors, F.lit(False))), "labelled-vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    points = np.stack(sample) if len(sample) else np.zeros((1, 2))
    half = (points.shape[1] + 1) // 2
    books = codebook(points[:, :half]), codebook(points[:, half:])
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-asked // TOGETHER))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys, columns = ["shard", "block"], ["anchor", "own", "vector", "ids", "scores"]
    index = rows.select("vec_id", "label", "embedding", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def search(asking: DataFrame, same: bool, k: int) -> DataFrame:
        """Searches each shard for each block of anchors, which bring the scores that their windows depend on."""
        def run(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(points) and len(asking):
                own = MultiIndex(np.stack(points["embedding"]), points["vec_id"].to_numpy(), points["label"].to_numpy(), books)
                for anchor, label, vector, ids, scores in zip(*(asking[c] for c in columns)):
                    if same:
                        fits = lambda labels, others: (labels == label) & (others != anchor)
                        windows = np.array([[-np.inf, np.inf]])
                    else:
                        fits = lambda labels, others: labels != label
                        windows = np.outer(scores, [least, most])
                    # Scores are taken in hundredths, so that percentages of whole numbers stay exact.
                    for positive, score, (found, hundredths) in zip(ids, scores, own.search(100 * vector, fits, windows, k)):
                        out += [(anchor, positive, score, *row) for row in zip(found, hundredths / 100)]
            return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

        found = index.groupBy(*keys).cogroup(asking.withColumn("shard", every(shards)).groupBy(*keys)).applyInPandas(
            run, "anchor_id long, positive_id long, positive_score double, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    asking = rows.where("asked").select(F.col("vec_id").alias("anchor"), F.col("label").alias("own"),
                                        F.col("embedding").alias("vector"), dealt(blocks).alias("block"))
    nothing = F.array(F.lit(0)).cast("array<long>").alias("ids"), F.array(F.lit(0.0)).alias("scores")
    best = search(asking.select("*", *nothing), True, positives)
    best = written(best.groupBy(F.col("anchor_id").alias("anchor")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("best")), "positives")
    best = best.select("anchor", F.col("best.vec_id").alias("ids"), F.col("best.score").alias("scores"))
    found = search(asking.join(best, "anchor"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
