"""A toxicity classifier that ignores which group of people a text mentions.

A logistic model over words and word beginnings is trained on labelled
documents. Each training text that names a group of people is also read with
that group swapped for another, one at a time, and any change of score is penalised. So the
model can't learn that a mention of a group is toxic in itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows

#: Terms that name people by group; each is swapped for the others of its line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"), ("old", "young"),
)
SWAPS = {term: [t for t in line if t != term] for line in IDENTITY_TERMS for term in line}

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside the word itself.
BEGINNINGS = (4, 5, 6)
SPACE = 1 << 22
REMEMBERED_WORDS = 300_000


def _features(word: str) -> list[int]:
    """Hashed features of one lower-case word."""
    parts = [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(p.encode()) % SPACE for p in parts]


def counterfactuals(words: set[str]) -> Iterator[tuple[list[int], list[int]]]:
    """The features that a text loses and gains, for each identity term in it and each term that could replace it."""
    for term in sorted(words & SWAPS.keys()):
        rest = {f for w in words if w != term for f in _features(w)}
        old = set(_features(term)) - rest
        for other in SWAPS[term]:
            new = set(_features(other)) - rest
            yield sorted(old - new), sorted(new - old)


def training_rows(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Features of about ``limit`` labelled documents of each class: toxic, own, swaps.

    ``labels`` has doc_id and toxic; null labels are left out, and a document
    labelled several times counts as toxic if any label says so. ``swaps`` has the
    features lost and gained by each :func:`counterfactuals`. Rows are chosen by a hash of doc_id.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == k, F.lit(limit / n)) for k, n in sizes.items()], F.lit(0.0))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for toxic, text in documents:
            words = set(WORD.findall((text or "").lower()))
            own = np.unique(np.fromiter((f for w in words for f in _features(w)), np.int32))
            yield toxic, own.tobytes(), [{"lost": lost, "gained": gained} for lost, gained in counterfactuals(words)]

    return map_rows(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                    rows, "toxic int, own binary, swaps array<struct<lost:array<int>,gained:array<int>>>")


def fit(rows: list[tuple[int, bytes, list]], fairness: float = 1.0, decay: float = 1e-3, steps: int = 300) -> tuple[dict[int, float], float]:
    """Weights by feature and the intercept of the regularised logistic model.

    All features whose frequency differs between the classes by more than four
    standard errors take part. ``fairness`` weighs the squared change of score when
    an identity term is swapped, averaged over the swaps of a text.
    """
    toxic = np.array([r[0] == 1 for r in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return {}, -20.0 if not toxic.sum() else 20.0
    own = [np.frombuffer(r[1], np.int32) for r in rows]
    share = [np.bincount(np.concatenate([f for f, t in zip(own, toxic) if t == k]), minlength=SPACE) / (toxic == k).sum()
             for k in (0, 1)]
    both = share[0] * (1 - toxic.mean()) + share[1] * toxic.mean()
    error = np.sqrt(both * (1 - both) * (1 / toxic.sum() + 1 / (len(toxic) - toxic.sum()))) + 1 / len(toxic)
    strength = abs(share[1] - share[0]) / error
    chosen = np.flatnonzero(strength > 4)
    column = np.full(SPACE, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def sparse(features: list) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        col = column[np.concatenate([np.empty(0, np.int64), *features]).astype(np.int64)]
        return row[col >= 0], col[col >= 0]

    row, col = sparse(own)
    swaps = [(s["lost"], s["gained"], 1 / len(r[2])) for r in rows for s in r[2]]
    (lost, lost_col), (gained, gained_col) = (sparse([s[i] for s in swaps]) for i in (0, 1))
    share_of_text = np.array([s[2] for s in swaps])
    n, size = len(rows), len(chosen)
    weight, intercept, step = np.zeros(size), 0.0, np.zeros(size + 1)
    square = np.full(size + 1, 1e-8)
    for _ in range(steps):
        score = intercept + np.bincount(row, weight[col], n)
        change = np.bincount(lost, weight[lost_col], len(swaps)) - np.bincount(gained, weight[gained_col], len(swaps))
        slope = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / n
        unfair = 2 * fairness * change * share_of_text / n
        gradient = np.append(np.bincount(col, slope[row], size) + np.bincount(lost_col, unfair[lost], size)
                             - np.bincount(gained_col, unfair[gained], size) + decay * weight, slope.sum())
        step, square = 0.9 * step + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        move = 0.05 * step / (np.sqrt(square) + 1e-8)
        weight, intercept = weight - move[:-1], intercept - move[-1]
    return dict(zip(chosen.tolist(), weight.tolist())), float(intercept)


class Scorer:
    """Scores texts with the weights of :func:`fit`."""

    def __init__(self, weights: dict[int, float], intercept: float):
        self.weights, self.intercept, self.known = weights, intercept, {}

    def _known(self, word: str) -> tuple[int, ...]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        value = self.known[word] = tuple(f for f in _features(word) if f in self.weights)
        return value

    def score(self, text: str | None) -> float:
        """Probability, from 0 to 1, that ``text`` is toxic."""
        known, found = self.known, set()
        for word in set(WORD.findall((text or "").lower())):
            own = known.get(word)
            found.update(self._known(word) if own is None else own)
        total = self.intercept + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(documents: DataFrame, labels: DataFrame, limit: int = 3000, fairness: float = 1.0) -> Scorer:
    """Train on about ``limit`` labelled documents of each class, a bound on what reaches the driver."""
    return Scorer(*fit([tuple(r) for r in training_rows(documents, labels, limit).collect()], fairness))


def score_documents(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id and score of every document, from its whole text alone.

    Null and empty texts get the score of a text without any known word.
    """
    shared = documents.sparkSession.sparkContext.broadcast((scorer.weights, scorer.intercept))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        own = Scorer(*shared.value)
        for doc_id, text in documents:
            yield doc_id, own.score(text)

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, score double")


def drop_toxic(documents: DataFrame, scorer: Scorer, threshold: float = 0.3) -> DataFrame:
    """The documents whose text scores under ``threshold``, all columns kept."""
    shared = documents.sparkSession.sparkContext.broadcast((scorer.weights, scorer.intercept))

    @F.pandas_udf("double")
    def scored(texts):
        own = Scorer(*shared.value)
        return texts.map(own.score)

    return documents.where(scored("text") < threshold)
