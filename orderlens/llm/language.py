"""Language identification with string kernels.

Two texts are alike by the n-grams that both contain, of one to three bytes
after lower-casing (a blended spectrum), counted once each and normalised by
the texts' own numbers. A sample of labelled texts serves as landmarks: the
Nyström method turns similarities to them into coordinates, and one ridge
regression per language, against all others, is fitted on these. Everything
after the n-grams of a text is linear, so the landmarks and regressions fold
into one matrix, and a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows

#: N-grams are hashed into this many places.
PLACES = 1 << 15
LONGEST = 3
#: Texts scored by one matrix product.
TOGETHER = 64
NO_LANGUAGE = "und"


def ngrams(text: str) -> np.ndarray:
    """Which places the n-grams of the whole text fill, as one flag per place."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    there, code = np.zeros(PLACES, bool), data
    for n in range(1, LONGEST + 1):
        there[(code * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(17)] = True
        code = code[:-1] << np.uint32(8) | data[n:]
    return there


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def labelled_ngrams(documents: DataFrame, limit: int) -> DataFrame:
    """lang and packed n-gram flags of about ``limit`` documents per language."""
    known = documents.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(limit / r["count"])) for r in sizes], F.lit(0.0))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for lang, text in documents:
            if has_letter(text):
                yield lang, np.packbits(ngrams(text)).tobytes()

    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return map_rows(chosen.select("lang", "text"), rows, "lang string, ngrams binary")


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of packed texts with the landmarks, normalised."""
    other = np.unpackbits(landmarks, axis=1).astype(np.float32)
    other /= np.sqrt(other.sum(1, keepdims=True))
    blocks = []
    for at in range(0, len(texts), 128):
        own = np.unpackbits(texts[at : at + 128], axis=1).astype(np.float32)
        blocks.append(own @ other.T / np.sqrt(own.sum(1, keepdims=True)))
    return np.concatenate(blocks)


def fit(rows: list[tuple[str, bytes]], landmarks: int = 256, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """The languages, and per n-gram place (and one for the intercept) a weight for each."""
    rows = sorted(rows)
    langs = sorted({r[0] for r in rows})
    if not rows:
        return [], np.zeros((PLACES + 1, 0), np.float32)
    texts = np.stack([np.frombuffer(r[1], np.uint8) for r in rows])
    marks = texts[np.unique(np.linspace(0, len(rows) - 1, landmarks).astype(int))]
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(float))
    good = values > 1e-6 * values[-1]
    to_coordinates = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([_kernel(texts, marks) @ to_coordinates, np.ones(len(rows))])
    own = np.array([[r[0] == lang for lang in langs] for r in rows], float)
    # Each language's texts weigh the same in total, however common it is.
    weight = (own / own.sum(0)).sum(1, keepdims=True)
    penalty = ridge * np.diag(np.append(np.ones(x.shape[1] - 1), 0)) / len(rows)
    solved = np.linalg.solve(x.T @ (weight * x) + penalty, x.T @ (weight * own))
    flags = np.unpackbits(marks, axis=1).astype(np.float32)
    flags /= np.sqrt(flags.sum(1, keepdims=True))
    return langs, np.vstack([flags.T @ (to_coordinates @ solved[:-1]), solved[-1]]).astype(np.float32)


def identify(documents: DataFrame, training: DataFrame, limit: int = 500) -> DataFrame:
    """Language of every document: doc_id, lang_pred and score from 0 to 1.

    Learns from about ``limit`` rows of ``training`` per language, a bound on what
    reaches the driver. Predicts from whole texts alone. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    langs, weights = fit([tuple(r) for r in labelled_ngrams(training, limit).collect()])
    shared = documents.sparkSession.sparkContext.broadcast((langs, weights))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        names, weights = shared.value
        documents = iter(documents)
        while block := list(islice(documents, TOGETHER)):
            read = [has_letter(text) and bool(names) for _, text in block]
            flags = np.array([ngrams(text) for (_, text), ok in zip(block, read) if ok], np.float32).reshape(-1, PLACES)
            scores = iter(flags @ weights[:-1] / np.sqrt(flags.sum(1, keepdims=True)) + weights[-1])
            for (doc_id, _), ok in zip(block, read):
                own = next(scores) if ok else None
                yield (doc_id, names[own.argmax()], float(np.clip(own.max(), 0, 1))) if ok else (doc_id, NO_LANGUAGE, 0.0)

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double")
