"""Quality rules, and a robust test for documents unlike others of their kind.

Fixed rules reject texts that are too short or mostly repeat themselves. The
others are compared with documents of the same language and source: statistics
of a text form a vector, and the minimum covariance determinant method finds
the mean and covariance of the tightest three quarters of such vectors, which
unusual texts can't distort. Texts at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows, written

SYMBOL = re.compile(r"[#*$%&|<>]")
#: The transformed statistics, each with a spread that is never taken for smaller.
MEASURES = {"length": 0.5, "word_size": 0.5, "symbols": 0.5, "repeated_lines": 0.05, "repeated_words": 0.05}
#: Odd factors that mix the hashes of neighbouring words.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)
#: Rows of a language that are added to each of its sources, which steadies small ones.
PRIOR_ROWS = 100
#: Median of a chi-square variable by degrees of freedom, here as many as measures.
MEDIAN_DISTANCE = 4.3515


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of five.

    Words are split at ASCII white space. A line with a word counts as repeated if
    it equals an earlier one. All windows that occur twice or more count, the first
    too. A null text is empty.
    """
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    n = len(words)
    # Continuation bytes of UTF-8 don't begin a character.
    characters = len(b"".join(words).decode())
    repeated = 0
    if n > 5:
        hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        hashes ^= hashes >> np.uint64(31)
        windows = sum(hashes[k : n - 4 + k] * np.uint64(f) for k, f in enumerate(FACTORS))
        order = np.argsort(windows, kind="stable")
        same = np.diff(windows[order]) == 0
        if same.any():
            several = np.zeros(n - 4, bool)
            several[order[1:][same]] = several[order[:-1][same]] = True
            covered = np.zeros(n + 1, np.int64)
            starts = np.flatnonzero(several)
            np.add.at(covered, starts, 1)
            np.add.at(covered, starts + 5, -1)
            repeated = int((np.cumsum(covered) > 0).sum())
    return n, characters, len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated


def _measured(documents: DataFrame) -> DataFrame:
    """Statistics of each document with its group and the transformed vector x."""
    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, lang, source, text in documents:
            yield doc_id, lang or "", source or "", *text_statistics(text), (text or "").count("\n") + 1

    found = map_rows(documents.select("doc_id", "lang", "source", "text"), rows,
                     "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                     "n_dup_lines long, n_repeat_words long, n_lines long")
    words = F.greatest("n_words", F.lit(1))
    return found.withColumn("x", F.array(
        F.log1p("n_words"), F.col("word_chars") / words, F.log1p(100 * F.col("n_symbols") / words),
        F.col("n_dup_lines") / F.col("n_lines"), F.col("n_repeat_words") / words))


def _moments(rows: DataFrame, keys: list[str], prior: DataFrame | None) -> DataFrame:
    """Means, covariances and inverse covariances per group, with no spread under its floor.

    With a ``prior``, the estimates of larger groups, each group counts as if it had
    ``PRIOR_ROWS`` more rows like those.
    """
    size, floors = len(MEASURES), np.array(list(MEASURES.values()))
    x = [F.col("x")[i] for i in range(size)]
    # Products are taken around fixed points, so that large means cost no precision.
    sums = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*map(F.avg, x)).alias("mean"), F.array(
        *[F.coalesce(F.covar_pop(x[i], x[j]), F.lit(0.0)) for i in range(size) for j in range(size)]).alias("spread"))
    if prior is not None:
        sums = sums.join(prior.select(keys[0], F.col("mean").alias("prior_mean"), F.col("spread").alias("prior_spread")), keys[0])
        sums = sums.select(*keys, "n", *[F.zip_with(c, f"prior_{c}", lambda own, more: _blend(F.col("n"), own, more)).alias(c)
                                         for c in ("mean", "spread")])

    @F.pandas_udf("array<double>")
    def inverted(spreads: pd.Series) -> pd.Series:
        return spreads.map(lambda s: np.linalg.inv(np.reshape(s, (size, size)) + np.diag(floors ** 2)).ravel())

    return sums.select(*keys, "n", "mean", "spread", inverted("spread").alias("inverse"))


def _blend(n: Column, own: Column, more: Column) -> Column:
    return (n * own + PRIOR_ROWS * more) / (n + PRIOR_ROWS)


def _distance() -> Column:
    """Squared Mahalanobis distance of x from the mean."""
    size = len(MEASURES)
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(size)]
    return reduce(Column.__add__, [off[i] * off[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)])


def robust_centres(measured: DataFrame, keys: list[str], prior: DataFrame | None = None, share: float = 0.75,
                   steps: int = 4) -> DataFrame:
    """Mean, covariance, its inverse and the median distance of the tightest ``share`` of each group.

    Starts from the rows nearest to all medians, then repeats: estimate from the
    chosen rows, choose the nearest ones anew. Each step lowers the determinant.
    All rows take part in each step through sums and sketches that are combined
    before the shuffle, so a group may hold any part of the rows. The estimates are
    written, so Spark knows their size and sends small tables to all tasks.
    ``prior`` has the estimates of larger groups, by the first of ``keys``.
    """
    floors = list(MEASURES.values())
    middle = measured.groupBy(*keys).agg(F.array(
        *[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(len(floors))]).alias("mean"))
    start = np.diag(1 / np.array(floors) ** 2).ravel().tolist()
    centre = written(middle.withColumn("inverse", F.array(*map(F.lit, start))), "centres")
    for _ in range(steps):
        near = measured.join(centre.select(*keys, "mean", "inverse"), keys).select(*keys, "x", _distance().alias("distance"))
        border = written(near.groupBy(*keys).agg(F.percentile_approx("distance", share, 1000).alias("border")), "borders")
        centre = written(_moments(near.join(border, keys).where("distance <= border"), keys, prior), "centres")
    near = measured.join(centre, keys).select(*keys, _distance().alias("distance"))
    median = near.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("median"))
    found = centre.join(median, keys)
    if prior is not None:
        found = found.join(prior.select(keys[0], F.col("median").alias("more")), keys[0]).withColumn(
            "median", _blend(F.col("n"), F.col("median"), F.col("more"))).drop("more")
    return written(found, "centres")


def judge_quality(documents: DataFrame, farthest: float = 60.0) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over a fifth of them in repeated windows) and
    kept. ``farthest`` is the largest squared distance that is kept, on the scale of
    a chi-square variable. Documents are compared with those of their language and
    source that pass the fixed rules, blended with all of their language; the fewer
    there are, the more the language counts. Null languages and sources count as one
    each. Repeated rows each count and get the same verdict.
    """
    measured = _measured(documents).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    measured = written(measured, "statistics")
    passed, keys = measured.where(~F.col("base_failed")), ["lang", "source"]
    centres = robust_centres(passed, keys, robust_centres(passed, keys[:1]))
    found = measured.join(centres.select(*keys, "mean", "inverse", "median"), keys, "left")
    # Half of all rows lie within the median distance; the floors keep tight groups from rejecting small changes.
    scaled = _distance() * F.least(F.lit(1.0), MEDIAN_DISTANCE / F.greatest("median", F.lit(1e-9)))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & F.coalesce(scaled <= farthest, F.lit(True))).alias("kept"))
