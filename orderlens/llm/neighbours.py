"""Nearest vectors by inner product, with vantage-point trees.

Vectors are dealt to shards. In each shard a tree splits them by their distance
from a vantage point, so that a search can skip a half that is too far away to
hold a nearer one. Trees need a metric, which the inner product isn't; with one
coordinate more, all vectors get the same length, and then the largest inner
product means the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, vectors of a leaf, queries dealt together, and queries compared at once.
SHARD, LEAF, TOGETHER, AT_ONCE = 20_000, 256, 4096, 512

#: Allowance for rounding, as a share of the largest value that a sum can have.
ROUNDING = 1e-12


class Tree:
    """A vantage-point tree over vectors, the smaller row first where scores tie.

    All rows of ``points`` have the squared length ``size``; the last component only
    serves to give them that length, and takes no part in inner products.
    """

    def __init__(self, points: np.ndarray, size: float, rows: np.ndarray | None = None):
        self.rows = np.arange(len(points)) if rows is None else rows
        self.points, self.size, self.children = points, size, None
        if len(self.rows) > LEAF:
            # The point farthest from the middle sees the others at the most varied distances.
            own = points[self.rows]
            self.vantage = own[np.argmax(((own - own.mean(0)) ** 2).sum(1))]
            far = np.sqrt(((own - self.vantage) ** 2).sum(1))
            self.border = float(np.median(far))
            near = far < self.border
            if near.any():
                self.children = Tree(points, size, self.rows[near]), Tree(points, size, self.rows[~near])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` largest inner products per query and their rows, -1 where there are fewer."""
        best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        self._search(queries, np.arange(len(queries)), best, factor)
        return best

    def _search(self, queries: np.ndarray, own: np.ndarray, best: tuple[np.ndarray, np.ndarray], factor: float) -> None:
        if not own.size:
            return
        if not self.children:
            for at in range(0, len(self.rows), LEAF):
                for first in range(0, len(own), AT_ONCE):
                    self._compare(queries, own[first : first + AT_ONCE], self.rows[at : at + LEAF], best)
            return
        asked = queries[own]
        lengths = (asked ** 2).sum(1)
        # Queries have no last component, which leaves its square in the distance.
        far = np.sqrt(((asked - self.vantage[:-1]) ** 2).sum(1) + self.vantage[-1] ** 2) - self.border
        inside = far < 0
        near, rest = self.children
        near._search(queries, own[inside], best, factor)
        rest._search(queries, own[~inside], best, factor)
        # The other half lies at least |far| away; a factor over one takes it for farther.
        reach = lengths + self.size - 2 * best[0][own].min(1) + ROUNDING * (lengths + self.size)
        other = (far * factor) ** 2 <= reach
        rest._search(queries, own[inside & other], best, factor)
        near._search(queries, own[~inside & other], best, factor)

    def _compare(self, queries: np.ndarray, own: np.ndarray, rows: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> None:
        """Put those of ``rows`` that belong there among the best of the queries ``own``."""
        asked, points = queries[own], self.points[rows, :-1]
        k = best[0].shape[1]
        # Matrix products round equal scores differently, so they only tell what may be good enough.
        rough = asked @ points.T
        least = np.partition(np.hstack([best[0][own], rough]), -k, axis=1)[:, -k]
        least = least - ROUNDING * np.sqrt((asked ** 2).sum(1) * self.size)
        query, place = np.nonzero(rough >= least[:, None])
        asking = np.concatenate([np.repeat(np.arange(len(own)), k), query])
        scores = np.concatenate([best[0][own].ravel(), (asked[query] * points[place]).sum(1)])
        found = np.concatenate([best[1][own].ravel(), rows[place]])
        order = np.lexsort((found, -scores, asking))
        starts = np.searchsorted(asking[order], np.arange(len(own)))
        first = order[starts[:, None] + np.arange(k)]
        best[0][own], best[1][own] = scores[first], found[first]


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has vec_id and embedding; ``queries`` says which rows are queries.
    Columns: query_id, rank from 1, vec_id, score. Ties go to the smaller vec_id,
    and a query never finds its own id. Null and zero vectors and those with null
    or non-finite components take no part, and only vectors of equal length are
    compared. A ``factor`` of 1 gives the exact result; larger ones skip more, and
    may then miss some of the vectors that tie for the last ranks.
    """
    good = vectors.where(usable("embedding")).select(
        "vec_id", F.size("embedding").alias("length"),
        F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asked"))
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    n, asked, largest = good.agg(F.count("*"), F.count_if("asked"), F.max(size)).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-asked // TOGETHER))

    # Each shard of vectors meets each block of queries once.
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = good.select("vec_id", "length", "embedding", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asking = good.where("asked").select("vec_id", "length", "embedding", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = points.sort_values("vec_id")
        ids, values = points["vec_id"].to_numpy(), np.stack(points["embedding"])
        # Of equal vectors only the first k + 1 ids can be among the nearest.
        _, first, which = np.unique(values, axis=0, return_index=True, return_inverse=True)
        # Distinct vectors in the order of their smallest ids, so that ties go to those.
        which, distinct = np.argsort(np.argsort(first))[which.ravel()], values[np.sort(first)]
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(len(distinct) + 1))
        lifted = np.column_stack([distinct, np.sqrt(np.maximum(largest - (distinct ** 2).sum(1), 0))])
        scores, found = Tree(lifted, largest).search(np.stack(asked["embedding"]), k + 1, factor)
        query, place = np.nonzero(found >= 0)
        query_ids, row, scores = asked["vec_id"].to_numpy(), found[query, place], scores[query, place]
        copies = np.minimum(starts[row + 1] - starts[row], k + 1)
        pair = np.repeat(np.arange(len(row)), copies)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)
        out = pd.DataFrame({"query_id": query_ids[query[pair]], "vec_id": ids[order[starts[row[pair]] + nth]],
                            "score": scores[pair]})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    keys = ["length", "shard", "block"]
    found = candidates.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
