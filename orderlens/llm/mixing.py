"""Interleaving of sources by target weights, as a fair schedule.

Documents of a source form blocks. With weight w, the source's k-th block may
run from slot floor(k / w) and must run before slot ceil((k + 1) / w). Of the
blocks that may run, the one with the earliest deadline takes the next slot.
Up to any slot, each source then has its share of the blocks, less than one
block off. When a source runs out, the rest go on in proportion.

The state of a schedule is the number of blocks that each source has had. It is
kept every few thousand slots, so a task replays only the stretches of the
schedule that hold its documents.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slots after which the state of the schedule is kept.
STRETCH = 4096
#: Sum of whole weights; shares are exact to one in so many.
WHOLE = 1 << 40


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers in the same proportion, at least 1 each."""
    total = sum(weights.values()) or 1
    return {s: max(1, round(w / total * WHOLE)) for s, w in weights.items()}


def schedule(weights: dict[str, int], done: dict[str, int] | None = None, slots: int | None = None) -> list[str]:
    """The next ``slots`` sources, earliest deadline first among released blocks.

    ``done`` has the blocks that each source had before. Without ``slots``, as many
    follow as the weights add up to.
    """
    total, done = sum(weights.values()), dict(done or dict.fromkeys(weights, 0))
    start = sum(done.values())

    def block(source: str) -> tuple[int, int, str]:
        k, w = done[source], weights[source]
        return k * total // w, -(-(k + 1) * total // w), source

    waiting, ready, order = sorted(map(block, weights)), [], []
    for now in range(start, start + (slots or total)):
        while waiting and waiting[0][0] <= now:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        source = heapq.heappop(ready)[1]
        order.append(source)
        done[source] += 1
        heapq.heappush(waiting, block(source))
    return order


def plan_mixture(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple]:
    """Stretches of the mixture; a new one also begins where a source runs out.

    Each has its first slot, the blocks of every source before it, and the weights
    and blocks done from which :func:`schedule` replays it.
    """
    before, stretches, start = dict.fromkeys(blocks, 0), [], 0
    while live := [s for s in blocks if before[s] < blocks[s]]:
        whole, done = whole_weights({s: weights[s] for s in live}), dict.fromkeys(live, 0)
        while all(before[s] < blocks[s] for s in live):
            stretches.append((start, before.copy(), whole, done.copy()))
            order = np.array(schedule(whole, done, STRETCH))
            places = {s: np.flatnonzero(order == s) for s in live}
            # The stretch ends with the last block of the source that runs out first.
            end = min((int(places[s][left - 1]) + 1 for s in live if (left := blocks[s] - before[s]) <= len(places[s])),
                      default=STRETCH)
            for s in live:
                n = int(np.searchsorted(places[s], end))
                before[s] += n
                done[s] += n
            start += end
    return stretches


def smoothed_weights(counts: dict[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights between the sources' own sizes (exponent 1) and equal shares (0)."""
    return {s: n ** exponent for s, n in counts.items()}


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block: int = 16) -> DataFrame:
    """``documents`` with a ``slot`` and a ``position`` (unique, ascending with the slot).

    Blocks are ``block`` documents of one source, numbered in an order drawn by a
    hash of doc_id; the last one of a source may be smaller. Every document keeps
    one place. A null source counts as one named ''. Sources without a weight get
    the smallest given one; without ``weights``, they follow the square root of the
    sources' sizes. There must be one source name per weight, so their number is
    small. An empty table stays empty.
    """
    # A source may hold most rows: its documents are numbered in parts, then the parts are added up.
    parts = max(1, documents.count() // 20_000)
    draw = F.xxhash64("doc_id")
    # Rows keep their number with them, since a doc_id may be null or repeated.
    rows = documents.select(
        F.struct(*[c for c in documents.columns if c not in ("slot", "position")]).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"), draw.alias("draw"),
        F.pmod(F.shiftright(draw, 20), F.lit(parts)).cast("int").alias("part"))
    sizes = rows.groupBy("source", "part").agg(F.count("*").alias("n"))
    before = sizes.select("source", "part", (F.sum("n").over(
        Window.partitionBy("source").orderBy("part")) - F.col("n")).alias("earlier"))
    counts = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    given = weights or smoothed_weights(counts)
    plan = plan_mixture({s: -(-n // block) for s, n in sorted(counts.items())},
                        {s: given.get(s, min(given.values())) for s in counts})
    shared = documents.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("long")
    def slot(sources: pd.Series, blocks: pd.Series) -> pd.Series:
        stretches, out = shared.value, np.empty(len(sources), np.int64)
        for name in sources.unique():
            here = (sources == name).to_numpy()
            k = blocks.to_numpy()[here]
            at = np.searchsorted([before[name] for _, before, _, _ in stretches], k, side="right") - 1
            mine = np.empty(len(k), np.int64)
            for i in np.unique(at):
                start, before, whole, done = stretches[i]
                places = np.flatnonzero(np.array(schedule(whole, done, STRETCH)) == name)
                mine[at == i] = start + places[k[at == i] - before[name]]
            out[here] = mine
        return pd.Series(out)

    nth = F.row_number().over(Window.partitionBy("source", "part").orderBy("draw", "row")) - 1
    number = F.col("earlier") + F.col("nth")
    placed = rows.withColumn("nth", nth.cast("long")).join(before, ["source", "part"]).select(
        "row", slot("source", F.floor(number / block)).alias("slot"), (number % block).alias("within"))
    return placed.select("row.*", "slot", (F.col("slot") * block + F.col("within")).alias("position"))
