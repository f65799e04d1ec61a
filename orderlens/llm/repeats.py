"""Removal of long passages that occur more than once anywhere in the corpus.

A byte goes if a string of a given length that covers it also starts elsewhere.
Each such string, or window, is assigned to the core in it with the smallest
hash, so equal windows have equal cores wherever they stand. Windows in a row
with one core are a fragment. Fragments whose core is unique can't repeat, and
those that occur as a whole more than once do. What remains are fragments that
share a core but differ further out, at the ends of passages. They are cut into
groups of a few windows, which meet by the string common to the group, and a
suffix order of the remaining bytes tells which windows are equal.

The suffix order is built in linear time by grouping. Suffixes are grouped by
their Lyndon prefix, the longest Lyndon word that they begin with. Groups are
processed from the largest down: each splits the groups of the nearest smaller
suffixes before its own members. Then one pass in ascending order puts every
suffix in its place, without renaming or recursion.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows, written

#: Bytes of a fragment's core.
CORE = 40
#: Windows of a group that is compared through one common string.
GROUP = 8
#: Symbols that are put in suffix order together, at least.
SORTED = 200_000
BASE = 0x9E3779B97F4A7C15 | 1


class Fragments:
    """Cuts texts into fragments so that equal passages give equal cores.

    Each window of ``length`` bytes is represented by the core in it whose hash is
    smallest. Windows in a row with the same core form a fragment.
    """

    def __init__(self, length: int = 200):
        self.length, self.span = length, length - CORE + 1
        self.values = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 1 << 16)
            inverse = np.uint64(pow(BASE, -1, 1 << 64))
            self.powers, self.inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64))) for b in (np.uint64(BASE), inverse))

    def of(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Start, number of windows, distance of the core, core hash and content hash of each fragment."""
        n = len(data) - self.length + 1
        if n < 1:
            return (np.empty(0, np.int64),) * 5
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(data, np.uint8)] * self.powers[: len(data)], out=sums[1:])
        cores = (sums[CORE:] - sums[:-CORE]) * self.inverses[: len(data) - CORE + 1]
        cores ^= cores >> np.uint64(29)
        cores *= np.uint64(0xBF58476D1CE4E5B9)
        cores ^= cores >> np.uint64(32)

        # Smallest core of each window: the rest of one block and the beginning of the next.
        span = self.span
        rows = -(-len(cores) // span) + 1
        padded = np.full(rows * span, np.iinfo(np.uint64).max)
        padded[: len(cores)] = cores
        padded = padded.reshape(rows, span)
        places = np.arange(rows * span).reshape(rows, span)
        first = np.minimum.accumulate(padded, 1)
        first_at = np.maximum.accumulate(np.where(padded == first, places, -1), 1)
        last = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1]
        new = np.ones_like(padded, bool)
        new[:, :-1] = padded[:, :-1] < last[:, 1:]
        last_at = np.minimum.accumulate(np.where(new, places, rows * span)[:, ::-1], 1)[:, ::-1]
        a, b = last.ravel()[:n], first.ravel()[span - 1 : span - 1 + n]
        whole = np.arange(n) % span == 0
        core = np.where(whole | (a < b), last_at.ravel()[:n], first_at.ravel()[span - 1 : span - 1 + n])
        start = np.flatnonzero(np.diff(core, prepend=-1))
        windows = np.diff(start, append=n)
        content = (sums[start + windows - 1 + self.length] - sums[start]) * self.inverses[start]
        content = (content ^ content >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + windows.astype(np.uint64)
        return start, windows, core[start] - start, cores[core[start]].view(np.int64), content.view(np.int64)


def suffix_order(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, previous = [0] * n, [0] * n, {}, [-1] * n
    for at, i in enumerate(order):
        place[i] = at
        group[i] = group[order[at - 1]] if at and text[order[at - 1]] == text[i] else at
        size[group[i]] = size.get(group[i], 0) + 1

    end = n
    while end:
        first = group[order[end - 1]]
        parents: Counter = Counter()
        for i in sorted(order[first:end]):
            before = i - 1
            while before >= 0 and group[before] >= first:
                before = previous[before]
            previous[i] = before
            if before >= 0:
                parents[before] += 1
        # Parents of more members in a row have larger prefixes; all move behind the rest of their group.
        moving = sorted(parents, key=lambda p: (group[p], -parents[p]))
        for old, own in groupby(moving, key=group.__getitem__):
            back = old + size[old]
            for _, equal in groupby(list(own), key=parents.__getitem__):
                new = list(equal)
                for p in new:
                    back -= 1
                    other, hole = order[back], place[p]
                    order[back], order[hole], place[p], place[other] = p, other, back, hole
                for p in new:
                    group[p] = back
                size[back] = len(new)
            if back > old:
                size[old] = back - old
        end = first

    front, done, result = {}, [False] * n, [0] * n
    for at in range(-1, n):
        i = (result[at] if at >= 0 else n) - 1
        while i >= 0 and not done[i]:
            own = front.get(group[i], group[i])
            result[own], front[group[i]], done[i] = i, own + 1, True
            i = previous[i]
    return result


def _equal_windows(groups: list[tuple[int, int, bytes, int]]) -> list[list[int]]:
    """For each group of windows (common string, windows, other bytes, bytes before): those that occur twice."""
    names: dict[int, int] = {}
    text, starts = [], []
    for common, windows, rest, before in groups:
        starts.append(len(text))
        text += [b + 1 for b in rest[:before]]
        text.append(names.setdefault(common, 257 + len(names)))
        text += [b + 1 for b in rest[before:]]
        text.append(0)
    owner = {start + k: (g, k) for g, start in enumerate(starts) for k in range(groups[g][1])}
    found: list[list[int]] = [[] for _ in groups]
    last, last_key, counted = -1, None, False
    for i in suffix_order(text):
        if i not in owner:
            continue
        key = text[i : i + GROUP]
        if key == last_key:
            for j in (i,) if counted else (last, i):
                found[owner[j][0]].append(owner[j][1])
            counted = True
        else:
            counted = False
        last, last_key = i, key
    return found


def _fragments(documents: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = Fragments(length)
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.iloc[at : at + 256]
                found = [cut.of((text or "").encode()) for text in block["text"]]
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pd.DataFrame({"doc_id": np.repeat(block["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                                    **dict(zip(("start", "windows", "lead", "core", "content"), columns))})

    return documents.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, start int, windows int, lead int, core long, content long")


def _edge_groups(documents: DataFrame, fragments: DataFrame, length: int) -> DataFrame:
    """Groups of windows of ``fragments`` with a hash of their common string and the bytes around it."""
    by_document = fragments.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "lead", "single")).alias("own"))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, own in documents:
            data = text.encode()
            for fragment in own:
                start, windows, lead, single = (fragment[k] for k in ("start", "windows", "lead", "single"))
                core, last = start + lead, start + windows - 1
                while start <= last:
                    # Groups are cut at fixed distances before the core, so equal windows fall in equal groups.
                    common = core - (core - start) // GROUP * GROUP
                    end = min(common, last)
                    middle = common + length - GROUP + 1
                    key = xxhash.xxh3_64_intdigest(data[common:middle])
                    yield (key - (key >> 63 << 64), doc_id, start, end - start + 1, common - start,
                           data[start:common] + data[middle : end + length], single)
                    start = end + 1

    return map_rows(documents.select("doc_id", "text").join(by_document, "doc_id"), rows,
                    "common long, doc_id long, start int, windows int, before int, rest binary, single boolean", 4096)


def _repeated_edges(groups: DataFrame, length: int) -> DataFrame:
    """Windows of single fragments that occur elsewhere: doc_id, start and end of the bytes they cover."""
    counted = groups.groupBy("common", "before", "windows", "rest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "single")).alias("one"))

    def rows(groups: Iterable[tuple]) -> Iterator[tuple]:
        block: list[tuple] = []
        size = 0
        for _, own in groupby(groups, key=lambda g: g[0]):
            own = list(own)
            if len(own) > 1:
                block += own
                size += sum(len(g[3]) + 2 for g in own)
            if size > SORTED:
                yield from compared(block)
                block, size = [], 0
        if block:
            yield from compared(block)

    def compared(block: list[tuple]) -> Iterator[tuple]:
        for (_, _, _, _, copies, one), equal in zip(block, _equal_windows([(g[0], g[2], g[3], g[1]) for g in block])):
            if copies == 1 and one["single"]:
                yield from ((one["doc_id"], one["start"] + k, one["start"] + k + length) for k in equal)

    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_groups = counted.repartition(parts, "common").sortWithinPartitions("common")
    edges = map_rows(sorted_groups.select("common", "before", "windows", "rest", "copies", "one"), rows,
                     "doc_id long, start int, end int", 4096)
    # Groups that occur as a whole more than once need no comparison.
    whole = groups.where("single").join(counted.where("copies > 1"), ["common", "before", "windows", "rest"], "left_semi")
    return edges.union(whole.select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")))


def repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that also start elsewhere: doc_id, start, end.

    Ranges may overlap. Both places may lie in one document. Null, empty and
    shorter texts have none. ``doc_id`` must be unique and not null.
    """
    fragments = _fragments(documents, length)
    cores = fragments.groupBy("core").agg(F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("mixed"))
    shared = written(fragments.join(cores.where("n > 1"), "core").drop("n"), "shared-fragments")
    mixed = shared.where("mixed")
    contents = written(mixed.groupBy("core", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "lead")).alias("one")), "contents")
    copied = mixed.join(contents.where("copies > 1"), ["core", "content"], "left_semi")
    groups = written(_edge_groups(documents, contents.select("one.*", (F.col("copies") == 1).alias("single")), length), "edges")
    whole = shared.where("not mixed").select("doc_id", "start", "windows").union(copied.select("doc_id", "start", "windows"))
    return whole.select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")).union(
        _repeated_edges(groups, length))


def drop_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Documents without their repeated passages: doc_id, n_bytes, removed (start, end) and kept bytes.

    Texts are taken as UTF-8; a cut may fall inside a character, so the rest is
    binary. A null text is empty. Every occurrence of a passage goes.
    """
    ranges = repeated_passages(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text, ranges in documents:
            data, merged = (text or "").encode(), []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for pair in merged for x in pair), len(data)]
            yield (doc_id, len(data), [{"start": a, "end": b} for a, b in merged],
                   b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))

    return map_rows(documents.select("doc_id", "text").join(ranges, "doc_id", "left"), rows,
                    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
