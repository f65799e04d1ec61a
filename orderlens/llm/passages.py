"""Removal of word passages that stood earlier in the corpus, found with suffix automata.

A passage is repeated if it is at least as long as a window of words, and such a
window started earlier: in a document with a smaller id, or before it in the same
one. The earlier texts are the reference, which is cut into shards.

Each window is assigned to the core in it, a few words in a row, with the smallest
hash; so equal windows have equal cores, and a shard that holds all passages around
some cores can answer for these alone. Passages around a core that occurs only once
have no match and drop out. In each shard, the passages are streamed in corpus order
through a suffix automaton of those before them. It gives the matching statistics:
for each word, the length of the longest string ending there that is known. Where
that reaches a window's length, the window is a repeat.

Equal passages are answered once. If too many different ones surround a core, each of
their windows is a passage and a core of its own, so that a shard stays small however
common a phrase is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import compressed, kept_for, map_rows, unpacked_text, written

#: Words of a core.
CORE = 4
#: Different passages around one core that a shard takes.
CROWD = 500
#: Words of a shard's automaton; the passages of its last core may exceed it.
SHARD = 100_000
BASE = 0x9E3779B97F4A7C15 | 1
#: Stands for a null doc_id, which comes before all others.
NO_ID = -(1 << 63)


class Passages:
    """Cuts texts into passages: the windows in a row that have the same core."""

    def __init__(self, window: int):
        self.window = window
        self.values = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        """Sums from which :meth:`_hash` gets the hash of any stretch."""
        if len(self.powers) <= len(values):
            size = max(len(values) + 1, 1 << 16)
            inverse = np.uint64(pow(BASE, -1, 1 << 64))
            self.powers, self.inverses = (
                np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (np.uint64(BASE), inverse))
        return np.append(np.uint64(0), np.cumsum(values * self.powers[: len(values)]))

    def _hash(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * self.inverses[start]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + (end - start).astype(np.uint64)
        return mixed ^ mixed >> np.uint64(32)

    def of(self, data: bytes, core: int) -> tuple[np.ndarray, ...]:
        """First word, number of windows, core hash and content hash of each passage of a text."""
        letters = np.frombuffer(data, np.uint8)
        inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        n = len(edges) // 2 - self.window + 1
        if n < 1:
            return (np.empty(0, np.int64),) * 4
        sums = self._sums(self._hash(self._sums(self.values[letters]), edges[::2], edges[1::2]))
        first = np.arange(len(sums) - core)
        cores = self._hash(sums, first, first + core)
        within = np.lib.stride_tricks.sliding_window_view(cores, self.window - core + 1)
        own = within.argmin(1) + np.arange(n)
        start = np.flatnonzero(np.diff(own, prepend=-1))
        windows = np.diff(start, append=n)
        content = self._hash(sums, start, start + windows - 1 + self.window)
        return start, windows, cores[own[start]].view(np.int64), content.view(np.int64)


class SuffixAutomaton:
    """All strings that occur in the sequences added so far."""

    def __init__(self):
        self.onward: list[dict] = [{}]
        self.shorter, self.length = [-1], [0]

    def matches(self, words: list) -> Iterator[int]:
        """For each word, the length of the longest known string that ends there."""
        state = matched = 0
        for word in words:
            while state and word not in self.onward[state]:
                state = self.shorter[state]
                matched = self.length[state]
            if word in self.onward[state]:
                state, matched = self.onward[state][word], matched + 1
            yield matched

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            last = self._extended(last, word)

    def _state(self, length: int, onward: dict, shorter: int) -> int:
        self.onward.append(onward)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.length) - 1

    def _extended(self, last: int, word) -> int:
        if word in self.onward[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.onward[last]:
            self.onward[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word) -> int:
        """The state of the longest string of ``state`` with ``word`` behind it, split off if it has none of its own."""
        found = self.onward[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        split = self._state(self.length[state] + 1, dict(self.onward[found]), self.shorter[found])
        self.shorter[found] = split
        while state >= 0 and self.onward[state].get(word) == found:
            self.onward[state][word] = split
            state = self.shorter[state]
        return split


def _keyed(documents: DataFrame) -> DataFrame:
    """doc, text as a compressed frame, and doc_id; texts cross shuffles in this form."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "doc_id",
                            compressed("text").alias("text"))


def _digest(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


PLACE = "doc long, digest long, start int, windows int"


def _passages(documents: DataFrame, window: int) -> DataFrame:
    """Where each passage of each text lies, with the hashes of its core and content."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = Passages(window)
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.iloc[at : at + 256]
                data = [(text or "").encode() for text in block["text"]]
                found = [cut.of(d, CORE) for d in data]
                sizes = [len(f[0]) for f in found]
                yield pd.DataFrame({"doc": np.repeat(block["doc"].to_numpy(), sizes),
                                    "digest": np.repeat(np.array([*map(_digest, data)], np.int64), sizes),
                                    **dict(zip(("start", "windows", "core", "content"), map(np.concatenate, zip(*found))))})

    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    return keyed.mapInPandas(rows, f"{PLACE}, core long, content long")


def _with_own(documents: DataFrame, places: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Each document beside a list, own, of the rows of ``places`` in texts of its id."""
    lists = places.groupBy("doc").agg(F.collect_list(F.struct("digest", *columns)).alias("own"))
    return _keyed(documents).join(lists, "doc", how).select("doc", "doc_id", "text", "own")


def _repeated(passages: DataFrame) -> DataFrame:
    """The passages whose core occurs more than once."""
    cores = passages.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    return passages.join(cores, "core")


def _firsts(passages: DataFrame) -> DataFrame:
    """The earliest place of each different passage."""
    return passages.groupBy("core", "content").agg(F.min(F.struct("doc", "digest", "start", "windows")).alias("first")).select(
        "core", "content", "first.*")


def _later(passages: DataFrame, firsts: DataFrame) -> DataFrame:
    """The passages that aren't the first of their content."""
    first = firsts.select("core", "content", F.struct("doc", "digest", "start").alias("first"))
    return passages.join(first, ["core", "content"]).where(F.struct("doc", "digest", "start") > F.col("first"))


def _texts(documents: DataFrame, firsts: DataFrame, window: int) -> DataFrame:
    """The words of ``firsts``; those of crowded cores window by window, with the window for core."""
    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc, frame, own in documents:
            data = unpacked_text(frame).encode()
            digest, words = _digest(data), data.split()
            for p in own:
                if p["digest"] != digest:
                    continue
                start, windows = p["start"], p["windows"]
                if p["crowded"]:
                    for k in range(start, start + windows):
                        own_words = b" ".join(words[k : k + window])
                        yield _digest(own_words), doc, digest, k, 1, own_words, True
                else:
                    yield p["core"], doc, digest, start, windows, b" ".join(words[start : start + windows - 1 + window]), False

    crowds = firsts.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("core", F.lit(True).alias("crowded"))
    wanted = firsts.join(crowds, "core", "left").withColumn("crowded", F.col("crowded").isNotNull())
    own = _with_own(documents, wanted, ["start", "windows", "core", "crowded"]).select("doc", "text", "own")
    return map_rows(own, rows, f"core long, {PLACE}, words binary, crowded boolean", 4096)


def _known_windows(texts: DataFrame, window: int) -> DataFrame:
    """Windows of different passages that also occur in an earlier one: doc, digest, start, end in words."""
    def stream(passages: Iterable[tuple]) -> Iterator[tuple]:
        shard, size, last = SuffixAutomaton(), 0, ()
        for core, doc, digest, start, words in passages:
            if size > SHARD and core != last[0]:
                shard, size = SuffixAutomaton(), 0
            # Rows that repeat id and text bring the same passage twice.
            if (core, doc, digest, start) == last:
                continue
            words = words.split()
            for k, matched in enumerate(shard.matches(words), start + 1):
                if matched >= window:
                    yield doc, digest, k - window, k
            shard.add(words)
            size += len(words)
            last = core, doc, digest, start

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["core", "doc", "digest", "start"]
    shards = texts.select(*place, "words").repartition(parts, "core").sortWithinPartitions(*place)
    return map_rows(shards, stream, "doc long, digest long, start int, end int", 4096)


def repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """Word ranges that windows cover which started earlier: doc, digest, start, end; they may overlap.

    ``doc`` is the id, with the least long for null, and ``digest`` tells texts that
    share an id apart; these count as earlier and later by digest. Rows that repeat
    both id and text are one document.
    """
    with kept_for(_passages(documents, window), "passages") as passages:
        repeated = written(_repeated(passages), "repeated-passages")
    firsts = written(_firsts(repeated), "first-passages")
    texts = written(_texts(documents, firsts, window), "passage-texts")
    # The windows of a crowd can be very many copies of one, so all but the first are found by a join.
    single = texts.where("crowded").withColumn("content", F.col("core")).drop("words")
    later = _later(repeated, firsts).unionByName(_later(single, _firsts(single)), allowMissingColumns=True)
    return later.select("doc", "digest", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end")).union(
        _known_windows(texts.where("not crowded"), window))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal ranges that ``spans`` cover together."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(found[-1][1], end)
        else:
            found.append((start, end))
    return found


def drop_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the words of passages that stood earlier: doc_id, n_words, removed and kept.

    Words are split at ASCII white space. ``removed`` lists maximal ranges (start,
    end) of words; ``kept`` has the other words, joined by blanks. The first
    occurrence of a passage stays. Null and empty texts have no words. A null doc_id
    comes before all others; texts that share an id are different documents, ordered
    by a checksum, but rows that repeat both id and text have one result.
    """
    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, frame, own in documents:
            data = unpacked_text(frame).encode()
            digest, words = _digest(data) if own else 0, data.split()
            gone = merged((p["start"], p["end"]) for p in own or () if p["digest"] == digest)
            edges = [0, *(x for pair in gone for x in pair), len(words)]
            kept = b" ".join(b" ".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2]) if a < b)
            yield doc_id, len(words), [{"start": a, "end": b} for a, b in gone], kept.decode()

    found = _with_own(documents, repeated_spans(documents, window), ["start", "end"], "left")
    return map_rows(found.select("doc_id", "text", "own"), rows,
                    "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
