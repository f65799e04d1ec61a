"""Near-duplicate documents by SimHash, found through covering-code anchors.

A fingerprint has 64 bits, split into two blocks of 23 bits and one of 18. Two
fingerprints that differ in at most 4 bits differ in at most one bit of a
23-bit block, or in none of the 18-bit block. The anchors of a 23-bit block
are the 4,096 words of the binary Golay code, a covering code of radius 3:
every block lies within 3 bits of exactly one anchor, its home. Copied to all
anchors within 3 + 1 bits (about five), a fingerprint meets every other one
that differs by one bit there at the other's home. The 18-bit block is its
own anchor. Fingerprints are compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.corpus import map_rows, written

#: Generator polynomial of the binary Golay code of 23 bits.
GOLAY = 0b101011100011
BLOCK, RADIUS = 23, 3
#: Comparisons held in memory at once.
COMPARED = 1 << 21


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: per bit, whether over half of its shingles' hashes set it.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    own = (text or "").encode().lower().split()
    if not own:
        return 0
    n = max(1, len(own) - words + 1)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    joined, digest = b" ".join(own), xxhash.xxh64_intdigest
    ends = ends[min(words, len(own)) - 1 :].tolist()
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends)), "<u8", n)
    ones = sum(np.unpackbits(hashes[at : at + 65536].view(np.uint8), bitorder="little").reshape(-1, 64)
               .sum(0, dtype=np.int64) for at in range(0, n, 65536))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every document."""
    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in documents:
            value = fingerprint(text, words, seed)
            yield doc_id, value - (value >> 63 << 64)

    return map_rows(documents.select("doc_id", "text"), rows, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's generator: equal for words a codeword apart."""
    rest = words.copy()
    for bit in range(BLOCK - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY << bit - 11)
    return rest


def anchor_shifts() -> tuple[np.ndarray, np.ndarray]:
    """What to flip in a word to reach the anchors near it, ordered by the word's syndrome.

    Returns the flips of up to radius + 1 bits, and where each syndrome's begin.
    """
    flips = np.array([sum(1 << b for b in bits) for n in range(RADIUS + 2) for bits in combinations(range(BLOCK), n)])
    own = _syndromes(flips)
    order = np.argsort(own, kind="stable")
    return flips[order], np.searchsorted(own[order], np.arange(2 ** 11 + 1))


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of fingerprints for each anchor: the anchor, and whether it is the home."""
    shifts, begins = anchor_shifts()
    for rows in batches:
        value, node = rows["fingerprint"].to_numpy(), rows["node"].to_numpy()
        for block in (0, 1):
            word = value >> BLOCK * block & (1 << BLOCK) - 1
            own = _syndromes(word)
            n = begins[own + 1] - begins[own]
            row = np.repeat(np.arange(len(word)), n)
            flip = shifts[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begins[own][row]]
            yield pd.DataFrame({"anchor": word[row] ^ flip | block << BLOCK, "home": np.bitwise_count(flip) <= RADIUS,
                                "fingerprint": value[row], "node": node[row]})
        yield pd.DataFrame({"anchor": value >> 2 * BLOCK & (1 << 18) - 1 | 2 << BLOCK, "home": True,
                            "fingerprint": value, "node": node})


def _groups(value: np.ndarray, home: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Positions of fingerprints that links of a home fingerprint connect; single ones are left out."""
    homes, linked = np.flatnonzero(home), np.zeros(len(value), bool)
    step = max(1, COMPARED // len(value))
    for at in range(0, len(homes), step):
        near = np.bitwise_count(value[homes[at : at + step], None] ^ value) <= distance
        several = near.sum(1) > 1
        linked |= near[several].any(0)
    rest = np.flatnonzero(linked)
    while rest.size:
        group, reached = [rest[:1]], 0
        rest = rest[1:]
        frontier = group[0]
        while frontier.size and rest.size:
            step = max(1, COMPARED // len(rest))
            now, frontier = frontier[:step], frontier[step:]
            near = (np.bitwise_count(value[now, None] ^ value[rest]) <= distance).any(0)
            group.append(rest[near])
            frontier, rest = np.concatenate([frontier, rest[near]]), rest[~near]
        yield np.concatenate(group)


def linked_fingerprints(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` (at most 4) bits.

    ``distinct`` has each fingerprint once, with a ``node`` id. An anchor's
    fingerprints are reduced to one link each, to the smallest node they reach
    there, so a large group of near copies gives no more links than members.
    """
    if distance > 4:
        raise ValueError("these anchors find up to 4 differing bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            # The last anchor of a batch may go on in the next one.
            last = batch["anchor"].iloc[-1] if len(batch) else None
            if len(batch) and batch["anchor"].iloc[0] != last or waiting and len(batch) and waiting[0]["anchor"].iloc[0] != last:
                done = batch["anchor"] != last
                yield links(pd.concat([*waiting, batch[done]]))
                waiting, batch = [], batch[~done]
            if len(batch):
                waiting.append(batch)
        if waiting:
            yield links(pd.concat(waiting))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, value = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        home, node = rows["home"].to_numpy(), rows["node"].to_numpy()
        edges = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1, append=anchor[-1] + 1))
        found: list[np.ndarray] = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                for group in _groups(value[a:b], home[a:b], distance):
                    own = node[a:b][group]
                    found.append(np.stack([own, np.full(len(own), own.min())]))
        a, b = np.concatenate(found, 1) if found else np.empty((2, 0), np.int64)
        return pd.DataFrame({"a": a, "b": b})[a != b]

    spark = distinct.sparkSession
    copies = distinct.select("fingerprint", "node").mapInPandas(
        _anchored, "anchor long, home boolean, fingerprint long, node long")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return copies.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInPandas(
        compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words: int = 4, seed: int = 42, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint, component_id.

    The component is the smallest doc_id reachable over fingerprints that differ
    in at most ``distance`` bits. Null and empty texts share fingerprint 0 and so
    one component. A repeated doc_id keeps its rows. Equal fingerprints are one
    node throughout, however many documents share them.
    """
    marked = written(fingerprints(documents, words, seed), "fingerprints")
    nodes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    roots = connected_components(linked_fingerprints(nodes.where("node is not null"), distance))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
