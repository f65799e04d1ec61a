"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces that fit a sequence. How the pieces combine is
planned from the number of pieces of each length alone, a table with at most
as many rows as a sequence has tokens, whatever the size of the corpus. Each
sequence is filled greedily with the longest pieces that fit; then its
smallest piece gives way to two waiting ones as long as those fill the gap
more tightly. One plan step covers all sequences that get the same lengths.
Every piece then finds its place from its number among the pieces of its
length, without a sort or a shuffle by length.

Documents with a given order are packed in groups of neighbours, each planned on
its own, so that the sequences follow that order.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderlens.llm.corpus import map_rows, written

#: Id that ends every document.
END_ID = 0
#: Strings whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 300_000
#: Places of an order that are packed together: more fill sequences better, fewer keep closer to the order.
TOGETHER = 4096
#: Settings of tokenizers that lower-case a text and encode its letter runs, digits and runs of other signs one by one.
BY_UNIT = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: Lower-case letters beyond ASCII that NFC leaves alone, and the units of words in ASCII and these letters.
LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
UNIT = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[a-z{LETTERS}]+|[0-9]|[^a-z{LETTERS}0-9]+")


class WordIds(dict):
    """Token ids of white-space-free strings, as little-endian 32-bit integers.

    The tokenizer drops white space and never joins text across it, so the ids
    of a text are those of its parts, most of which recur. With a tokenizer
    :data:`BY_UNIT`, new words in Latin letters are put together from their units,
    which recur more often, and the model encodes a new unit without further steps.
    """

    def __init__(self, tokenizer_json: str):
        # Tasks already fill the cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        settings = json.loads(tokenizer_json)
        self.by_unit = all(settings.get(k) == v for k, v in BY_UNIT.items())
        # Words with other characters or an added token are left to the tokenizer.
        added = "|".join(re.escape(t["content"]) for t in settings.get("added_tokens") or [])
        self.other = re.compile(f"[^!-~{LETTERS}À-ÖØ-Þ]" + f"|(?i:{added})" * bool(added)).search
        self.bytewise = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}
                                      if self.by_unit else {})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word and self.by_unit and not self.other(word):
            units = UNIT.findall(word.lower())
            if units != [word]:
                value = b"".join([self[unit] for unit in units])
            else:
                tokens = self.model.tokenize(word if word.isascii() else word.translate(self.bytewise))
                value = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            # The fast call leaves out offsets, which nobody needs here.
            ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
            value = pack(f"<{len(ids)}I", *ids)
        self[word] = value
        return value

    def of(self, text: str) -> bytes:
        """The ids of a whole text, 4 bytes each."""
        parts = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, parts))


def cut_documents(documents: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False,
                  order: str | None = None) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The
    file ``tokenizer`` is read here and sent to the tasks. A document is its
    text's ids and an end id; a null text counts as empty and gives one piece
    of one token. Columns: doc_id, piece, start, length, ids_crc32, with
    ``with_ids`` also ids (4 bytes each, in a Zstandard frame, since they are
    written and shuffled several times), and for :func:`place_pieces` the
    writing task (``part``) and the piece's number there among those of its
    length (``nth``). ``order`` names a column of whole numbers that becomes ``place``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
        words, seen = WordIds(shared.value), np.zeros(length + 1, np.int64)
        part, end = TaskContext.get().partitionId(), np.array([END_ID], "<u4").tobytes()
        packer = zstandard.ZstdCompressor(level=1)
        for doc_id, text, *place in rows:
            ids = words.of(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                own = ids[at : at + 4 * length]
                n = len(own) // 4
                yield (doc_id, piece, at // 4, n, zlib.crc32(own), part, int(seen[n]),
                       *([packer.compress(own)] if with_ids else []), *place)
                seen[n] += 1

    columns = ["doc_id", "text"] + ([F.col(order).cast("long")] if order else [])
    return map_rows(documents.select(*columns), pieces,
                    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
                    + ", ids binary" * with_ids + ", place long" * bool(order))


def _tighter_pair(free: np.ndarray, least: int, most: int) -> tuple[int, int] | None:
    """Two free lengths with the largest sum over ``least`` and up to ``most``."""
    for total in range(min(most, 2 * (len(free) - 1)), max(least, 1), -1):
        low = np.arange(max(1, total - len(free) + 1), total // 2 + 1)
        fits = (free[low] > 0) & (free[total - low] > (low * 2 == total))
        if fits.any():
            first = int(low[fits.argmax()])
            return first, total - first
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Sequences for ``counts[n]`` pieces of each length n: (how many, their lengths).

    The capacity is the last index of ``counts``.
    """
    left, plan = counts.astype(np.int64).copy(), []
    while left.any():
        free, own, gap = left.copy(), [], len(left) - 1
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            longest = int(fitting[-1])
            n = min(gap // longest, int(free[longest]))
            own += [longest] * n
            free[longest] -= n
            gap -= n * longest
        while gap and (pair := _tighter_pair(free, own[-1], own[-1] + gap)):
            free[own[-1]] += 1
            free[list(pair)] -= 1 if pair[0] != pair[1] else 2
            gap -= sum(pair) - own.pop()
            own = sorted([*own, *pair], reverse=True)
        used = np.bincount(own, minlength=len(left))
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        plan.append((times, own))
    return plan


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` must be a written table of :func:`cut_documents`, since it is read
    twice. An empty table stays empty. Pieces of one length are alike to the
    plan, so ties need no order.
    """
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = by_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("earlier"))
    counts = np.zeros(length + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]

    # A slot holds the pieces first..first+times-1 of one length, in as many sequences.
    slots, taken, sequences = [], np.zeros(length + 1, np.int64), 0
    for times, own in plan_sequences(counts):
        at = 0
        for n in own:
            slots.append((n, taken[n], sequences, at))
            taken[n] += times
            at += n
        sequences += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    first_slot = np.searchsorted(table[:, 0], np.arange(length + 2))
    shared = pieces.sparkSession.sparkContext.broadcast((table, first_slot))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        slot_table, starts = shared.value
        n, number = lengths.to_numpy(), numbers.to_numpy()
        slot = np.empty(len(n), np.int64)
        for one in np.unique(n):
            own = slot_table[starts[one] : starts[one + 1], 1]
            slot[n == one] = starts[one] + np.searchsorted(own, number[n == one], side="right") - 1
        found = slot_table[slot]
        return pd.DataFrame({"sequence_id": found[:, 2] + number - found[:, 1], "offset": found[:, 3]})

    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")


def place_in_order(pieces: DataFrame, length: int = 2048, together: int = TOGETHER) -> DataFrame:
    """As :func:`place_pieces`, with sequences that follow the ``place`` of the documents.

    Each ``together`` places in a row fill sequences of their own, numbered by the
    first document in them.
    """
    kept = [c for c in pieces.columns if c not in ("part", "nth", "place")]

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        waiting = {n: iter(np.flatnonzero(lengths == n)) for n in np.unique(lengths)}
        filled = [[next(waiting[n]) for n in own]
                  for times, own in plan_sequences(np.bincount(lengths, minlength=length + 1)) for _ in range(times)]
        sequence, offset = np.empty((2, len(rows)), np.int64)
        for i, own in enumerate(sorted(filled, key=min)):
            sequence[own] = i
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        return rows[["group", *kept]].assign(sequence_id=sequence, offset=offset)

    grouped = pieces.select(F.floor(F.col("place") / together).alias("group"), "place", *kept)
    types = ", ".join(f"`{c}` {t}" for c, t in grouped.drop("place").dtypes)
    filled = written(grouped.groupBy("group").applyInPandas(fill, f"{types}, sequence_id long, offset long"), "filled")
    # One row for each group, so a single window can add them up.
    sizes = filled.groupBy("group").agg((F.max("sequence_id") + 1).alias("n"))
    before = sizes.select("group", (F.sum("n").over(Window.orderBy("group")) - F.col("n")).alias("earlier"))
    return filled.join(before, "group").select(
        *kept, (F.col("earlier") + F.col("sequence_id")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False,
                   order: str | None = None, together: int = TOGETHER) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece.

    With ``order``, a column of whole numbers, the sequences follow it.
    """
    pieces = written(cut_documents(documents, tokenizer, length, with_ids, order), "pieces")
    placed = place_in_order(pieces, length, together) if order else place_pieces(pieces, length)
    return placed.withColumn("ids", _restored("ids")) if with_ids else placed


@F.pandas_udf(BinaryType())
def _restored(frames: pd.Series) -> pd.Series:
    unpacker = zstandard.ZstdDecompressor()
    return frames.map(unpacker.decompress)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids in order and token ids.

    ``packed`` must carry ids. A sequence gathers no more than its own tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.expr("aggregate(parts.ids, cast('' as binary), (a, b) -> concat(a, b))").alias("ids"))
