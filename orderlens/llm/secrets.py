"""Secrets in text, also inside URL, Unicode, base64 and compressed layers.

Each text is scanned, then every layer it hides is decoded, scanned and
searched for further layers until none is left. A layer remembers where in the
original text each of its characters came from, so a secret found three
layers down still names a place in the document.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from collections.abc import Generator, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import map_rows

#: Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})")
#: Characters that an escape may have behind the sign that begins it.
LONGEST_ESCAPE = 9
#: A run may be wrapped over lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
#: Where encoded data may begin within a run: behind a path part, a sign or a line end.
BEGINS = re.compile(r"(?:^|(?<=[+/_\s-]))[A-Za-z0-9+/_-]")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
#: Unpacked text is scanned in blocks of about this many characters.
BLOCK = 1 << 20
#: A blank beside one of these may lie within a secret or an encoded run.
JOINING = frozenset(" \t\r\n\v\f:=\"'")
#: First bytes of compressed data and what opens it.
PACKED = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
    (b"\x78\x01", zlib.decompressobj), (b"\x78\x5e", zlib.decompressobj),
    (b"\x78\x9c", zlib.decompressobj), (b"\x78\xda", zlib.decompressobj),
    (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ\x00", lzma.LZMADecompressor),
)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in ``text``, kind by kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class Layer:
    """Decoded text and, per character, the span of the original that it came from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends

    @property
    def flat(self) -> bool:
        """Whether all characters came from the same span, which then takes no memory for each."""
        return self.starts.strides == (0,)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def key(self) -> bytes:
        edges = f"{self.starts[0]}:{self.ends[-1]}:" if self.text else ""
        return hashlib.blake2b((edges + self.text).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _whole(text: str, span: tuple[int, int]) -> Layer:
    """A layer of which every character stands for the whole of ``span``."""
    return Layer(text, np.broadcast_to(span[0], len(text)), np.broadcast_to(span[1], len(text)))


def _plain(m: re.Match) -> str | None:
    """What an escape stands for, or None if it stands for no character."""
    if m[0][0] == "%":
        try:
            return bytes.fromhex(m[0].replace("%", "")).decode()
        except UnicodeDecodeError:
            return None
    code = int(m[1] or m[2] or m[3], 16)
    return chr(code) if code < 0xD800 or 0xDFFF < code < 0x110000 else None


def _escapes(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and meaning of the escapes in ``text``.

    An escape may stand for the sign that begins the next one. Such chains are
    followed to their end at once, however many times a text was escaped.
    """
    at = 0
    while m := ESCAPE.search(text, at):
        at = m.end()
        if new := _plain(m):
            parts = [new]
            while (sign := parts[-1][-1:]) and sign in "%\\":
                more = ESCAPE.match(sign + text[at : at + LONGEST_ESCAPE])
                if not more or not (new := _plain(more)):
                    break
                parts[-1:] = [parts[-1][:-1], new] if len(parts[-1]) > 1 else [new]
                at += more.end() - 1
            yield m.start(), at, "".join(parts)


def _unescaped(layer: Layer) -> Layer | None:
    """``layer`` with its escapes replaced by what they stand for, or None if it has none."""
    parts, starts, ends, at = [], [], [], 0
    for start, end, new in _escapes(layer.text):
        a, b = layer.origin(start, end)
        parts += [layer.text[at:start], new]
        if not layer.flat:
            starts += [layer.starts[at:start], np.full(len(new), a)]
            ends += [layer.ends[at:start], np.full(len(new), b)]
        at = end
    if not at:
        return None
    text = "".join([*parts, layer.text[at:]])
    if layer.flat:
        return _whole(text, layer.origin(0, 1))
    return Layer(text, np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))


def _readable(data: bytes) -> str:
    """The text without control characters that ``data`` begins with."""
    try:
        text = data.decode()
    except UnicodeDecodeError as e:
        text = data[: e.start].decode()
    return CONTROL.split(text, maxsplit=1)[0]


def _decoded(run: str) -> bytes:
    """The bytes of a base64 run without padding."""
    return base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))


def _text_at(run: str, at: int) -> str:
    """The text that a base64 run holds from ``at`` on, up to where it isn't readable any more."""
    size = 1024
    while True:
        data = _decoded(run[at : at + size])
        text = _readable(data)
        # The last character may be cut.
        if at + size >= len(run) or len(text.encode()) < len(data) - 3:
            return text
        size *= 4


def _encoded_layers(layer: Layer, m: re.Match) -> Iterator[Layer]:
    """What the base64 run ``m`` of ``layer`` holds, from each place where data may begin."""
    places = np.array([i for i, c in enumerate(m[0], m.start()) if not c.isspace()])
    run = "".join(m[0].split()).rstrip("=").replace("-", "+").replace("_", "/")
    # Up to where data was read already, for each step in which groups of four characters begin.
    read = [0] * 4
    for begin in BEGINS.finditer(m[0]):
        at = int(np.searchsorted(places, m.start() + begin.start()))
        if at < read[at % 4] or len(run) - at < 16:
            continue
        head = _decoded(run[at : at + 16])
        opener = next((o for magic, o in PACKED if head.startswith(magic)), None)
        if opener and (used := _packed_size(data := _decoded(run[at:]), opener)):
            # Words on the next lines may look like more of the run.
            read[at % 4] = end = min(len(run), at + -(-used * 4 // 3))
            span = layer.origin(int(places[at]), m.end() if end == len(run) else int(places[end - 1]) + 1)
            yield from (_whole(text, span) for text in _unpacked(data, opener))
        elif len(_readable(head).encode()) > 8 and (text := _text_at(run, at)):
            # Byte b of the data lies in characters 4b/3 and following of the run.
            size = np.array([len(c.encode()) for c in text])
            after = np.cumsum(size)
            first, last = at + (after - size) * 4 // 3, at + -(-after * 4 // 3)
            read[at % 4] = int(last[-1])
            if layer.flat:
                yield _whole(text, layer.origin(0, 1))
                continue
            yield Layer(text, layer.starts[places[first]], layer.ends[places[np.minimum(last, len(run)) - 1]])


def _last_gap(text: str) -> int:
    """Where ``text`` can be cut for good: at its last blank that no secret or encoded run contains; 0 if there is none."""
    at = text.rfind(" ", 1, -1)
    while at > 0 and (text[at - 1] in JOINING or text[at + 1] in JOINING):
        at = text.rfind(" ", 1, at)
    return max(at, 0)


def _unpacked(data: bytes, opener) -> Generator[str, None, int]:
    """Compressed text in blocks that end at gaps, so that whatever is open at a block's end goes on in the next.

    Memory holds one block and the longest stretch without a gap, whatever the size
    of the text. Returns how many bytes follow the compressed ones.
    """
    unpacker, decoder, kept = opener(), codecs.getincrementaldecoder("utf-8")("replace"), []
    staged, after = isinstance(unpacker, (bz2.BZ2Decompressor, lzma.LZMADecompressor)), 0
    try:
        while not unpacker.eof:
            more = unpacker.decompress(data, BLOCK)
            data = b"" if staged else unpacker.unconsumed_tail
            if not more:
                break
            text = decoder.decode(more)
            if gap := _last_gap(text):
                yield "".join([*kept, text[:gap]])
                kept, text = [], text[gap:]
            kept.append(text)
        after = len(unpacker.unused_data)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        pass
    if kept:
        yield "".join(kept)
    return after


def _packed_size(data: bytes, opener) -> int:
    """How many bytes of ``data`` belong to the compressed text it begins with; 0 if there is none."""
    blocks, some = _unpacked(data, opener), False
    while True:
        try:
            some = bool(next(blocks)) or some
        except StopIteration as end:
            return (len(data) - end.value) * some


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    """The layers that lie directly inside ``layer``."""
    if ("%" in layer.text or "\\" in layer.text) and (new := _unescaped(layer)):
        yield new
    for m in BASE64.finditer(layer.text):
        yield from _encoded_layers(layer, m)


def hidden_spans(text: str) -> set[tuple[str, int, int]]:
    """Spans of ``text`` whose decoded layers hold secrets.

    Layers wait in a worklist; one that was seen before at the same place is
    not opened again, so the search ends even where layers repeat.
    """
    found: set[tuple[str, int, int]] = set()
    places = np.arange(len(text) + 1)
    todo = [Layer(text, places[:-1], places[1:])]
    seen = {todo[0].key()} if "%" in text or "\\" in text else set()
    while todo:
        for layer in _inner_layers(todo.pop()):
            if (key := layer.key()) not in seen:
                seen.add(key)
                todo.append(layer)
                found.update((kind, *layer.origin(a, b)) for kind, a, b in plain_spans(layer.text))
    return found


def _listed(spans: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of secrets per document: doc_id, plain and all.

    Both are arrays of (kind, start, end) in code points, end exclusive, ordered
    by start; ``plain`` holds those that stand openly in the text, ``all`` also
    those inside encoded layers. A null or empty text has none.
    """
    def rows(documents: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in documents:
            plain = plain_spans(text or "")
            yield doc_id, *([dict(zip(("kind", "start", "end"), s)) for s in _listed(spans)]
                            for spans in (plain, hidden_spans(text or "").union(plain)))

    spans = "array<struct<kind:string,start:long,end:long>>"
    return map_rows(documents.select("doc_id", "text"), rows, f"doc_id long, plain {spans}, all {spans}")


def redact(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping ones count as one."""
    parts, at = [], 0
    for _, start, end in _listed({*plain_spans(text), *hidden_spans(text)}):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if at else text


def redact_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced; all rows and columns stay."""
    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(lambda t: redact(t, mark), na_action="ignore")

    return documents.withColumn("text", cleaned("text"))
