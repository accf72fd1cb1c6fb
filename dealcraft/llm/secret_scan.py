"""Find credentials in text, also below layers of encoding, with spans in the original text.

A worklist starts with the text itself. Each layer is searched for secrets, and for pieces
that decode further: URL escapes, Unicode escapes, base64, and gzip or zlib data inside
base64. Decoded pieces join the worklist until nothing new appears. What one place of the
text has decoded to before is not followed again there, so encodings that lead back to
themselves end; equal pieces at other places count. Every layer knows which
characters of the original text its characters came from, and so does every finding. A
character of compressed data maps to the whole compressed piece. Base64 that is wrapped into
lines of equal length is decoded as one piece. Escapes are decoded in the whole layer at
once, so that a readable keyword stays beside its escaped value. An escape that decodes to
the start of another one, as in ``%2525``, is followed to its end at once: web addresses
nest them as deeply as they are long.

Findings of a kind that overlap an earlier one of the same kind count once. A null or empty
text has none.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
SPAN = "array<struct<kind:string,start:int,end:int,layers:int>>"

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_KEYWORD = re.compile("passw|secret|token|api_?key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")

_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
#: What follows a decoded ``%`` or backslash that starts another escape.
_NEXT_ESCAPE = {
    "%": re.compile("([0-9A-Fa-f]{2})"),
    "\\": re.compile("(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))"),
}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})")
_READABLE = re.compile("[\t\n\r\x20-\x7e\xa0-\U0010ffff]+")

#: Compressed data is scanned in pieces of so many bytes, each with the end of the one before.
PIECE, OVERLAP = 4 << 20, 4096



class Layer(NamedTuple):
    """A text, and where each of its characters starts and ends in the layer around it."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of secrets readable as they stand, by start, then kind."""
    found = []
    if _KEYWORD.search(text.lower()):
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _escaped_run(text: str, m: re.Match) -> tuple[list[tuple[str, int, int]], int]:
    """Characters, with their places, of the URL or other escape at ``m``, and where it ends.

    URL escapes are bytes, so that several may form one character.
    """
    data, places, start = bytearray(), [], m.start()
    while True:
        code, is_byte = int(m[m.lastindex], 16), m[0][0] == "%"
        end = m.end()
        while chr(code) in _NEXT_ESCAPE and (inner := _NEXT_ESCAPE[chr(code)].match(text, end)):
            is_byte = chr(code) == "%"
            code, end = int(inner[inner.lastindex], 16), inner.end()
        if not is_byte or code < 0x80:
            break
        data.append(code)
        places.append((start, end))
        following = _ESCAPE.match(text, end)
        if not following or following.lastindex != 1:
            return _utf8(data, places), end
        m, start = following, end
    return [*_utf8(data, places), (chr(code), start, end)], end


def _utf8(data: bytearray, places: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """The characters that bytes stand for, with the places of their first and last byte."""
    out, at = [], 0
    for char in data.decode("utf-8", "surrogateescape"):
        size = 1 if "\udc80" <= char <= "\udcff" else len(char.encode())
        shown = "\ufffd" if "\udc80" <= char <= "\udcff" else char
        out.append((shown, places[at][0], places[at + size - 1][1]))
        at += size
    return out


def _unescaped(text: str) -> Layer | None:
    """The layer below URL and Unicode escapes, if there are any."""
    out, sources, done = [], [], 0
    m = _ESCAPE.search(text)
    if not m:
        return None
    while m:
        chars, end = _escaped_run(text, m)
        out += [text[done : m.start()], *(c for c, _, _ in chars)]
        sources += [(done, m.start()), *((a, b) for _, a, b in chars)]
        done = end
        m = _ESCAPE.search(text, end)
    out.append(text[done:])
    sources.append((done, len(text)))
    length = np.array([len(piece) for piece in out])
    source = np.array(sources)
    begin = np.cumsum(length) - length
    starts = np.arange(length.sum()) + np.repeat(source[:, 0] - begin, length)
    ends = starts + 1
    single = length == 1  # a decoded character, or a copied one, which ends where its source does
    ends[begin[single]] = source[single, 1]
    return Layer("".join(out), starts, ends)


def _inflated(data: bytes) -> Iterator[str]:
    """Readable text inside gzip or zlib data, piece by piece."""
    stream, last = zlib.decompressobj(wbits=47), b""
    try:
        while data and not stream.eof:
            piece = stream.decompress(data, PIECE)
            data = stream.unconsumed_tail
            if piece:
                yield (last + piece).decode("utf-8", "replace")
            last = piece[-OVERLAP:]
    except zlib.error:
        return


def _readable(data: bytes) -> tuple[str, np.ndarray]:
    """Data as UTF-8 or else Latin-1 text, and where its characters begin and end; empty if it is neither."""
    try:
        text = codecs.getincrementaldecoder("utf-8")().decode(data)  # the last character may be cut
        sizes = np.ones(len(text), int) if text.isascii() else [len(c.encode()) for c in text]
    except UnicodeDecodeError:
        text, sizes = data.decode("latin-1"), np.ones(len(data), int)
    return (text, np.append(0, np.cumsum(sizes))) if _READABLE.fullmatch(text) else ("", np.zeros(1, int))


def _from_base64(layer: str, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What a base64 run holds: readable text, or compressed text. All lines but the last are equally long."""
    body = "".join(layer[a:b] for a, b in lines).rstrip("=").translate({45: "+", 95: "/"})
    try:
        data = base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))
    except binascii.Error:
        return
    text, places = _readable(data)
    if text:
        width, begins = lines[0][1] - lines[0][0], np.array(lines)[:, 0]

        def place(i: np.ndarray) -> np.ndarray:
            line = np.minimum(i // width, len(lines) - 1)
            return begins[line] + i - line * width

        yield Layer(text, place(places[:-1] * 4 // 3), place(-(-places[1:] * 4 // 3) - 1) + 1)
    elif data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        for text in _inflated(data):
            yield Layer(text, np.full(len(text), lines[0][0]), np.full(len(text), lines[-1][1]))


def _base64_pieces(layer: str) -> Iterator[Layer]:
    """What base64 in a layer holds: first wrapped lines as one run, then each line by itself."""
    joined = 0
    for m in _BASE64.finditer(layer):
        lines, width = [m.span()], m.end() - m.start()
        while m.start() >= joined and width % 4 == 0 and lines[-1][1] - lines[-1][0] == width:
            after = _NEXT_LINE.match(layer, lines[-1][1])
            if layer[lines[-1][1] - 1] == "=" or not after or after.end(1) - after.start(1) > width:
                break
            lines.append(after.span(1))
        if len(lines) > 1:
            joined = lines[-1][1]
            # The last line may be a word that only follows the run.
            yield from list(_from_base64(layer, lines)) or _from_base64(layer, lines[:-1])
        yield from _from_base64(layer, [m.span()])


def _decoded(text: str) -> Iterator[Layer]:
    """Pieces of a layer that decode to something else."""
    if ("%" in text or "\\" in text) and (below := _unescaped(text)):
        yield below
    yield from _base64_pieces(text)


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, layers of encoding) of all findings; ends are exclusive."""
    if not text:
        return []
    found = []
    taken: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    scanned: dict[str, tuple[list, list[Layer]]] = {}  # equal layers are searched and decoded once
    places = np.arange(len(text) + 1)
    seen, work = {(text, 0, len(text))}, deque([(Layer(text, places[:-1], places[1:]), 0)])
    while work:
        layer, depth = work.popleft()
        if layer.text not in scanned:
            scanned[layer.text] = find_plain(layer.text), [x for x in _decoded(layer.text) if x.text]
        plain, decoded = scanned[layer.text]
        for kind, start, end in plain:
            a, b = int(layer.starts[start]), int(layer.ends[end - 1])
            spans = taken[kind]
            at = bisect_left(spans, (b, 0))
            if not at or spans[at - 1][1] <= a:
                spans.insert(at, (a, b))
                found.append((kind, a, b, depth))
        for inner in decoded:
            # Places in the original text, worked out once for each layer.
            starts, ends = layer.starts[inner.starts], layer.ends[inner.ends - 1]
            place = (inner.text, int(starts[0]), int(ends[-1]))
            if place not in seen:
                seen.add(place)
                work.append((Layer(inner.text, starts, ends), depth + 1))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secrets_in(text: Column) -> Column:
    """All findings in a text column, as an array of kind, start, end and layers."""

    @F.arrow_udf(SPAN)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "layers")
        rows = ([dict(zip(names, x, strict=True)) for x in find_secrets(t.as_py())] for t in texts)
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layers", pa.int32())]
        return pa.array(list(rows), pa.list_(pa.struct(fields)))

    return find(text)
