"""Find benchmark items inside documents, also when they were edited.

An item counts as leaked where a stretch of a document can be turned into it with edits of
at most a fifth of its length. Comparing every stretch with every item is out of reach, so
places are proposed by shared seeds first:

1. A seed is two groups of four bytes, next to each other or with one byte between. Seeds
   start at every byte, so text without blanks has as many as any other. As either form may
   meet the other, a seed survives a changed, missing or added byte between its groups.
   Edits of a fifth leave four equal bytes between them on average, so even evenly spread
   ones leave seeds.
2. Each shared seed says where the item would start. A place is proposed where enough seeds
   agree, give or take the edits allowed. An unrelated text rarely has that many.
3. Each proposed place is confirmed by its exact edit distance.

Items of fewer than ``LEAST_BYTES`` bytes would resemble much by chance. They count where
they stand unchanged and aren't part of a longer word.

Items are read in blocks of bounded size, and documents are scanned once per block without
a shuffle. A to Z are lower-cased and white space counts as blanks. Null texts contain
nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.packs import column_bytes, text_bytes

LEAST_BYTES = 40
MOST_EDITS = 0.2
#: Bytes of benchmark text that each scan holds in memory.
BLOCK_BYTES = 8 << 20
#: Bytes of documents that are scanned at a time, and shared seeds that are sorted at a time.
SCAN_BYTES, SEEDS_TOGETHER = 1 << 20, 8 << 20
#: Bytes between the two groups of a seed.
GAPS = (0, 1)
#: Shared seeds that items of ``LEAST_BYTES`` need, and bytes beyond those that ask for one more.
#: Of copies with edits of a fifth, at least 97 in 100 have that many.
LEAST_SEEDS, BYTES_PER_SEED = 1, 7
KEY_BITS = 22
#: Zero bytes after each text, so that no seed lies in two.
SPACE = bytes(16)

_SAME = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: Between two letters or digits of a script that puts blanks between words.
_IN_WORD = re.compile(rb"(?:(?<=[0-9a-z])|(?<=[\xc3-\xdf][\x80-\xbf]))(?=[0-9a-z\xc3-\xdf])")

LEAK = "doc_id long, item_id long, start long, end long, edits long"


def seed_keys(text: np.ndarray) -> Iterator[np.ndarray]:
    """For each gap, a number below ``2 ** KEY_BITS`` for the seed that starts at each byte."""
    four = np.ndarray(len(text) - 3, "<u4", text, strides=(1,))
    first, second = four * np.uint32(0x9E3779B1), four * np.uint32(0x85EBCA77)
    first ^= first >> np.uint32(15)
    for gap in GAPS:
        keys = first[: -4 - gap] + second[4 + gap :]
        keys ^= keys >> np.uint32(13)
        keys *= np.uint32(0xC2B2AE3D)
        keys >>= np.uint32(32 - KEY_BITS)
        yield keys


def edit_match(item: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits that turn some stretch of ``text`` into ``item``, and where it ends."""
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    more, less, edits = full, 0, len(item)  # columns of the edit table as bits of its steps
    best = (edits, 0)
    for i, byte in enumerate(text):
        equal = masks.get(byte, 0)
        kept = equal | less
        diagonal = (((equal & more) + more) ^ more) | equal
        up, down = less | ~(diagonal | more) & full, more & diagonal
        edits += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        more, less = (down | ~(kept | up)) & full, up & kept & full
        if edits < best[0]:
            best = (edits, i + 1)
    return best


def may_match(item: bytes, text: bytes, most: int) -> bool:
    """False only if no stretch of ``text`` is within ``most`` edits: each edit changes ``n`` strings of ``n`` bytes."""
    for n in (4, 3):
        there = {text[i : i + n] for i in range(len(text) - n + 1)}
        if sum(item[i : i + n] in there for i in range(len(item) - n + 1)) < len(item) - n + 1 - n * most:
            return False
    return True


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All texts in one, and where each begins."""
    return SPACE + b"".join(t + SPACE for t in texts), np.cumsum([len(SPACE), *(len(t) + len(SPACE) for t in texts)])


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, rows: list[tuple[int, str]]):
        items = [(i, t.encode().translate(_SAME).strip()) for i, t in rows if t]
        self.items = [(i, t) for i, t in items if len(t) >= LEAST_BYTES]
        self.short = ShortItems([(i, t) for i, t in items if 0 < len(t) < LEAST_BYTES])
        joined, begins = _joined([t for _, t in self.items])
        lengths = np.diff(begins) - len(SPACE)
        self.longest = int(lengths.max(initial=0))
        self.most = (MOST_EDITS * lengths).astype(np.int64)
        self.needed = LEAST_SEEDS + (lengths - LEAST_BYTES) // BYTES_PER_SEED
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        offset = np.arange(len(owner), dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.int32)
        keys, places = [], []
        for gap, key in zip(GAPS, seed_keys(np.frombuffer(joined, np.uint8)), strict=True):
            inside = np.flatnonzero(offset + 8 + gap <= lengths[owner])
            keys.append(key[begins[owner[inside]] + offset[inside]])
            places.append(inside)
        order = np.argsort(np.concatenate(keys), kind="stable")
        place = np.concatenate(places)[order]
        self.owner, self.offset = owner[place], offset[place]
        count = np.bincount(np.concatenate(keys), minlength=1 << KEY_BITS)
        self.known, self.first = count > 0, np.append(0, np.cumsum(count))

    def _proposed(self, text: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]] | None:
        """(item, text, where it would start) wherever enough seeds agree; None if there are too many."""
        shared = []
        for keys in seed_keys(text):
            at = np.flatnonzero(self.known[keys])
            first = self.first[keys[at]]
            shared.append((at, first, self.first[keys[at] + 1] - first))
        if len(begins) > 2 and sum(int(count.sum()) for *_, count in shared) > SEEDS_TOGETHER:
            return None
        span, texts, codes = len(text) + 2 * self.longest, len(begins) - 1, []
        for at, first, count in shared:
            entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            code = np.repeat((np.searchsorted(begins, at, side="right") - 1) * span + at + self.longest, count)
            codes.append(self.owner[entry].astype(np.int64) * (texts * span) + code - self.offset[entry])
        code = np.sort(np.concatenate(codes))
        owner = code // (texts * span)
        last = np.arange(len(code)) + self.needed[owner] - 1
        agree = code[np.minimum(last, len(code) - 1)] - code <= self.most[owner]
        chosen = np.unique(code[agree & (last < len(code))])
        doc, begin = np.divmod(chosen % (texts * span), span)
        return zip((chosen // (texts * span)).tolist(), doc.tolist(), (begin - self.longest).tolist(), strict=True)

    def found_in(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item_id, start, end, edits) of each leak; positions are bytes."""
        joined, begins = _joined([t.translate(_SAME) for t in texts])
        yield from self.short.found_in(joined, begins)
        if self.items:
            yield from self._edited_in(joined, begins, 0, len(texts))

    def _edited_in(self, joined: bytes, begins: np.ndarray, a: int, b: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Leaks of longer items in the texts from ``a`` to ``b``."""
        base = int(begins[a]) - len(SPACE)
        proposed = self._proposed(np.frombuffer(joined, np.uint8)[base : begins[b]], begins[a : b + 1] - base)
        if proposed is None:
            yield from self._edited_in(joined, begins, a, (a + b) // 2)
            yield from self._edited_in(joined, begins, (a + b) // 2, b)
            return
        tried, found = (-1, -1, 0), (0, 0)
        for number, doc, begin in proposed:
            item_id, item = self.items[number]
            most, begin, doc = int(self.most[number]), begin + base, doc + a
            if tried[:2] != (number, doc):
                found = (0, 0)
            elif begin <= tried[2] + most // 2 or found[0] <= begin + len(item) // 2 < found[1]:
                continue
            tried = (number, doc, begin)
            # Wide enough for all places that the line above skips.
            low = max(begin - most, int(begins[doc]))
            near = joined[low : min(begin + len(item) + 2 * most + most // 2, int(begins[doc + 1]) - len(SPACE))]
            place = near.find(item)
            if place >= 0:
                edits, start, end = 0, place, place + len(item)
            elif not may_match(item, near, most):
                continue
            else:
                edits, end = edit_match(item, near)
                if edits > most:
                    continue
                start = end - edit_match(item[::-1], near[:end][::-1])[1]
            if (low + start, low + end) != found:
                found = (low + start, low + end)
                yield doc, item_id, found[0] - int(begins[doc]), found[1] - int(begins[doc]), edits


class ShortItems:
    """Items that count only where they stand unchanged, as whole words."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for i, t in items:
            self.ids.setdefault(t, []).append(i)
        #: By number of first bytes looked at, up to eight: those bytes as numbers, and item lengths by them.
        self.heads: dict[int, dict[int, set[int]]] = {}
        for t in self.ids:
            heads = self.heads.setdefault(min(len(t), 8), {})
            heads.setdefault(int.from_bytes(t[:8], "little"), set()).add(len(t))

    @staticmethod
    def _slots(heads: np.ndarray) -> np.ndarray:
        return (heads * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def found_in(self, joined: bytes, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item_id, start, end, 0) of each place."""
        eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        for width, lengths in self.heads.items():
            heads = eight & np.uint64((1 << 8 * width) - 1)
            known = np.zeros(1 << 20, bool)
            known[self._slots(np.array(list(lengths), np.uint64))] = True
            at = np.flatnonzero(known[self._slots(heads)])
            docs = np.searchsorted(begins, at, side="right") - 1
            for start, head, doc in zip(at.tolist(), heads[at].tolist(), docs.tolist(), strict=True):
                for length in lengths.get(head, ()):
                    ids = self.ids.get(joined[start : start + length], ())
                    if ids and not (_IN_WORD.match(joined, start) or _IN_WORD.match(joined, start + length)):
                        begin = start - int(begins[doc])
                        yield from ((doc, i, begin, begin + length, 0) for i in ids)


def find_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """One row per benchmark item found in a document: doc_id, item_id, start, end and edits.

    ``start`` and ``end`` count characters of the document; ``end`` is exclusive.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = 1 + text_bytes(items, item_text) // BLOCK_BYTES
    block = F.pmod(F.xxhash64(item_text), F.lit(blocks))
    found = docs.sparkSession.createDataFrame([], LEAK)
    for number in range(blocks):
        rows = items.where(block == number).select(F.col(item_key).cast("long"), item_text).collect()
        if rows := [tuple(r) for r in rows if r[1]]:
            found = found.unionByName(docs.mapInArrow(_scan(rows), LEAK))
    return found


def _pieces(text: bytes, margin: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A text in pieces of about ``SCAN_BYTES``: where each begins, and which starts it answers for.

    Pieces overlap, so that whatever starts in the given range stands whole in its piece.
    """
    step = max(SCAN_BYTES, margin)
    for begin in range(0, max(1, len(text) - 2 * margin), step):
        last = begin + step >= len(text) - 2 * margin
        piece = text[begin:] if last else text[begin : begin + step + 2 * margin]
        yield begin, begin + margin if begin else 0, len(text) if last else begin + step + margin, piece


def _characters(text: bytes, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places, counted in characters."""
    first = np.append((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, True)
    before = np.cumsum(first) - 1  # inside a character, those before it
    return [(int(before[a]), int(before[b])) for a, b in places]


def _scan(items: list[tuple[int, str]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(items)  # built here, as its tables outweigh the items
        margin = 2 * max(len(t.encode()) for _, t in items) + 16
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), column_bytes(pa.chunked_array([batch["text"]]))
            pieces = [(i, *piece) for i, t in enumerate(texts) for piece in _pieces(t, margin)]
            part = np.cumsum([len(piece[-1]) for piece in pieces]) // SCAN_BYTES
            found: dict[int, list] = {}
            for some in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(part)) + 1):
                for n, item_id, start, end, edits in known.found_in([pieces[i][-1] for i in some]):
                    row, begin, low, high, _ = pieces[some[n]]
                    if low <= begin + start < high:
                        found.setdefault(row, []).append((item_id, begin + start, begin + end, edits))
            rows = []
            for row, leaks in found.items():
                chars = _characters(texts[row], [leak[1:3] for leak in leaks])
                rows += [(ids[row], x[0], *c, x[3]) for x, c in zip(leaks, chars, strict=True)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            names = ["doc_id", "item_id", "start", "end", "edits"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return scan
