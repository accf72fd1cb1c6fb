"""Remove text that an earlier document already has: repeated strings of 50 bytes or more.

This is suffix sorting by prefix doubling, cut short where a string is settled. The rank of
a string is a 64-bit name, made from the names of two strings half as long at growing
offsets. Every 50-byte string is a candidate at first. The corpus sorts names three times:

* Anchors. A candidate is represented by the smallest 34-byte name inside it. Equal strings
  have equal anchors, so a candidate whose anchor occurs once in the corpus is unique.
  Neighbours mostly share their anchor, so that about one position in 9 is sorted.
* Runs. Neighbours with the same anchor form one longer string. Where an earlier document
  has all of it, they are all repeated. Otherwise its first document is the only one left to
  judge, and only if the anchor also stands in different runs.
* Strings. The rest is sorted one by one, together with the first document of each string.

Sorting goes through ``packs``, so a license text in a third of all documents costs a few
names per pack. Every byte of every document counts; strings never cross documents. The
chance that two different strings share a name is about ``n**2 / 2**65`` for ``n`` strings.

A null text is empty. Documents without id come last in order, and documents of equal id
don't repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.packs import (
    arrays,
    buckets_for,
    by_bucket,
    column_bytes,
    pack_of,
    rows_of,
    text_bytes,
)

SPAN, ANCHOR = 50, 34
#: Positions worked on at a time, so that arrays stay in the processor's cache.
BLOCK = 1 << 16
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LAST = np.iinfo(np.int64).max

ASK = "pack long, bucket int, anchors binary, names binary, ids binary"
ANSWER = "pack long, bucket int, step int, answer binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary"


def _joined(names: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Names of strings made of two named strings each."""
    out = names * _ODD[0]
    out += others
    out ^= out >> np.uint64(29)
    out *= _ODD[1]
    out ^= out >> np.uint64(32)
    return out


def _names(text: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes (over 16) that starts at each position."""
    names = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # eight bytes name themselves
    done = 8
    while done < length:
        offset = min(done, length - done)
        names = _joined(names[: len(names) - offset], names[offset:])
        done += offset
    return names


def _anchors(text: np.ndarray) -> np.ndarray:
    """The smallest anchor name inside each string of ``SPAN`` bytes, by doubling."""
    names, done = _names(text, ANCHOR), 1
    while done < SPAN - ANCHOR + 1:
        step = min(done, SPAN - ANCHOR + 1 - done)
        names = np.minimum(names[: len(names) - step], names[step:])
        done += step
    return names


def _strings(text: np.ndarray) -> np.ndarray:
    return _names(text, SPAN)


def _first(place: np.ndarray, ids: np.ndarray, names: int) -> np.ndarray:
    """The smallest id at each place."""
    first = np.full(names, _LAST)
    np.minimum.at(first, place, ids)
    return first


class Pack:
    """The texts of a pack one after another, in order of their ids.

    ``left`` marks where strings start that are still to judge, ``repeated`` where those do
    that an earlier document has.
    """

    def __init__(self, table: pa.Table, told: pa.Table | None, buckets: int):
        ids = np.array([_LAST if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        texts = column_bytes(table["text"])
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        texts = [texts[i] for i in order]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.left = np.zeros(len(self.bytes), bool)
        for begin, end in zip(np.append(0, self.ends), self.ends, strict=False):
            self.left[begin : max(begin, end - SPAN + 1)] = True
        self.repeated = np.zeros(len(self.bytes), bool)
        self.told, self.buckets = told, buckets

    def _each_left(self, name: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The name of every string left."""
        names = [np.empty(0, np.uint64)]
        for start in range(0, len(self.bytes) - SPAN + 1, BLOCK):
            left = np.flatnonzero(self.left[start : start + BLOCK])
            if len(left):
                names.append(name(self.bytes[start : start + BLOCK + SPAN - 1])[left])
        return np.concatenate(names)

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Neighbours with the same anchor: their first position, number, anchor and place in
        ``left``. Runs of over ``SPAN`` are cut, so that both ends together hold every byte."""
        at, anchors = np.flatnonzero(self.left), self._each_left(_anchors)
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(at) > 1))[: len(at)]
        starts = np.flatnonzero(new)
        inside = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        starts = np.flatnonzero(inside % SPAN == 0)
        return at[starts], np.diff(starts, append=len(at)), anchors[starts], starts

    def _owner(self, positions: np.ndarray) -> np.ndarray:
        """The id of the document at each position."""
        return self.ids[np.searchsorted(self.ends, positions, side="right")]

    def _answers(self, step: int, keys: np.ndarray, bits: int = 1) -> np.ndarray:
        """The answers to a step, put back into the order of ``keys``: one row per bit."""
        rows = {
            b: x
            for b, s, x in zip(*(self.told[c].to_pylist() for c in ("bucket", "step", "answer")), strict=True)
            if s == step
        }
        out = np.zeros((bits, len(keys)), bool)
        for b, places in by_bucket(keys, self.buckets):
            flat = np.unpackbits(np.frombuffer(rows[b], np.uint8), count=bits * len(places))
            out[:, places] = flat.reshape(bits, -1)
        return out

    def through_anchors(self, last: bool) -> tuple[np.ndarray, ...]:
        """What to ask about anchors; or, after the answer, leave strings with a common one."""
        _, length, anchors, _ = self._runs()
        distinct, place, count = np.unique(anchors, return_inverse=True, return_counts=True)
        if last:
            return distinct, np.empty(0, np.uint64), np.empty(0, np.int64)
        common = self._answers(0, distinct)[0] | (count > 1)
        self.left[self.left] = np.repeat(common[place], length)
        return ()

    def through_runs(self, last: bool) -> tuple[np.ndarray, ...]:
        """What to ask about runs; or, after the answer, settle all but contested ones."""
        at, length, anchors, starts = self._runs()
        strings = self._each_left(_strings)
        names = _joined(strings[starts], strings[starts + length - 1] + length.astype(np.uint64))
        distinct, index, place = np.unique(names, return_index=True, return_inverse=True)
        own = self._owner(at)
        first = _first(place, own, len(distinct))
        if last:
            return anchors[index], distinct, first
        earlier, contested = self._answers(1, anchors[index], 2)
        earlier = earlier[place] | (first[place] < own)
        positions = np.flatnonzero(self.left)
        self.repeated[positions[np.repeat(earlier, length)]] = True
        self.left[positions] = np.repeat(contested[place] & ~earlier, length)
        return ()

    def through_strings(self, last: bool) -> tuple[np.ndarray, ...]:
        """What to ask about single strings; or, after the answer, settle them all."""
        distinct, place = np.unique(self._each_left(_strings), return_inverse=True)
        positions = np.flatnonzero(self.left)
        own = self._owner(positions)
        first = _first(place, own, len(distinct))
        if last:
            return distinct, np.empty(0, np.uint64), first
        earlier = self._answers(2, distinct)[0]
        self.repeated[positions[earlier[place] | (first[place] < own)]] = True
        return ()


STEPS = (Pack.through_anchors, Pack.through_runs, Pack.through_strings)


def _common(anchors: np.ndarray, none: list[bytes], ids: list[bytes]) -> list[np.ndarray]:
    """Whether each anchor occurs in another pack."""
    _, place, count = np.unique(anchors, return_inverse=True, return_counts=True)
    return [count[place] > 1]


def _settled(anchors: np.ndarray, runs: list[bytes], ids: list[bytes]) -> list[np.ndarray]:
    """Whether an earlier document has each run, and whether its anchor has other runs too."""
    own = np.frombuffer(b"".join(ids), np.int64)
    distinct, index, place = np.unique(
        np.frombuffer(b"".join(runs), np.uint64), return_index=True, return_inverse=True
    )
    _, group, count = np.unique(anchors[index], return_inverse=True, return_counts=True)
    return [_first(place, own, len(distinct))[place] < own, (count[group] > 1)[place]]


def _earlier(strings: np.ndarray, none: list[bytes], ids: list[bytes]) -> list[np.ndarray]:
    """Whether a document before the given one has each string."""
    own = np.frombuffer(b"".join(ids), np.int64)
    distinct, place = np.unique(strings, return_inverse=True)
    return [_first(place, own, len(distinct))[place] < own]


def _sorting(step: int) -> Callable[[pa.Table], pa.Table]:
    """Sorts the names of all packs together and answers each pack in the order it asked."""
    judge = (_common, _settled, _earlier)[step]

    def answer(table: pa.Table) -> pa.Table:
        keys = arrays(table["anchors"], np.uint64)
        found = np.stack(judge(np.concatenate(keys), table["names"].to_pylist(), table["ids"].to_pylist()))
        each = np.split(found, np.cumsum([len(n) for n in keys])[:-1], axis=1)
        rows = zip(table["pack"].to_pylist(), table["bucket"].to_pylist(), each, strict=True)
        return rows_of(ANSWER, [(p, b, step, np.packbits(x).tobytes()) for p, b, x in rows])

    return answer


def find_repeated(docs: DataFrame, key: str, text: str, with_text: bool = True) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    ``n_spans`` counts maximal removed runs; ``kept_text`` holds the remaining bytes, or is
    null without ``with_text``.
    """
    total = text_bytes(docs, text)
    buckets = buckets_for(total)
    packed = docs.select(
        pack_of(F.col(key), total).alias("pack"),
        F.col(key).cast("long").alias("doc_id"),
        F.col(text).alias("text"),
    )

    def ask(table: pa.Table, told: pa.Table | None, step: int) -> pa.Table:
        if not table.num_rows:
            return rows_of(ASK, [])
        pack = Pack(table, told, buckets)
        for through in STEPS[:step]:
            through(pack, last=False)
        keys, *more = STEPS[step](pack, last=True)
        number = table["pack"][0].as_py()
        rows = [
            (number, b, keys[i].tobytes(), *(x[i].tobytes() if len(x) else b"" for x in more))
            for b, i in by_bucket(keys, buckets)
        ]
        return rows_of(ASK, rows)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return rows_of(RESULT, [])
        pack = Pack(table, told, buckets)
        for through in STEPS:
            through(pack, last=False)
        return _without(pack, np.flatnonzero(pack.repeated), with_text)

    def asking(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda table, told: ask(table, told, step)

    texts, told = packed.groupBy("pack"), None
    for step in range(len(STEPS)):
        if told is None:
            asked = texts.applyInArrow(lambda table: ask(table, None, 0), ASK)
        else:
            asked = texts.cogroup(told.groupBy("pack")).applyInArrow(asking(step), ASK)
        # Answers are few bits. Dealt out once, they are shared by all later steps.
        answers = asked.groupBy("bucket").applyInArrow(_sorting(step), ANSWER).repartition("pack")
        told = answers if told is None else told.unionByName(answers)
    return texts.cogroup(told.groupBy("pack")).applyInArrow(remove, RESULT)


def _without(pack: Pack, starts: np.ndarray, with_text: bool) -> pa.Table:
    """Each document without the bytes of the strings at ``starts``."""
    change = np.zeros(len(pack.bytes) + 1, np.int32)
    change[starts] = 1  # starts are distinct
    change[starts + SPAN] -= 1
    gone = np.cumsum(change[:-1]) > 0
    rows, begin = [], 0
    for doc_id, end in zip(pack.ids.tolist(), pack.ends.tolist(), strict=True):
        mask = gone[begin:end]
        kept = pack.bytes[begin:end][~mask].tobytes()
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
        digest = hashlib.sha256(kept).hexdigest()
        own = None if doc_id == _LAST else doc_id
        rows.append((own, end - begin, int(mask.sum()), spans, digest, kept if with_text else None))
        begin = end
    return rows_of(RESULT, rows)
