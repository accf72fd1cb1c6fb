"""Words of many texts as numbers.

Words are runs of anything but ASCII white space, with A to Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Stands for the end of a document; no word is empty.
END = b""


def numbered(words: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """Each list of words as numbers, and the distinct words they stand for, in byte order.

    The same texts thus give the same numbers in whatever order a shuffle delivers them.
    """
    coded = pa.array([w for some in words for w in some], pa.large_binary()).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    cuts = np.cumsum([len(some) for some in words])[:-1]
    return np.split(place[coded.indices.to_numpy()], cuts), coded.dictionary.take(pa.array(order)).to_pylist()


class Words:
    """The words of a pack as numbers, document by document."""

    def __init__(self, texts: list[bytes]):
        self.codes, self.distinct = numbered([[*t.lower().split(), END] for t in texts])
        self.names = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct), np.uint64)

    def counted(self, chosen: list[bool]) -> np.ndarray:
        """How often each word occurs in the chosen documents."""
        codes = [c for c, yes in zip(self.codes, chosen, strict=True) if yes]
        return np.bincount(np.concatenate(codes or [np.empty(0, np.int64)]), minlength=len(self.distinct))
