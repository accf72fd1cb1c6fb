"""Group documents whose sets of word shingles are at least 80 % alike.

1. Each text becomes a set of hashed shingles and a one-permutation MinHash sketch: the
   hashes fall into bins, the smallest of each bin counts, and an empty bin borrows from the
   bin that a fixed hash sequence reaches first (optimal densification).
2. Documents with equal sets are represented by the smallest id from here on.
3. Bins form bands. Two sets that are 80 % alike share a band with a probability over
   99.999 %. Each bucket of a band proposes a star: all members against the smallest.
4. Proposed pairs are confirmed on the full sets, and links are joined to components.
5. A star can miss a link between two members that are both unlike its centre. In buckets
   that still hold several components, members are therefore compared across components, in
   blocks of bounded size and as counts of shared shingles, so that no list of pairs arises.

The result is the same at any order of rows: components of confirmed links. Texts without
words have empty sets and are linked with nothing. Documents without id are never linked.
Rows that share an id are one document with several texts: it has the links of all of them,
and each of its rows says so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.components import components
from dealcraft.llm.packs import column_bytes
from dealcraft.llm.words import Words

BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
LEAST_PERCENT = 80
#: Members of a bucket that meet in one block, on average, and shingles counted at a time.
BLOCK, COLUMNS = 500, 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def _donors() -> np.ndarray:
    """For each bin, the bins it asks when empty, in order; all bins in the end."""
    asked = np.arange(BINS * 64, dtype=np.uint64) * _ODD
    random = (_mixed(asked) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)
    turns = (np.arange(BINS)[:, None] + np.arange(BINS)[None, :]) % BINS
    return np.concatenate([random, turns])


_DONORS = _donors()


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words has one shingle, all of them; without words it has none.
    """
    words = Words(texts)
    out = []
    for codes in words.codes:
        names = words.names[codes[:-1]]  # without the end mark
        length = min(size, len(names))
        if not length:
            out.append(np.empty(0, np.uint64))
            continue
        hashes = np.full(len(names) - length + 1, length, np.uint64)
        for i in range(length):
            hashes = _mixed(hashes * _ODD + names[i : len(names) - length + 1 + i])
        out.append(np.unique(hashes))
    return out


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band of the sketch of a set."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)  # sorted, so the first is the smallest
    sketch, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    sketch[filled], full[filled] = hashes[first], True
    lender = np.arange(BINS)
    for asked in _DONORS:
        empty = np.flatnonzero(~full[lender])
        if not len(empty):
            break
        lender[empty] = asked[empty]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketch[lender].reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _ODD + column)
    return keys


def _slices(batches: Iterator[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.Table]:
    """Batches cut so that each part has about ``most`` bytes of text, or one row."""
    for batch in batches:
        size = np.cumsum(np.array([len(t) for t in column_bytes(pa.chunked_array([batch["text"]]))]))
        cuts = np.flatnonzero(np.diff(size // most, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a < b:
                yield pa.Table.from_batches([batch.slice(a, b - a)])


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches):
            sets = shingle_sets(column_bytes(table["text"]), size)
            columns = {
                "doc_id": table["doc_id"].combine_chunks(),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "keys": pa.array(
                    [band_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())
                ),
            }
            yield from pa.table(columns).combine_chunks().to_batches()

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """doc_id and shingles (sorted hashes) of the wanted documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slices(batches):
            found = [s.tobytes() for s in shingle_sets(column_bytes(table["text"]), size)]
            columns = [table["doc_id"].combine_chunks(), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    chosen = docs.join(wanted, "doc_id", "left_semi")
    return chosen.mapInArrow(sets, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    known = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size)
    first = known.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    second = known.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(
        alike, "a long, b long"
    )


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    distinct, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = count[column] > 1  # the others cannot be shared
    row, column = row[often], (np.cumsum(count > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(np.count_nonzero(count > 1)), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    return shared


def _across(table: pa.Table) -> pa.Table:
    """Links between members of different components in a pair of blocks."""
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
    ids, component = table["a"].to_numpy(), table["component"].to_numpy()
    size = np.array([len(s) for s in sets])
    shared = _shared_shingles(sets)
    alike = 100 * shared >= LEAST_PERCENT * (size[:, None] + size[None, :] - shared)
    x, y = np.nonzero(alike & (component[:, None] < component[None, :]))
    return pa.table({"a": ids[x], "b": ids[y]})


def find_near_duplicates(docs: DataFrame, key: str, text: str, size: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest linked id) and kept.

    ``size`` is the number of words in a shingle. One document of each component is kept.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = _sketched(docs, size).checkpoint()
    usable = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    groups = usable.groupBy("digest").agg(F.min("doc_id").alias("a"), F.first("keys").alias("keys"))
    members = groups.select("a", F.explode("keys").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("a").alias("centre"), F.count("*").alias("n"))
    shared = members.join(centres.where("n > 1"), "bucket").select("bucket", "centre", "a").checkpoint()
    stars = shared.where("a != centre").select(F.col("centre").alias("a"), F.col("a").alias("b")).distinct()
    links = _confirmed(stars.checkpoint(), docs, size)
    copies = usable.select("doc_id", "digest").join(groups.select("digest", "a"), "digest").select("doc_id", "a").checkpoint()
    several = copies.groupBy("doc_id").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    links = links.unionByName(copies.join(several, "doc_id").where("a != b").select("b", "a").distinct()).checkpoint()

    found = components(links, "a", "b").withColumnRenamed("node", "a")
    labelled = shared.join(found, "a", "left").withColumn("component", F.coalesce("component", "a"))
    mixed = labelled.groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")
    )
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("a"), F.col("blocks"))
    unsettled = labelled.join(mixed.where("x < y and n > 2").select("bucket", blocks.alias("blocks")), "bucket")
    unsettled = unsettled.where("a != centre")  # it has met all others
    spread = (
        unsettled.select("bucket", "a", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("bucket", "a", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .checkpoint()
    )
    sets = _sets(docs, spread.select(F.col("a").alias("doc_id")).distinct(), size)
    compared = spread.join(sets.withColumnRenamed("doc_id", "a"), "a").groupBy("bucket", "i", "j")
    more = compared.applyInArrow(_across, "a long, b long")

    final = components(links.unionByName(more), "a", "b").withColumnRenamed("node", "a")
    placed = copies.join(final, "a", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "a")).alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(placed, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
