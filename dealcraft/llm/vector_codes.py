"""Compress vectors to one byte per part, with codebooks trained where the parts lie.

A vector is cut into equal parts. Each part position has a codebook of 256 entries, and a
part is stored as the number of its nearest entry. Training is Lloyd's algorithm over all
parts of all vectors:

* Parts are partitioned by position, entry and a salt. The owner of an entry adds up the
  members it holds, so a round moves only sums. The salt splits entries with very many
  members, and its range grows with the table.
* With the new codebooks, each member looks for its nearest entry again. Those that stay
  remain in their partition; only those that change their entry pass through the next
  shuffle, to their new owner. Each round is checkpointed, which keeps the partitioning, so
  that newcomers join the members already there.

Vectors that are null, or have components that are null or not finite, can't be coded; nor
can those of another size than the first one. Equal distances go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcraft.llm.rows import settle
from dealcraft.llm.vectors import (
    binary_rows,
    group_sums,
    means,
    number_type,
    rows_from,
    usable,
    whole_numbers,
)

#: Parts in one partition, on average.
PARTITION_ROWS = 1_000_000
OWNER = ("position", "entry", "salt")


def nearest_entry(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; exact, as all numbers are whole."""
    parts, book = parts.astype(np.float64), book.astype(np.float64)
    own = (parts**2).sum(1)
    distance = (book**2).sum(1) - 2 * (parts @ book.T)
    entry = distance.argmin(1)
    return entry, (distance[np.arange(len(entry)), entry] + own).astype(np.int64)


def _dealt(vectors: DataFrame, books: np.ndarray, scale: int, kind: type, partitions: int) -> DataFrame:
    """The parts of all vectors at the owners of their nearest entries."""
    positions, _, width = books.shape

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch["vector"], positions * width, scale)
            for position, book in enumerate(books):
                parts = whole[:, position * width : (position + 1) * width]
                columns = [
                    pa.array(np.full(len(parts), position), pa.int32()),
                    pa.array(nearest_entry(parts, book)[0], pa.int32()),
                    batch["salt"],
                    binary_rows(parts.astype(kind)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*OWNER, "part"])

    salted = vectors.select("vector", F.pmod(F.xxhash64("vec_id"), F.lit(partitions)).cast("int").alias("salt"))
    return salted.mapInArrow(cut, "position int, entry int, salt int, part binary").repartition(partitions, *OWNER)


def _updated(members: DataFrame, books: np.ndarray, kind: type) -> np.ndarray:
    """New codebooks: owners add up their members, and the sums of an entry meet."""
    positions, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions * entries, width + 1), np.int64)
        for batch in batches:
            owner = batch["position"].to_numpy() * entries + batch["entry"].to_numpy()
            sums += group_sums(rows_from(batch["part"], width, kind), owner, len(sums))
        used = np.flatnonzero(sums[:, 0])
        columns = [pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["owner", "sums"])

    parts = members.mapInArrow(add_up, "owner int, sums array<long>")
    total = parts.select("owner", F.posexplode("sums").alias("place", "part")).groupBy("owner", "place")
    sums = np.zeros((positions * entries, width + 1), np.int64)
    for row in total.agg(F.sum("part").alias("total")).collect():  # as many rows as numbers in the codebooks
        sums[row.owner, row.place] = row.total
    return means(sums, books.reshape(-1, width)).reshape(books.shape)


def _migrated(members: DataFrame, books: np.ndarray, kind: type, partitions: int) -> DataFrame:
    """Members at the owners of their nearest entries; only those that change entry move."""

    @F.arrow_udf("int")
    def nearest(position: pa.Array, part: pa.Array) -> pa.Array:
        position, parts = position.to_numpy(), rows_from(part, books.shape[2], kind)
        out = np.zeros(len(parts), np.int32)
        for p in np.unique(position):
            out[position == p] = nearest_entry(parts[position == p], books[p])[0]
        return pa.array(out)

    judged = settle(members, next=nearest("position", "part"))
    stay = judged.where("next = entry").select(*OWNER, "part")
    move = judged.where("next != entry").select("position", F.col("next").alias("entry"), "salt", "part")
    return stay.unionByName(move.repartition(partitions, *OWNER))


def train_codebooks(
    vectors: DataFrame,
    key: str,
    vector: str,
    positions: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> np.ndarray:
    """Codebooks by position, entry and component, of whole numbers ``floor(scale * x)``.

    They start as the parts of the vectors with the smallest keys. Unused entries stay.
    """
    vectors = vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    size = len(first[0].vector) if first else 0
    if size % positions:
        raise ValueError(f"vectors of {size} components can't be cut into {positions} equal parts")
    start = np.array([r.vector for r in first if len(r.vector) == size])
    books = whole_numbers(start, size, scale) if size else np.zeros((0, 0), np.int32)
    books = books.reshape(len(books), positions, size // positions).transpose(1, 0, 2).astype(np.int64)
    if not books.size:
        return books

    vectors = vectors.where(F.size("vector") == size)
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    partitions = max(parallel, vectors.count() * positions // PARTITION_ROWS)
    kind = number_type(vectors, "vector", scale)
    members = _dealt(vectors, books, scale, kind, partitions)
    for turn in range(1, rounds + 1):
        if turn < rounds:  # the last owners are asked only once
            members = members.checkpoint()
        books = _updated(members, books, kind)
        if turn < rounds:
            members = _migrated(members, books, kind, partitions)
    return books


def encode(rows: DataFrame, vector: str, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """The rows whose vector can be coded, with a column ``vector_code``.

    It holds the code (two hex digits per part) and the error (squared distance), and
    replaces a column of its name.
    """
    positions, _, width = books.shape if books.size else (0, 0, 0)
    kind = pa.struct([("code", pa.string()), ("error", pa.int64())])

    @F.arrow_udf("code string, error long")
    def codes(vectors: pa.Array) -> pa.Array:
        whole = whole_numbers(vectors, positions * width, scale)
        found = [nearest_entry(whole[:, p * width : (p + 1) * width], book) for p, book in enumerate(books)]
        entries = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
        error = sum(distance for _, distance in found)
        coded = zip(entries, error.tolist(), strict=True)
        return pa.array([{"code": c.tobytes().hex(), "error": e} for c, e in coded], kind)

    given = rows[f"`{vector}`"]
    codable = usable(given) & (F.size(given) == positions * width) & F.lit(books.size > 0)
    return rows.where(codable).withColumn("vector_code", codes(given))
