"""Interleave sources so that every stretch of the mixture keeps the target weights.

The documents of each source are dealt into blocks, and time into slots, one block each. A
source with share ``w`` of the mixture has its block ``j`` (from 0) released at slot
``floor(j / w)`` and due by ``ceil((j + 1) / w)``. Each slot takes the released block that is
due first. So no block is late, and at any point of the mixture every source is less than
one block away from its exact share.

Slots are worked out in periods, none of which needs the ones long before it. A period is at
least as long as the rarest source waits for a block. What is done before a period follows
from playing the one before it, from a start in which the blocks due first are done: after a
whole period, any such start leaves a state that can be reached from all earlier periods.

Any period can be worked out by itself, so tasks do so for the documents they hold, and no
work in one place grows with the number of documents. Documents find their slot by their
rank in the source. Ranks are counted in two phases (hash buckets first, rows within a
bucket second), so a source that holds a large share of all rows is spread over tasks.

When a source runs out, its slots stay empty and the others keep their relative weights;
``on_target`` marks the part before that. No document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealcraft.llm.rows import carry, restore

#: Slots in a period, unless a source would wait longer than that for a block.
PERIOD = 1000
#: Rows that one task ranks at a time, on average.
RANKED_TOGETHER = 4_000


def whole_shares(weights: dict) -> tuple[tuple, ...]:
    """(source, share) pairs: whole numbers in exactly the proportion of the weights."""
    if any(not w > 0 or math.isinf(w) for w in weights.values()):
        raise ValueError("target weights must be positive numbers")
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    return tuple(sorted((s, int(w * unit)) for s, w in exact.items()))


def window(shares: dict, total: int, source: str, block: int) -> tuple[int, int]:
    """The slot at which a block is released, and the one by which it is due."""
    return block * total // shares[source], -(-(block + 1) * total // shares[source])


def fill(shares: dict, done: dict, slots: range, goal: dict | None = None) -> Iterator[tuple[str, int, int]]:
    """Source, block and number of each slot: of the released blocks, the one due first.

    ``done`` counts the blocks of each source before these slots. With a ``goal``, each source
    has that many blocks after them.
    """
    total = sum(shares.values())
    waiting: list[tuple] = []
    ready: list[tuple] = []

    def add(source: str, block: int) -> None:
        release, due = window(shares, total, source, block)
        if goal is None:
            heapq.heappush(waiting, (release, due, source, block))
        elif block < goal[source]:
            heapq.heappush(waiting, (release, min(due, slots.stop), source, block))

    for source, block in done.items():
        add(source, block)
    for slot in slots:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, source, block = heapq.heappop(ready)
        yield source, block, slot
        add(source, block + 1)


@lru_cache(maxsize=64)
def blocks_before(pairs: tuple, period: int, number: int) -> dict:
    """Blocks of each source before a period (from 0)."""
    shares = dict(pairs)
    total = sum(shares.values())
    start = max(0, number - 1) * period
    done = {s: n * start // total for s, n in pairs}
    begun = sorted((window(shares, total, s, done[s])[1], s) for s, n in pairs if n * start % total)
    for _, source in begun[: start - sum(done.values())]:
        done[source] += 1
    for source, _, _ in fill(shares, done.copy(), range(start, number * period)):
        done[source] += 1
    return done


@lru_cache(maxsize=16)
def slots_of_period(pairs: tuple, period: int, number: int) -> dict:
    """The slots that each source gets in a period, in order."""
    before, after = (blocks_before(pairs, period, n) for n in (number, number + 1))
    out = {s: array("q") for s, _ in pairs}
    for source, _, slot in fill(dict(pairs), before, range(number * period, (number + 1) * period), after):
        out[source].append(slot)
    return out


def place_of(pairs: tuple, period: int, source: str, block: int) -> tuple[int, int, int]:
    """Release, due and slot of a block; ``pairs`` are those of ``whole_shares``."""
    shares = dict(pairs)
    release, due = window(shares, sum(shares.values()), source, block)
    number = release // period
    while block >= blocks_before(pairs, period, number + 1)[source]:
        number += 1
    first = blocks_before(pairs, period, number)[source]
    return release, due, slots_of_period(pairs, period, number)[source][block - first]


def ranked_in_source(docs: DataFrame, rows: int) -> DataFrame:
    """Add ``rank`` (from 0, in hash order of ``key``) within each ``source``."""
    buckets = 1 + rows // RANKED_TOGETHER
    hashed = docs.withColumn("hash", F.xxhash64(F.lit("mix"), "key")).withColumn(
        "bucket", F.pmod(F.col("hash"), F.lit(buckets))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = hashed.groupBy("source", "bucket").count().select(
        "source", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "bucket").orderBy("hash", "key")
    return (
        hashed.withColumn("rank", F.row_number().over(within) - 1)
        .join(starts, ["source", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("start"))
    )


def mix_sources(
    docs: DataFrame,
    source: str,
    key: str,
    weights: dict | None = None,
    block_rows: int = 16,
    period: int = PERIOD,
) -> DataFrame:
    """Add ``mix``: a struct of block, release, due, slot, position and on_target.

    ``weights`` gives target weights by source. Without it, a source's weight is the square
    root of its number of documents, which tempers large sources. A source missing from
    ``weights`` gets the smallest weight given. Documents without a source form a source
    of their own (key ``None``). Sorting by ``mix.position`` gives the mixture; positions
    grow with the slot, then with the rank in the block, and are unique but not gapless.
    """
    # Tagged, so that a missing source cannot meet a real one of any name.
    tagged = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    counts = {r[0]: r[1] for r in docs.groupBy(tagged).count().collect()}
    if not counts:
        counts = {"-": 0}
    given = {("-" if s is None else f"={s}"): w for s, w in (weights or {}).items()}
    least = min(given.values(), default=None)
    target = {s: given.get(s, least) if given else math.sqrt(max(n, 1)) for s, n in counts.items()}
    shares = whole_shares(target)
    parts = [n for _, n in shares]
    period = max(period, -(-sum(parts) // min(parts)))
    # A source ends at the first block that isn't full.
    end = min(place_of(shares, period, s, n // block_rows)[2] for s, n in counts.items())

    @F.arrow_udf("struct<release:long,due:long,slot:long>")
    def place(sources: pa.Array, blocks: pa.Array) -> pa.Array:
        pairs = list(zip(sources.to_pylist(), blocks.to_pylist(), strict=True))
        places = {pair: place_of(shares, period, *pair) for pair in sorted(set(pairs))}
        columns = zip(*(places[pair] for pair in pairs), strict=True) if pairs else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["release", "due", "slot"])

    mix = F.struct(
        "block",
        "place.release",
        "place.due",
        "place.slot",
        (F.col("place.slot") * block_rows + F.col("rank") % block_rows).alias("position"),
        (F.col("place.slot") < end).alias("on_target"),
    )
    placed = (
        ranked_in_source(carry(docs, source=tagged, key=key), sum(counts.values()))
        .withColumn("block", F.floor(F.col("rank") / block_rows))
        .withColumn("place", place("source", "block"))
    )
    return restore(docs, placed, mix=mix)
