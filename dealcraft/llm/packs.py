"""Sorting very many small keys through a few large rows.

Corpus-wide questions such as "in how many documents does this string occur?" need one key
per string. As rows, the keys would outweigh the texts many times over. Here documents are
gathered into packs of a few megabytes. A pack asks about each of its distinct keys once:
it splits the keys by value into buckets and sends each bucket one row that holds an array.
A bucket sorts the keys of all packs together and answers each pack in the order asked.

The number of packs and buckets grows with the text, so groups stay equally large at any
size. A key found in every document reaches its bucket once per pack, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a pack, on average. A longer document makes its pack as long as itself.
PACK_BYTES = 4 << 20
#: Bytes of text for which there is one bucket.
BUCKET_BYTES = 8 << 20


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column over all rows."""
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def pack_of(key: Column, total_bytes: int) -> Column:
    """The pack of a document, from a hash of its key."""
    return F.pmod(F.xxhash64(F.lit("pack"), key), F.lit(1 + total_bytes // PACK_BYTES))


def buckets_for(total_bytes: int) -> int:
    return 1 + total_bytes // BUCKET_BYTES


def column_bytes(column: pa.ChunkedArray) -> list[bytes]:
    """The values of a string column as bytes; nulls are empty."""
    binary = column.cast(pa.large_string()).cast(pa.large_binary())
    return [x or b"" for x in binary.to_pylist()]


def by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each bucket that gets any of the keys: its number and the places of its keys."""
    bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        if cuts[b] < cuts[b + 1]:
            yield b, order[cuts[b] : cuts[b + 1]]


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """Binary values as arrays of numbers."""
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def rows_of(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table with the columns of a Spark schema string."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64()}
    fields = [(n, kinds[k]) for n, k in (x.split() for x in schema.split(", "))]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, k) for c, (_, k) in zip(columns, fields, strict=True)], pa.schema(fields))
