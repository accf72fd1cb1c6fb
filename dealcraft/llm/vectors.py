"""Embedding vectors as whole numbers, so that sums and distances are exact.

A component ``x`` becomes ``floor(scale * x)``. Components beyond ``LARGEST`` count as
``LARGEST``: up to there, squared distances of 128 components are exact as doubles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 22


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite


def whole_numbers(vectors: pa.Array | np.ndarray, size: int, scale: int) -> np.ndarray:
    """One row of ``size`` whole numbers per vector."""
    if not isinstance(vectors, np.ndarray):
        vectors = vectors.flatten().to_numpy(zero_copy_only=False)
    scaled = np.floor(vectors.astype(np.float64) * scale)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int32).reshape(-1, size)


def number_type(vectors: DataFrame, vector: str, scale: int) -> type:
    """The smallest type that holds the whole numbers of all vectors."""
    largest = vectors.agg(F.max(F.greatest(F.array_max(vector), -F.array_min(vector)))).first()[0]
    return np.int16 if (largest or 0) * scale < np.iinfo(np.int16).max else np.int32


def binary_rows(rows: np.ndarray) -> pa.Array:
    """Each row of an array as bytes."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * (rows.shape[1] * rows.itemsize)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)]
    ).cast(pa.binary())


def rows_from(binary: pa.Array, size: int, kind: type) -> np.ndarray:
    """The array that ``binary_rows`` turned into bytes."""
    data = b"".join(memoryview(x.as_buffer()) for x in binary)
    return np.frombuffer(data, kind).reshape(-1, size)


def group_sums(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Per group, the number of its rows and the sum of each component."""
    order = np.argsort(group, kind="stable")
    found, first = np.unique(group[order], return_index=True)
    out = np.zeros((groups, rows.shape[1] + 1), np.int64)
    if len(found):
        out[found, 0] = np.diff(first, append=len(rows))
        out[found, 1:] = np.add.reduceat(rows[order], first, axis=0, dtype=np.int64)
    return out


def means(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rounded-down means from ``group_sums``; a group without rows stays as it was before."""
    count = sums[:, :1]
    return np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), before)
