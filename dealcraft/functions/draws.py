"""Reproducible pseudo-random draws keyed by row identity.

``rand()`` depends on how rows are partitioned, so a retried task or a different cluster
layout would draw differently. Hashing a seed together with a stable row key gives the
same draw for the same row on any layout, and independent draws for different rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def keyed_unit_hash(seed: int, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (h.cast("double") + F.lit(_TWO_63)) / F.lit(2.0 * _TWO_63)


def keyed_choice(values: Sequence[str], seed: int, *keys: Column | str) -> Column:
    """Pick one of ``values`` uniformly, reproducibly, per distinct key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    index = F.pmod(h, F.lit(len(values))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))
