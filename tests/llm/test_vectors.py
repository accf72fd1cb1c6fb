"""Clusters and codes of vectors, against plain versions. All vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from dealcraft.llm import vector_codes
from dealcraft.llm.vector_clusters import cluster_vectors
from dealcraft.llm.vector_codes import encode, train_codebooks

SCHEMA = "vec_id long, v array<float>, cluster string, cells int"
ODD = [None, [], [1.0] * 7, [None] + [0.5] * 7, [math.nan] + [0.5] * 7, [math.inf] * 8, [1e30] * 8]


def made_up_vectors(number: int, size: int = 8) -> list[list[float]]:
    """Vectors around a few centres, a third of them equal."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, size))
    vectors = centres[rng.integers(0, 6, number)] + rng.normal(size=(number, size)) / 2
    vectors[: number // 3] = vectors[0]
    return vectors.astype(np.float32).tolist()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], SCHEMA)


def nearest(points, centres):
    distances = ((points[:, None] - centres[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


def lloyd(points, centres, rounds):
    """Plain Lloyd rounds on whole numbers; empty clusters stay."""
    for _ in range(rounds):
        found, _ = nearest(points, centres)
        for c in set(found.tolist()):
            centres[c] = points[found == c].sum(0) // (found == c).sum()
    return centres


@pytest.mark.parametrize("number", [3, 400])
def test_clusters_match_plain_rounds(spark, number):
    vectors = [*made_up_vectors(number), *ODD]
    kept = [i for i, v in enumerate(vectors) if i < number or v == ODD[-1]]
    points = np.clip(np.floor(np.array([vectors[i] for i in kept]) * 256), -(2**22), 2**22).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"2:{kept[k]}".encode()).hexdigest())
    centres = lloyd(points, points[order[:9]], 3)
    cluster, distance = nearest(points, centres)
    rows = cluster_vectors(table(spark, vectors).repartition(5), "vec_id", "v", clusters=9, rounds=3, size=8).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == dict(
        zip(kept, zip(cluster.tolist(), distance.tolist(), strict=True), strict=True)
    )
    for r in rows:
        assert (r.cluster_inertia, r.inertia) == (distance[cluster == r.cluster].sum(), distance.sum())
        digits = ",".join(map(str, centres[r.cluster].tolist()))
        assert r.centroid_sha256 == hashlib.sha256(digits.encode()).hexdigest()


def test_codes_match_plain_rounds_on_any_number_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "PARTITION_ROWS", 50)
    vectors = [*made_up_vectors(400), *ODD[:-1]]
    points = np.floor(np.array(vectors[:400]) * 1024).astype(np.int64)
    rows = table(spark, vectors).repartition(3)
    books = train_codebooks(rows, "vec_id", "v", positions=2, entries=20, rounds=3)
    wanted = [lloyd(p, p[:20].copy(), 3) for p in (points[:, :4], points[:, 4:])]
    assert books.tolist() == np.array(wanted).tolist()
    found = [nearest(p, b) for p, b in zip((points[:, :4], points[:, 4:]), wanted, strict=True)]
    got = {r.vec_id: r.vector_code for r in encode(rows, "v", books).collect()}
    assert {i: c.code for i, c in got.items()} == {
        i: f"{a:02x}{b:02x}" for i, (a, b) in enumerate(zip(found[0][0], found[1][0], strict=True))
    }
    assert [got[i].error for i in range(400)] == (found[0][1] + found[1][1]).tolist()


def test_tables_without_usable_vectors_give_no_rows(spark):
    rows = table(spark, ODD[:-1])
    assert cluster_vectors(rows, "vec_id", "v", size=8).where("distance >= 0").count() == 0
    assert encode(rows, "v", train_codebooks(rows.where("vec_id in (0, 3)"), "vec_id", "v")).count() == 0
