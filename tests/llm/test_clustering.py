"""Clusters against a plain k-means in Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cartrec.llm import clustering, jobs


def plain(rows, k, rounds, size):
    """Every distance of every round, as integers."""
    kept = [
        (i, np.array([math.floor(256 * x) for x in v]))
        for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centroids = [v for _, v in order[:k]]
    for n in range(rounds + 1):
        near = [min(range(len(centroids)), key=lambda c: (int(((v - centroids[c]) ** 2).sum()), c)) for _, v in kept]
        for c in range(len(centroids) if n < rounds else 0):
            own = [v for (_, v), x in zip(kept, near) if x == c]
            if own:
                centroids[c] = sum(own) // len(own)
    distance = [int(((v - centroids[c]) ** 2).sum()) for (_, v), c in zip(kept, near)]
    inertia = {c: sum(d for d, x in zip(distance, near) if x == c) for c in near}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    found = [(i, c, d, inertia[c], sum(distance), digest[c]) for (i, _), c, d in zip(kept, near, distance)]
    return sorted(found, key=str)


def test_table_of_embeddings(spark, sf_mid):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, jobs.clustered_vectors_job(spark, sf_mid).collect()), key=str) == plain(rows, 40, 5, 64)


def test_ties_repeats_and_odd_vectors(spark):
    rows = [(i, [float(i % 5), float(i % 3)]) for i in range(60)] + [(7, [2.0, 1.0])] * 3
    rows += [(None, [0.5, 0.5]), (61, None), (62, []), (63, [1.0]), (64, [float("nan"), 1.0]), (65, [None, 1.0]), (66, [math.inf, 0.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for k, rounds in ((9, 4), (1, 2), (100, 3)):
        got = clustering.cluster(df, k, rounds, 2).collect()
        assert sorted(map(tuple, got), key=str) == plain(rows, k, rounds, 2)
    assert clustering.cluster(df.limit(0), 3, 2, 2).count() == 0


def test_bounds_skip_no_nearer_centroid():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (3000, 3))
    centroids = vectors[:25].copy()
    state = (np.zeros(3000, int), np.ones(3000, int), np.full(3000, np.inf), np.zeros(3000))
    moved = np.zeros(25)
    for _ in range(8):
        state = clustering.Neighbours(centroids, moved).assign(vectors, *state)
        exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (state[0] == exact.argmin(axis=1)).all()
        step = rng.integers(-3, 4, centroids.shape)
        centroids, moved = centroids + step, np.sqrt((step**2).sum(axis=1))
