"""Clusters of small invented vectors against a plain exact version."""

import hashlib
import math
import random

from casebook.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, size, rounds, seed):
    kept = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in named[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = tuple(sum(x) // len(vs) for x in zip(*vs, strict=True))
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    of = {n: sum(d for _, m, d in found if m == n) for n in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, of[n], sum(of.values()), digest[n]) for i, n, d in found), key=str)


def test_clusters_equal_a_plain_version(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.choice([-0.5, -0.1, 0.0, 0.25, 1.5]) for _ in range(3)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [1.0, math.nan, 0.0]), (304, [math.inf, 0.0, 0.0]), (305, [1.0] * 4)]
    rows += [rows[7], rows[7], (None, [0.3, 0.3, 0.3])]
    df = spark.createDataFrame([(i, v, "another") for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((1, 2), (4, 3), (6, 10)):
        got = cluster_vectors(df, k=k, size=3, rounds=rounds, seed=3).collect()
        assert sorted(map(tuple, got), key=str) == plain_clusters(rows, k, 3, rounds, 3)


def test_equal_vectors_and_empty_tables(spark):
    alike = spark.createDataFrame([(i, [0.5, 0.5], "") for i in range(5)], SCHEMA)
    assert {(r.cluster, r.distance) for r in cluster_vectors(alike, k=3, size=2).collect()} == {(0, 0)}
    assert cluster_vectors(alike.limit(0), k=3, size=2).collect() == []
    assert cluster_vectors(alike, k=3, size=7).collect() == []
