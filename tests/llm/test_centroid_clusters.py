"""Clusters against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from lumbung.llm import centroid_clusters, jobs
from lumbung.llm.centroid_clusters import cluster_vectors


def plain(ids: list, x: np.ndarray, k: int, rounds: int) -> list[tuple]:
    """Every vector against every centroid."""
    x = np.floor(x.astype(np.float64) * 1024).astype(np.int64)
    start = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centres = x[start]
    for turn in range(rounds + 1):
        square = ((x[:, None] - centres[None]) ** 2).sum(2)
        own = square.argmin(1)
        if turn < rounds:
            centres = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    away = square.min(1)
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, int(c), int(d), int(away[own == c].sum()), int(away.sum()), name[c]) for i, c, d in zip(ids, own, away, strict=True))


@pytest.mark.parametrize("k, rounds", [(8, 10), (1, 3), (40, 6)])
def test_clusters_equal_plain_search(spark, monkeypatch, k, rounds):
    monkeypatch.setattr(centroid_clusters, "BLOCK", 100)
    draw = np.random.default_rng(k)
    x = (draw.normal(size=(900, 6)) + draw.integers(0, 4, (900, 1)) * 3).astype(np.float32)
    x[100:300] = x[100]  # one very common vector
    x[300:400] = draw.integers(-1, 2, (100, 6)) / 1024  # many ties
    ids = [*range(899), 7]  # a repeated id
    odd = [(5001, None), (5002, [0.0] * 5), (5003, [float("nan")] * 6), (5004, [float("inf")] * 6), (5005, [None] * 6)]
    rows = [(i, v.tolist(), "clash") for i, v in zip(ids, x, strict=True)] + [(*o, None) for o in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(4)
    found = cluster_vectors(vectors, centroids=k, rounds=rounds, size=6).collect()
    assert sorted(map(tuple, found)) == plain(ids, x, k, rounds)
    assert cluster_vectors(vectors.limit(0), size=6).count() == 0


def test_fewer_vectors_than_centroids(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [-3.0, 0.25])], "vec_id long, embedding array<double>")
    found = cluster_vectors(vectors, size=2)
    assert found.count() == 2 and found.agg({"distance": "sum"}).first()[0] == 0


def test_lost_memory_of_a_block_changes_nothing(spark, monkeypatch):
    """A worker that cannot find what a block remembered searches it anew."""
    x = np.random.default_rng(5).normal(size=(300, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    want = sorted(map(tuple, cluster_vectors(vectors, size=4).collect()))
    monkeypatch.setattr(centroid_clusters, "read_file", lambda uri, dtype: np.zeros(0, dtype))
    assert sorted(map(tuple, cluster_vectors(vectors, size=4).collect())) == want == plain(list(range(300)), x, 8, 10)


def test_job_equals_plain_search(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    x = np.array([r.embedding for r in rows], np.float64)
    assert sorted(map(tuple, jobs.embedding_clusters(spark, sf0001).collect())) == plain([r.vec_id for r in rows], x, 8, 10)
